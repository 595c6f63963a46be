"""Small synthetic test datasets. Many rows are intentionally malformed."""

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_WHOLE = pa.int64()
_REAL = pa.float64()
_SCHEMAS = {
    "ratings": {"user_id": _TEXT, "movie_id": _TEXT, "rating": _TEXT, "ts": _TEXT},
    "movies": {"movie_id": _TEXT, "title": _TEXT, "genres": _TEXT},
    "survey": {
        "response_id": _WHOLE,
        "affairs": _WHOLE,
        "gender": _TEXT,
        "children": _TEXT,
    }
    | {"age": _REAL, "yearsmarried": _REAL}
    | dict.fromkeys(["religiousness", "education", "occupation", "rating"], _WHOLE),
    "text_lines": {"file_id": _WHOLE, "line_no": _WHOLE, "line": _TEXT},
    "rating_lines": {"delivery_id": _WHOLE, "line_no": _WHOLE, "line": _TEXT},
    "survey_lines": {"file_id": _WHOLE, "line_no": _WHOLE, "line": _TEXT},
    "embeddings": {"vec_id": _WHOLE, "embedding": pa.list_(pa.float32())},
}


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet and return the directory. Omitted tables are written empty."""
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, malformed values, and skew on one user and one movie."""
    rng = random.Random(7)
    return {
        "ratings": _make_ratings(rng),
        "movies": _make_movies(rng),
        "survey": _make_questionnaires(rng),
        "text_lines": _number_lines(_TEXT_LINES),
        "rating_lines": _number_lines(_make_rating_lines(rng)),
        "survey_lines": _number_lines(_JSON_LINES),
        "embeddings": _vectors(rng),
    }


def _number_lines(lines: list[str]) -> list[tuple]:
    return [(index % 3 - 1, index + 1, line) for index, line in enumerate(lines)]


def _make_valid_rating(rng: random.Random) -> tuple[str, ...]:
    user = 1 if rng.random() < 0.35 else rng.randrange(2, 40)
    movie = 77 if rng.random() < 0.35 else rng.choice([592, *range(1, 40)])
    ts = 10**9 + rng.randrange(-40, 40)
    return tuple(map(str, (user, movie, rng.randrange(3, 11) / 2, ts)))


def _make_ratings(rng: random.Random) -> list[tuple]:
    ids = [
        None,
        "",
        " 7",
        "007",
        "+7",
        "7\t",
        "-1",
        "0",
        "12.5",
        "m12",
        "1e1",
        "٣",
        "1_0",
        "7 7",
    ]
    ids += [
        "2147483646",
        "2147483647",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "\x017",
    ]
    ratings = [
        None,
        "",
        "4",
        " 3.50 ",
        ".5",
        "4.",
        "4e0",
        "35E-1",
        "3.49",
        "-1.0",
        "10.0",
        "NaN",
    ]
    ratings += ["Infinity", "inf", "4,5", "4d", "4f", "0x1p2", "1e999", "★★★★", "."]
    rows = [_make_valid_rating(rng) for _ in range(700)]
    for col_index, values in enumerate(
        (ids, ids, ratings, [*ids, "1055524579000", "4102444799"])
    ):
        for value in values:
            row = [*_make_valid_rating(rng)[:2], "4.5", "1000000000"]
            row[col_index] = value
            rows.append(tuple(row))
    rows += [("1", "77", "5.0", "1000000000")] * 150 + [(None,) * 4] * 2
    rows += [("50", "900", None, "5"), ("51", "901", "4", "5"), ("51", "901", "4", "6")]
    rows += [("52", "902", "4", "5"), ("52", "903", "4", "6"), ("53", "904", "4", "5")]
    rng.shuffle(rows)
    return rows


def _make_movies(rng: random.Random) -> list[tuple]:
    genres = ["Drama", "Comedy", "Action", "drama", "Drama ", "é", "é", "～", "🎬"]
    rows = [
        (
            str(movie),
            f"Title {movie}",
            "|".join(rng.sample(genres, rng.randrange(1, 4))),
        )
        for movie in range(1, 34)
    ]
    rows += [(str(movie), "Same", "Drama") for movie in range(100, 120)]
    return rows + [
        ("77", 'A "quoted", title ', "Drama|Drama|"),
        ("77", 'A "quoted", title ', "Drama|Drama|"),
        (" 077", " Ταινία\\", "|Comedy"),
        ("592", "Two\nlines", "|".join([*genres, "A", "B"])),
        ("593", "", "|".join([*genres[1:], "A", "C"])),
        ("34", None, None),
        ("35", "No genres", ""),
        ("36", "Alone", "Unique"),
        ("-1", "Negative", "Action"),
        ("2147483646", "Last position", "(none)"),
        ("2147483647", "Too large", "|"),
        ("m12", "Malformed", "Only here"),
        (None, None, "Comedy"),
        (None, None, None),
    ]


def _make_questionnaires(rng: random.Random) -> list[tuple]:
    rows = []
    for response_id in range(1, 401):
        gender = rng.choice(["female", "female", "male", "male", "", "Male "])
        children = rng.choice(["yes", "no"])
        age = rng.uniform(18, 70)
        happiness = rng.randint(1, 5)
        label = int(rng.gauss(0, 1.5) + (gender == "male") + age / 30 > happiness)
        label = rng.choice([label] * 12 + [None, 2, -1])
        other_features = rng.randint(1, 5), rng.randint(8, 20), rng.randint(1, 7)
        years = rng.uniform(0, 20)
        rows.append(
            (
                response_id,
                label,
                gender,
                children,
                age,
                years,
                *other_features,
                happiness,
            )
        )
    return rows + [
        (401, 1, None, "yes", 30.0, 2.0, 1, 12, 1, 1),
        (402, 0, "male", "no", math.nan, 2.0, 1, 12, 1, 1),
        (403, 0, "only if incomplete", "no", 30.0, math.inf, 1, 12, 1, 1),
        (404, 1, "male", "no", 30.0, 2.0, None, 12, 1, 1),
        (405, None, "never labelled", "no", 30.0, 2.0, 1, 12, 1, 1),
        (406, 1, "seen once", "no", 30.0, 2.0, 1, 12, 1, 1),
        (-(2**63), *[None] * 9),
    ]


def _make_rating_lines(rng: random.Random) -> list[str]:
    lines = [",".join(_make_valid_rating(rng)) for _ in range(200)]
    lines += [
        "userId,movieId,rating,timestamp",
        "",
        "  ",
        "\t",
        "1;2;4.0;5",
        "1,2,4.0",
        "1,2,4,5,",
    ]
    lines += [
        '"60","61","4.0","5"',
        '" 60 ",62,4e0, 6',
        '"1,2",4.0,5',
        '1,"2,4.0,5',
        '1,2"",4,5',
    ]
    lines += [
        "1,,4.0,5",
        "1,2,NaN,5",
        "1,2.5,4,5",
        "-1,-1,-1.0,-1",
        "1,77,5.0,1000000000",
    ]
    return lines + ["52,905,4.0,5", "52,905,4.0,5", "53,904,2.0,5", "53,904,5.0,4"]


def _vectors(rng: random.Random) -> list[tuple]:
    vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 0, 0],
        [math.nan, 1, 0, 0],
        [math.inf, 1, 0, 0],
    ]
    vectors += [[rng.gauss(0, 1) for _ in range(4)] for _ in range(60)]
    vectors += [[1.0, 2.0, 3.0, 4.0]] * 25 + [
        [2.0, 4.0, 6.0, 8.0],
        [-1.0, -2.0, -3.0, -4.0],
    ]
    vectors += [[3e38, 1e38], [1e-40, 2e-40], [1.0, -1.0], [5.0]]
    return list(enumerate(vectors, start=-3))


_TEXT_LINES = [
    "a, b",
    ",a",
    "a,,",
    "",
    ",|",
    " ",
    "A|a",
    "a\tb c，d",
    "é é 🎬",
    "a, b",
]
_TEXT_LINES += ["two\nlines \r\nor three\r", '"quoted" \\ ', "word " * 2000]

_JSON_LINES = [
    json.dumps(
        {"affairs": 1, "gender": "não", "children": "", "age": 30, "yearsmarried": 0.1}
    ),
    ' { "r\\u0061ting" : 5 , "age" : 1e2, "Age": "x", "a.b": [1], "more": {"age": "x"} } ',
    '{"affairs": null, "always null": null, "flag": true, "mixed": true, "education": 12.0}',
    '{"mixed": [], "huge": 9223372036854775808, "occupation": -9223372036854775808}',
    *[
        "{}",
        "{}",
        "",
        "  ",
        "\t",
        "null",
        "7",
        "[]",
        '"{}"',
        "upload failed",
        '{"age": 3',
    ],
    *[
        '{"age": "30"}',
        '{"gender": true}',
        '{"gender": 1}',
        '{"rating": [1]}',
        '{"age": false}',
    ],
    *[
        '{"x": 1} y',
        '{"x": 1}{"x": 2}',
        '{"x": 1},{"x": 2}',
        '{"x": 1}]',
        '{"x": 1},5]',
    ],
    *['{"x": NaN}', "{'x': 1}", '{"x": 01}', '{"x": 1,}'],
]
