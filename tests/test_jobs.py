"""End-to-end job tests using synthetic input files, some of which are intentionally malformed."""

import csv
import json
import random
from itertools import batched
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tastemap import cli
from tastemap.jobs import classification, embeddings, features, ingest, merges, text
from tastemap.operators.columns import create_literal_df
from tastemap.plans.vectors import vectors_as_text
from tastemap.scratch import new_scratch_path
from tastemap.sources.files import (
    read_csv,
    read_movies_csv,
    read_ratings_csv,
    read_text,
    write_csv,
)
from tastemap.sources.tables import SCHEMAS, load_vectors
from tests import brute_force
from tests.comparison import assert_rows_equal, collect_rows

HEADER = "userId,movieId,rating,timestamp\n"
RATINGS = (
    HEADER + "1,10,4.0,1\n1,20,3.5,2\n2,10,5.0,1\n-1,20,,x\n3,m1,4.0,1\n3, 30,NaN,1\n"
)
MOVIES = """movieId,title,genres
10,"Alpha, ""The"" (1995) ",Comedy|Drama
020,"Two
lines",Drama|Drama
40,Delta,Action
50,,
m1,Bad id,Comedy
-1,Negative,
"""


@pytest.fixture
def put(tmp_path):
    def write_file(name: str, content: str) -> str:
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content, encoding="utf-8", newline="")
        return str(path)

    return write_file


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="module")
def rating_log(small_dir, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("csv") / "ratings.csv"
    rows = pq.read_table(f"{small_dir}/ratings.parquet").to_pylist()
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows(
            [HEADER.strip().split(","), *(row.values() for row in rows)]
        )
    return str(path)


@pytest.fixture
def answers(odd_dir) -> list[dict]:
    return pq.read_table(f"{odd_dir}/survey.parquet").to_pylist()


def to_json_lines(records: list[dict]) -> str:
    return "".join(f"{json.dumps(record)}\n" for record in records)


def read_exported_vectors(export_dir: str) -> dict[int, list[float]]:
    """Read exported CSV vectors without Spark, as a downstream consumer would."""
    records = [
        record
        for path in Path(export_dir).glob("*.csv")
        for record in csv.DictReader(path.read_text().splitlines())
    ]
    vectors = {
        int(r["item"]): [float(x) for x in r["embedding"].split(",")] for r in records
    }
    assert len(vectors) == len(records)
    return vectors


def test_read_text_accepts_file_or_directory(spark, put, tmp_path):
    path = put("in/a.txt", "one\r\n\ntwo\r three \n")
    put("in/b.txt", "one")
    assert [row.line for row in read_text(spark, path).collect()] == [
        "one",
        "",
        "two",
        " three ",
    ]
    matching_rows = read_text(spark, f"{tmp_path}/in").filter("line = 'one'").collect()
    assert sorted(Path(row.file).name for row in matching_rows) == ["a.txt", "b.txt"]


def test_read_ratings_csv_resolves_columns_by_header(spark, put):
    path = put("r.csv", 'timestamp,note,rating,movieId,userId\n5,"a\nb", 4.0,,1\n')
    assert_rows_equal(
        read_ratings_csv(spark, path, multi_line=True), [("1", None, " 4.0", "5")]
    )
    with pytest.raises(ValueError, match="Expected the CSV columns"):
        read_ratings_csv(spark, put("other.csv", "user,item,stars\n1,2,3\n"))


def test_csv_round_trip_preserves_special_characters(spark, out):
    rng = random.Random(1)
    fields = [
        "".join(rng.choices('a ,"\\#\t\r\n\0é', k=rng.randrange(5)))
        for _ in range(3000)
    ]
    rows = list(batched(fields, 3))
    write_csv(create_literal_df(spark, "a string, b string, c string", rows), out)
    expected = [tuple(field or None for field in row) for row in rows]
    assert_rows_equal(read_csv(spark, out, multi_line=True), expected)


def test_vectors_as_text_preserves_precision(spark, odd_dir):
    vectors = dict(collect_rows(load_vectors(spark, odd_dir)))
    serialized = collect_rows(vectors_as_text(spark, odd_dir))
    assert len(serialized) == len(vectors) - 5
    assert all(
        list(map(float, values.split(","))) == vectors[item]
        for item, values in serialized
    )


def test_word_count_overwrites_only_its_own_output(spark, put, out):
    unrelated_file = Path(put("out/notes.txt", "kept"))
    text.word_count(spark, put("old.txt", "stale"), out)
    text.word_count(spark, put("new.txt", "a, b\n,a\na,,\n\n,|\nA|a\n"), out)
    assert_rows_equal(
        spark.read.parquet(f"{out}/word_counts"),
        [("a", 4), ("", 3), ("b", 1), ("A", 1)],
    )
    assert unrelated_file.read_text() == "kept"


def test_movie_id_one_hot_encodes_valid_ids_and_rejects_invalid_ids(spark, put, out):
    features.movie_id_one_hot(spark, put("movies.csv", MOVIES), out)
    assert sorted(collect_rows(spark.read.parquet(f"{out}/encoded_movies"))) == [
        (10, 'Alpha, "The" (1995) ', "Comedy|Drama", Vectors.sparse(51, [10], [1])),
        (20, "Two\nlines", "Drama|Drama", Vectors.sparse(51, [20], [1])),
        (40, "Delta", "Action", Vectors.sparse(51, [40], [1])),
        (50, None, None, Vectors.sparse(51, [50], [1])),
    ]
    rejected_df = spark.read.parquet(f"{out}/rejected_movies")
    assert_rows_equal(
        rejected_df, [("m1", "Bad id", "Comedy"), ("-1", "Negative", None)]
    )


def test_genre_multi_hot_writes_vectors_and_vocabulary(spark, put, out):
    features.genre_multi_hot(spark, put("movies.csv", MOVIES), out)
    vocabulary_df = spark.read.parquet(f"{out}/genre_vocabulary")
    assert_rows_equal(
        vocabulary_df, [("Drama", 3, 0), ("Comedy", 2, 1), ("Action", 1, 2)]
    )
    assert dict(collect_rows(spark.read.parquet(f"{out}/genre_vectors"))) == {
        10: Vectors.sparse(3, [0, 1], [1, 1]),
        20: Vectors.sparse(3, [0], [1]),
        40: Vectors.sparse(3, [2], [1]),
    }


def test_movie_rating_features_writes_features_and_encoded_ratings(spark, put, out):
    features.movie_rating_features(spark, put("ratings.csv", RATINGS), out)
    assert sorted(collect_rows(spark.read.parquet(f"{out}/movie_rating_features"))) == [
        (10, 2, 4.5, 0.5, 1.0, 2, Vectors.dense(4.5), Vectors.dense(1.0)),
        (20, 2, 3.5, None, 0.0, 2, Vectors.dense(3.5), Vectors.dense(0.0)),
        (30, 1, None, None, None, 1, None, None),
    ]
    encoded_rows = spark.read.parquet(f"{out}/encoded_ratings").collect()
    assert sorted(row[:2] for row in encoded_rows) == [
        (1, 10),
        (1, 20),
        (2, 10),
        (3, 30),
    ]
    for row in encoded_rows:
        assert row.user_vector == Vectors.sparse(4, [row.user_id], [1])
        assert row.movie_vector == Vectors.sparse(31, [row.movie_id], [1])


def test_feature_table_includes_listed_and_rated_movies(spark, put, out):
    paths = put("ratings.csv", RATINGS), put("movies.csv", MOVIES)
    result_df = features.movie_feature_table(spark, *paths, out).select(
        "movie_id", "listed"
    )
    assert_rows_equal(
        result_df, [(movie_id, movie_id != 30) for movie_id in (-1, 10, 20, 30, 40, 50)]
    )


@pytest.mark.parametrize("schema", [None, SCHEMAS["survey"]], ids=["inferred", "given"])
def test_evaluate_classifier_scores_or_rejects_every_record(
    spark, put, out, answers, schema
):
    path = put(
        "in.json",
        to_json_lines([*answers, answers[0] | {"response_id": 500, "age": "old"}]),
    )
    scored_df = classification.evaluate_classifier(spark, path, out, schema)
    report = spark.read.parquet(f"{out}/report").first()
    predictions = spark.read.parquet(f"{out}/test_predictions").collect()
    rejected_rows = spark.read.parquet(f"{out}/rejected_records").collect()
    assert {401, 402, 403, 404, 405, 500} <= {row.response_id for row in rejected_rows}
    assert scored_df.count() + len(rejected_rows) == len(answers) + 1
    assert report.train_rows + report.test_rows == scored_df.count()
    assert report.test_rows == len(predictions)
    expected_auc = brute_force.auc(
        *zip(*((row.probability, row.label) for row in predictions))
    )
    assert report.test_auc == pytest.approx(expected_auc) and 0.7 < expected_auc < 0.95


def test_train_test_split_handles_records_without_ids(spark, put, out, answers):
    without_ids = [
        {name: row[name] for name in row if name != "response_id"} for row in answers
    ]
    classification.evaluate_classifier(
        spark, put("in.json", to_json_lines(without_ids)), out
    )
    report = spark.read.parquet(f"{out}/report").first()
    assert report.train_rows / (report.train_rows + report.test_rows) == pytest.approx(
        0.6, abs=0.1
    )


def test_trained_classifier_scores_unlabelled_records(
    spark, put, out, answers, tmp_path
):
    model_path = f"{tmp_path}/model"
    classification.train_classifier(
        spark, put("train.json", to_json_lines(answers)), model_path
    )
    unlabelled = [
        answers[0] | {"response_id": key, "affairs": None, "rating": key}
        for key in (1, 5)
    ]
    path = put("new.json", to_json_lines([*unlabelled, {"response_id": 9}]))
    scored_df = classification.score_questionnaires(spark, path, model_path, out)
    probabilities = dict(collect_rows(scored_df.select("response_id", "probability")))
    assert probabilities[1] > probabilities[5] and probabilities[9] is None


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (embeddings.sequence_embedding, "sequence_vectors"),
        (embeddings.graph_embedding, "graph_vectors"),
    ],
)
def test_embedding_export_matches_returned_rows(
    spark, put, rating_log, out, job, folder
):
    Path(out).mkdir()
    put(f"out/{folder}/earlier.csv", 'item,embedding\n-5,"1.0"\n')
    rows = job(spark, rating_log, out, vector_size=6).collect()
    vectors = read_exported_vectors(f"{out}/{folder}")
    assert vectors == {row.movie_id: row.embedding for row in rows}
    assert {len(vector) for vector in vectors.values()} == {6}
    ranks = {row.neighbour_rank: row.movie_id for row in rows if row.neighbour_rank}
    assert ranks == dict(
        enumerate(
            brute_force.nearest_neighbours_excluding_self(vectors, 20)[592], start=1
        )
    )
    neighbours_df = spark.read.parquet(
        f"{out}/{folder.replace('vectors', 'neighbours')}"
    )
    assert_rows_equal(neighbours_df.drop("cosine"), list(ranks.items()))


def test_both_embeddings_returns_neighbours_for_each_export(spark, rating_log, out):
    result_df = embeddings.both_embeddings(
        spark, rating_log, out, walk_count=2000, query_movie=77
    )
    expected = []
    for model in ("sequence", "graph"):
        vectors = read_exported_vectors(f"{out}/{model}_vectors")
        for rank, movie_id in enumerate(
            [77, *brute_force.nearest_neighbours_excluding_self(vectors, 20)[77]]
        ):
            cosine = brute_force.l2_normalize(vectors[77]) @ brute_force.l2_normalize(
                vectors[movie_id]
            )
            expected.append((model, rank, movie_id, cosine, vectors[movie_id]))
    assert_rows_equal(result_df, expected)


def test_catalogue_embedding_exports_movie_with_only_two_likes(spark, put, out):
    embeddings.catalogue_embedding(spark, put("ratings.csv", RATINGS), out)
    assert list(read_exported_vectors(f"{out}/catalogue_vectors")) == [10]


def test_every_csv_line_is_loaded_skipped_or_quarantined(spark, put, out):
    malformed = ["1,2,4.0,5,", "1;2;4.0;5", "1,,4.0,5", '1,"2,4.0,5', "\t"]
    path = put(
        "in.csv", HEADER + '"1", 2,4e0,5\n\n  \n' + HEADER + "\n".join(malformed)
    )
    assert_rows_equal(
        ingest.ingest_ratings(spark, path, out).drop("file"), [(1, 2, 4.0, 5)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{out}/quarantine"),
        [(f"file:{path}", line) for line in malformed],
    )


def test_every_json_line_is_loaded_skipped_or_quarantined(spark, put, out):
    malformed = ['{"age": "30"}', '{"age": 3', '{"age": 3} x', "[]"]
    path = put("in.json", "\n".join(['{"age": 30, "note": []}', "{}", " ", *malformed]))
    assert_rows_equal(
        ingest.ingest_questionnaires(spark, path, out).select("age"), [(30.0,), (None,)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{out}/quarantine"),
        [(f"file:{path}", line) for line in malformed],
    )


def test_incremental_upsert_skips_history_and_processed_files(
    spark, put, out, tmp_path
):
    put("in/monday.csv", HEADER + "1,10,1.0,9\n2,10,1.0,0\n")
    merges.upsert_latest_ratings(
        spark, put("ratings.csv", RATINGS), f"{tmp_path}/in", out
    )
    put("in/tuesday.csv", HEADER + "4,40,2.0,5\n")
    latest_df = merges.upsert_latest_ratings(
        spark, f"{tmp_path}/gone.csv", f"{tmp_path}/in", out
    )
    assert_rows_equal(
        latest_df, [(1, 10, 1.0, 9), (1, 20, 3.5, 2), (2, 10, 5.0, 1), (4, 40, 2.0, 5)]
    )


def test_cli_runs_job(spark, put, out, capsys):
    cli.main(
        [
            "word-count",
            put("in.txt", "a b;a b\n"),
            out,
            "--delimiters",
            ";",
            "--show",
            "5",
        ]
    )
    assert "a b" in capsys.readouterr().out
    assert_rows_equal(spark.read.parquet(f"{out}/word_counts"), [("a b", 2)])


def test_cli_parses_typed_options_and_defaults():
    argv = ["graph-embedding", "in", "out", "--walk-count", "7", "--multi-line"]
    args = cli.build_parser().parse_args(argv)
    assert args.job is embeddings.graph_embedding
    assert (args.walk_count, args.multi_line) == (7, True)
    assert (args.walk_length, args.query_movie) == (10, 592)


def test_record_without_id_does_not_change_split_assignments(spark, put, out, answers):
    def get_splits(name: str, records: list[dict]) -> dict:
        scored_df = classification.evaluate_classifier(
            spark, put(name, to_json_lines(records)), out
        )
        return dict(collect_rows(scored_df.select("response_id", "split")))

    assert get_splits("plain.json", answers) == get_splits(
        "longer.json", [*answers, {}]
    )


def test_deliveries_are_deduplicated_by_path_not_filename(spark, put, out, tmp_path):
    history_path = put("ratings.csv", HEADER + "1,10,4.0,1\n")
    for expected_count, subdir in enumerate(["day=1", "day=2", "late/again"], start=2):
        put(f"in/{subdir}/ratings.csv", HEADER + "2,10,4.0,5\n")
        merged_df = merges.merge_rating_stats(
            spark, history_path, f"{tmp_path}/in", out
        )
        assert merged_df.first().rating_count == expected_count
    rerun_df = merges.merge_rating_stats(
        spark, history_path, f"file://{tmp_path}/in/day=*/*.csv", out
    )
    assert rerun_df.first().rating_count == 4


@pytest.mark.parametrize(
    ("title", "is_split"), [('"A, ""B"""', True), ('"A\nB"', False)]
)
def test_movies_csv_is_splittable_unless_multiline(
    spark, configure, put, title, is_split
):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    path = put("movies.csv", "movieId,title,genres\n" + f"1,{title},Drama\n" * 2000)
    rows = collect_rows(
        read_movies_csv(spark, path).select(F.spark_partition_id(), "genres")
    )
    assert len(rows) == 2000 and (len(set(rows)) > 5) == is_split


def test_both_embeddings_supports_text_ids_and_drops_intermediate_tables(
    spark, put, out
):
    rng = random.Random(0)
    scratch_dir = Path(new_scratch_path(spark).removeprefix("file://")).parent
    csv_body = "".join(f"u{n % 20},tt0{rng.randrange(4)},5.0,{n}\n" for n in range(200))
    options = {"walk_count": 200, "query_movie": "tt01", "text_ids": True}
    existing_paths = set(scratch_dir.iterdir())
    result_df = embeddings.both_embeddings(
        spark, put("ratings.csv", HEADER + csv_body), out, **options
    )
    assert sorted(row.movie_id for row in result_df.collect()) == [
        f"tt0{n // 2}" for n in range(8)
    ]
    assert len(set(scratch_dir.iterdir()) - existing_paths) == 1
