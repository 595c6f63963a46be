import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tastemap.functions.draws import random_int_below, random_fraction
from tastemap.functions.numbers import (
    finite_number,
    is_finite,
    whole_number,
    integer_divide,
)
from tastemap.functions.text import (
    sequence_to_text,
    split_tags,
    text_to_sequence,
    tokens,
)
from tastemap.functions.vectors import (
    cosine,
    has_direction,
    indices_to_vector,
    one_hot_vector,
    scalar_to_vector,
    text_to_vector,
    unit_vector,
    vector_to_text,
)
from tastemap.operators.columns import create_literal_df


@pytest.fixture
def evaluate(spark):
    def apply_to_values(column_fn, values, value_type="string"):
        df = create_literal_df(
            spark, f"value {value_type}", [(value,) for value in values]
        )
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return apply_to_values


def test_integer_parsing(evaluate):
    valid = {"7": 7, " 7\t\r\n": 7, "007": 7, "+7": 7, "-0": 0, str(-(2**63)): -(2**63)}
    invalid = [
        None,
        "",
        " ",
        "12.5",
        "12.",
        "1e1",
        "m12",
        "1 2",
        "٣",
        "\x017",
        "7\x7f",
        str(2**63),
    ]
    assert evaluate(whole_number, valid) == list(valid.values())
    assert evaluate(whole_number, invalid) == [None] * len(invalid)


def test_finite_number_parsing(evaluate):
    valid = {
        "4": 4,
        "3.50": 3.5,
        ".5": 0.5,
        "4.": 4,
        " -4e0 ": -4,
        "9e99": 9e99,
        "1e-999": 0,
    }
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "inf",
        "4,5",
        "4d",
        "0x1p0",
        "1e999",
        "4 ",
    ]
    assert evaluate(finite_number, valid) == list(valid.values())
    assert evaluate(finite_number, invalid) == [None] * len(invalid)


def test_is_finite_is_never_null(evaluate):
    values = [1.5, None, math.nan, math.inf, -math.inf]
    assert evaluate(is_finite, values, "double") == [True, False, False, False, False]


def test_integer_divide_is_exact_for_large_numbers(evaluate):
    assert evaluate(lambda n: integer_divide(n, 3), [2**62 + 2], "bigint") == [
        (2**62 + 2) // 3
    ]


def test_tokenization_drops_only_trailing_empty_tokens(evaluate):
    cases = {
        "a, b": ["a", "", "b"],
        ",a": ["", "a"],
        "a,,": ["a"],
        "": [""],
        ",| ": [],
        "A|a\tb\n": ["A", "a\tb\n"],
        None: [],
    }
    assert evaluate(tokens, cases) == list(cases.values())


def test_tokenization_with_custom_delimiters(evaluate):
    assert evaluate(lambda line: tokens(line, ".;"), ["a b.c;;d.;"]) == [
        ["a b", "c", "", "d"]
    ]


def test_split_tags_keeps_duplicate_and_empty_tags(evaluate):
    assert evaluate(split_tags, ["a|a|", "|", "", None]) == [
        ["a", "a", ""],
        ["", ""],
        [],
        [],
    ]


def test_sequence_text_round_trip(evaluate):
    sequences = [[1], [-1, 2**63 - 1, 5, 5]]
    restored = evaluate(
        text_to_sequence, evaluate(sequence_to_text, sequences, "array<long>")
    )
    assert restored == sequences


def test_vector_text_round_trip(evaluate):
    vectors = [[0.1, -0.0, 5e-324, 1.7e308, 1 / 3]]
    assert (
        evaluate(text_to_vector, evaluate(vector_to_text, vectors, "array<double>"))
        == vectors
    )
    assert evaluate(vector_to_text, [[1.0, -2.5]], "array<float>") == ["1.0,-2.5"]


def test_indices_to_vector_sorts_and_deduplicates_indices(evaluate):
    vectors = evaluate(
        lambda ids: indices_to_vector(ids, 4), [[3, 0, 3], []], "array<int>"
    )
    assert vectors == [Vectors.sparse(4, [0, 3], [1, 1]), Vectors.sparse(4, [], [])]


def test_one_hot_vector_stays_sparse_at_max_size(evaluate):
    (vector,) = evaluate(
        lambda index: one_hot_vector(index, 2**31 - 1), [2**31 - 2], "bigint"
    )
    assert (vector.size, vector.indices.tolist()) == (2**31 - 1, [2**31 - 2])


def test_scalar_to_vector_returns_dense_vector(evaluate):
    assert evaluate(scalar_to_vector, [2.5, None], "double") == [
        Vectors.dense(2.5),
        None,
    ]


def test_has_direction_requires_finite_nonzero_vector(evaluate):
    vectors = [[0.0, -1.0], [0.0], [], [1.0, None], [1.0, math.nan]]
    assert evaluate(has_direction, vectors, "array<double>") == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_cosine_is_scale_invariant(evaluate):
    vectors = [
        [6.0, 8.0],
        [-0.3, -0.4],
        [4.0, -3.0],
        [0.0, 0.0],
        [3e200, 4e200],
        [3e-200, 4e-200],
    ]
    similarities = evaluate(
        lambda v: cosine(v, F.lit([3.0, 4.0])), vectors, "array<double>"
    )
    assert similarities == [1, -1, 0, None, 1, 1]
    assert evaluate(unit_vector, vectors[:1], "array<double>") == [[0.6, 0.8]]


def test_random_values_are_uniform_and_independent_across_seeds(spark):
    samples_df = spark.range(60_000).select(
        random_int_below(6, 1, "id").alias("die"),
        (random_fraction(2, "id") < 0.5).alias("coin"),
    )
    counts = [
        row["count"] for row in samples_df.groupBy("die", "coin").count().collect()
    ]
    assert counts == pytest.approx([5000] * 12, abs=300)
