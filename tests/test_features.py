import math
import random
import statistics
from fractions import Fraction

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tastemap.operators.columns import cast_columns, create_literal_df, project_columns
from tastemap.operators.features import RatingFeatureEncoder
from tastemap.operators.numeric import (
    bucketize,
    exact_cuts,
    exact_quantile,
    min_max_scale,
)
from tastemap.operators.one_hot import IdEncoder, one_hot_encode_ids
from tastemap.operators.statistics import (
    merge_moments,
    rating_moments,
    moments_to_stats,
)
from tastemap.operators.vocabulary import Vocabulary
from tastemap.operators.words import frequent_words
from tastemap.plans import features, text
from tastemap.plans.sql import TYPED_RATINGS_CTE
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    run_sql,
)


def values(spark, numbers, value_type="bigint"):
    return create_literal_df(
        spark, f"value {value_type}", [(number,) for number in numbers]
    )


def test_project_columns_renames_derives_and_drops(spark):
    df = create_literal_df(spark, "a int, b int", [(1, 2)])
    projected_df = project_columns(
        df, {"x": "b", "y": F.col("a") + 10, "z": F.lit("same")}
    )
    assert projected_df.first().asDict() == {"x": 2, "y": 11, "z": "same"}


def test_cast_columns_returns_null_instead_of_rounding_or_raising(spark):
    df = values(spark, [3.0, 3.7, math.nan, math.inf, 1e30, None], "double")
    assert collect_rows(cast_columns(df, {"value": "int"})) == [(3,)] + [(None,)] * 5
    assert collect_rows(cast_columns(df, {"value": "double"}).dropna()) == [
        (3.0,),
        (3.7,),
        (1e30,),
    ]
    assert collect_rows(cast_columns(values(spark, [2**31]), {"value": "int"})) == [
        (None,)
    ]


@pytest.mark.parametrize("bad_id", [None, -1, 2**31 - 1])
def test_one_hot_encoding_raises_on_invalid_id_unless_skipped(spark, bad_id):
    df = values(spark, [50, bad_id])
    with pytest.raises(ValueError, match="must hold ids"):
        one_hot_encode_ids(df, {"value": "vector"})
    (row,) = one_hot_encode_ids(df, {"value": "vector"}, skip_invalid=True).collect()
    assert (row.vector.size, row.vector.indices.tolist()) == (51, [50])


def test_min_max_scale_maps_constant_column_to_midpoint(spark):
    scaled_df = min_max_scale(values(spark, [4, 4, None]), "value", "scaled")
    assert_rows_equal(scaled_df, [(4, 0.5), (4, 0.5), (None, None)])


def test_bucketize_deduplicates_cut_points(spark):
    df = values(spark, [4, 3, 3, 1, None])
    bucketed_df = bucketize(df, "value", "bucket", exact_cuts(df, "value"))
    assert_rows_equal(bucketed_df, [(4, 3), (3, 2), (3, 2), (1, 1), (None, None)])


def test_exact_quantiles_on_skewed_data(spark, as_if_large):
    rng = random.Random(3)
    numbers = sorted(
        [rng.randrange(-(2**62), 2**62) for _ in range(20_001)] + [5] * 10_000
    )
    df = values(spark, [*numbers, None]).repartition(4)
    for q in (Fraction(1, 2), Fraction(9, 10), Fraction(1)):
        assert (
            exact_quantile(df, "value", q) == numbers[math.ceil(q * len(numbers)) - 1]
        )
    expected = [
        numbers[math.ceil(Fraction(cut * len(numbers), 7)) - 1] for cut in range(1, 7)
    ]
    assert exact_cuts(df, "value", 7) == expected


def test_merged_variance_is_numerically_stable_for_large_values(spark):
    numbers = [1e9 + offset for offset in (0, 1, 2, 4, 8, 8)]
    rows = [*zip([1, 1, 2, 2, 3, 4], numbers), (5, None)]
    df = create_literal_df(spark, "part int, rating double", rows)
    merged_df = merge_moments(
        rating_moments(df, "part").withColumn("part", F.lit(0)), "part"
    )
    expected = (0, 7, statistics.mean(numbers), statistics.variance(numbers))
    assert_rows_equal(moments_to_stats(merged_df), [expected])


def assert_approx_quantiles(cuts: list[int], counts: list[int]) -> None:
    """Assert that each cut point is an observed count within the rank error of its percentile."""
    counts, tolerance = sorted(counts), 0.001 * len(counts) + 1
    for percentile, cut in enumerate(cuts, start=1):
        ranks = [index + 1 for index, count in enumerate(counts) if count == cut]
        assert (
            min(abs(rank - percentile * len(counts) / 100) for rank in ranks)
            <= tolerance
        )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approximate_cut_points_and_buckets(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = [row[1] for row in run_sql(features.MOVIE_RATING_STATS_SQL, data_dir)]
    rows = sorted(collect_rows(features.approx_rating_count_cuts(spark, data_dir)))
    cuts = [row[1] for row in rows]
    assert len(cuts) == 99 and cuts == sorted(cuts)
    assert_approx_quantiles(cuts, counts)

    def get_bucket(count: int) -> int:
        return sum(cut <= count for cut in set(cuts))

    assert rows == [
        (i + 1, cut, get_bucket(cut), len(counts)) for i, cut in enumerate(cuts)
    ]
    movies_df = features.movie_rating_features(spark, data_dir)
    assert all(
        row.count_bucket == get_bucket(row.rating_count) for row in movies_df.collect()
    )
    assert_matches_sql(
        movies_df.select(movies_df.columns[:4]),
        features.MOVIE_RATING_STATS_SQL,
        data_dir,
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_distinct_raters_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""WITH {TYPED_RATINGS_CTE} SELECT movie_id, count(*), count(DISTINCT user_id) FROM typed
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY movie_id ORDER BY movie_id"""
    estimated = sorted(collect_rows(features.approx_distinct_raters(spark, data_dir)))
    exact = run_sql(sql, data_dir)
    for (*actual, estimate), (*expected, num_raters) in zip(
        estimated, exact, strict=True
    ):
        assert actual == expected
        assert (
            1 <= estimate <= expected[1]
            and abs(estimate - num_raters) <= 0.05 * num_raters + 1
        )


def assert_frequent_words(
    result_df, counts: dict[str, int], support: float, error: float
) -> None:
    total = sum(counts.values())
    rows = collect_rows(result_df)
    assert {word for word, cnt in counts.items() if cnt >= support * total} <= {
        r[0] for r in rows
    }
    for word, estimate, total_tokens in rows:
        assert total_tokens == total and counts[word] >= (support - error) * total
        assert abs(estimate - counts[word]) <= error * total


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_approx_frequent_words_is_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = dict(run_sql(text.WORD_COUNTS_SQL, data_dir))
    assert_frequent_words(
        text.approx_frequent_words(spark, data_dir), counts, 0.001, 0.0001
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    word_expr = "if(id % 3 = 0, concat('w', int(sqrt(id % 997))), string(id))"
    lines_df = spark.range(0, 300_000, 1, 6).selectExpr(f"{word_expr} AS line")
    counts = dict(collect_rows(lines_df.groupBy("line").count()))
    assert_frequent_words(frequent_words(lines_df, 0.01, 0.002), counts, 0.01, 0.002)


@pytest.mark.parametrize(
    "query",
    [
        features.approx_rating_count_cuts,
        features.approx_distinct_raters,
        features.movie_rating_features,
    ],
)
def test_empty_ratings_return_no_rows(spark, empty_dir, query):
    assert_rows_equal(query(spark, empty_dir), [])


def test_rating_encoder_applies_fitted_parameters_to_new_data(spark):
    schema = "rating_count long, avg_rating double"
    train_df = create_literal_df(
        spark, schema, [(10, 2.0), (20, 3.0), (30, 4.0), (40, None)]
    )
    encoder = RatingFeatureEncoder.fit(train_df, buckets=4, exact=True)
    encoded_df = encoder.transform(
        create_literal_df(spark, schema, [(5, 2.5), (25, 5.0)])
    )
    assert_rows_equal(encoded_df, [(5, 2.5, 0.25, 0), (25, 5.0, 1.5, 2)])


def test_id_encoder_uses_fitted_vector_size_for_new_ids(spark):
    encoder = IdEncoder.fit(values(spark, [3, 9]), ["value"])
    new_df = values(spark, [2, 10])
    encoded_df = encoder.transform(new_df, {"value": "vector"}, skip_invalid=True)
    assert collect_rows(encoded_df) == [(2, Vectors.sparse(10, [2], [1]))]
    with pytest.raises(ValueError, match="must hold ids"):
        encoder.transform(new_df, {"value": "vector"})


def test_one_hot_encodes_each_categorical_column_separately(spark):
    schema = "colour string, size string"
    rows = [("red", "s"), ("red", "l"), ("blue", "m")]
    vocabulary = Vocabulary.fit(
        create_literal_df(spark, schema, rows), ["colour", "size"]
    )
    new_df = create_literal_df(spark, schema, [("red", "m"), ("blue", "xl")])
    assert sorted(
        collect_rows(vocabulary.one_hot(new_df, {"colour": "c", "size": "s"}))
    ) == [
        ("blue", "xl", Vectors.sparse(1, [], []), Vectors.sparse(2, [], [])),
        ("red", "m", Vectors.sparse(1, [0], [1]), Vectors.sparse(2, [1], [1])),
    ]
