"""Test that the core operators return exact results and distribute skewed keys across tasks."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastemap.operators.columns import create_literal_df
from tastemap.operators.groups import lookup_join, top_k_per_group, global_aggregate
from tastemap.operators.ordered import Lag, compute_running_totals, with_window_columns
from tastemap.operators.sequences import adjacent_pairs
from tastemap.sizing import SMALL_GROUP_SETTING
from tests.comparison import assert_rows_equal, executed_plan, collect_rows


def brute_force_scan(rows: list[tuple], lag_offsets: list[int]) -> list[tuple]:
    result = []
    for key in {row[0] for row in rows}:
        values = sorted(value for row_key, value in rows if row_key == key)
        for index, (value, total) in enumerate(
            zip(values, itertools.accumulate(values))
        ):
            lagged = [
                values[index - offset] if index >= offset else None
                for offset in lag_offsets
            ]
            result.append((key, value, total, *lagged))
    return result


@pytest.mark.parametrize(
    ("small_rows", "tasks"),
    [("1000000", "8"), ("0", "2"), ("0", "100")],
    ids=["whole groups", "long slices", "one-row slices"],
)
def test_window_columns_match_brute_force_at_any_slice_size(
    spark, configure, small_rows, tasks
):
    configure({SMALL_GROUP_SETTING: small_rows, "spark.sql.shuffle.partitions": tasks})
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 10 + list("abcdefghij")
    rows = [(rng.choice(keys), rng.randrange(-50, 50)) for _ in range(400)] + [
        ("hot", 7)
    ] * 150
    result_df = with_window_columns(
        create_literal_df(spark, "key string, value bigint", rows),
        ["key"],
        [F.col("value")],
        running={"total": F.col("value")},
        preceding={"one": Lag("value"), "five": Lag("value", 5)},
    )
    assert_rows_equal(result_df, brute_force_scan(rows, [1, 5]))


def test_global_running_totals(spark, as_if_large):
    result_df, totals = compute_running_totals(
        spark.range(500), [-F.col("id")], {"rank": F.lit(1)}
    )
    assert totals == {"rank": 500}
    assert_rows_equal(result_df, [(value, 500 - value) for value in range(500)])


@pytest.mark.parametrize("ts", ["id", "0"], ids=["one user", "identical rows"])
def test_skewed_user_is_split_across_partitions(spark, configure, ts):
    configure(
        {
            SMALL_GROUP_SETTING: "0",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    likes_df = spark.range(60_000).selectExpr(
        "id % 1 AS user_id", "7 AS movie_id", f"{ts} AS ts"
    )
    pairs = collect_rows(
        adjacent_pairs(likes_df).select(F.spark_partition_id(), "pair_no")
    )
    assert sorted(pair_no for _, pair_no in pairs) == list(range(1, 60_000))
    assert (
        max(Counter(partition_id for partition_id, _ in pairs).values()) < 60_000 / 10
    )


def test_adjacent_pairs_supports_thousands_of_shuffle_partitions(spark, configure):
    configure({SMALL_GROUP_SETTING: "0", "spark.sql.shuffle.partitions": "5000"})
    likes_df = spark.range(70_000).selectExpr(
        "id % 1 AS user_id", "id AS movie_id", "id AS ts"
    )
    assert_rows_equal(
        adjacent_pairs(likes_df), [(0, n, n - 1, n) for n in range(1, 70_000)]
    )


def test_skewed_user_is_split_when_input_is_highly_compressed(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 500_000, 1, 1).selectExpr(
        "1L AS user_id", "7L AS movie_id", "0L AS ts"
    )
    df.write.parquet(f"{tmp_path}/log")
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 20_000
    pairs_df = adjacent_pairs(spark.read.parquet(f"{tmp_path}/log"))
    partition_sizes = collect_rows(
        pairs_df.groupBy(F.spark_partition_id()).agg(F.count("pair_no"))
    )
    assert sum(row_count for _, row_count in partition_sizes) == 499_999
    assert max(row_count for _, row_count in partition_sizes) < 500_000 / 4


def test_lookup_join_uses_skew_join_when_table_cannot_be_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "xxhash64(id)"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in executed_plan(joined_df)


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    top_k_df = top_k_per_group(df, ["key"], [F.desc("id")], 2, "rank")
    assert_rows_equal(top_k_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "2, Partial" in executed_plan(top_k_df)


def test_global_aggregate_avoids_join(spark):
    df = spark.range(1, 5)
    fractions_df = df.select(F.col("id") / global_aggregate(df, F.sum("id")))
    assert_rows_equal(fractions_df, [(0.1,), (0.2,), (0.3,), (0.4,)])
    assert "Join" not in executed_plan(fractions_df)
