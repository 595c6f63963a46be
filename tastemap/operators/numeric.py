"""Quantiles, equal-frequency buckets and min-max scaling of numeric columns."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.numbers import integer_divide
from tastemap.operators.ordered import compute_running_totals

BUCKET_COUNT = 100

# The relative rank error of an approximate quantile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class MinMaxScaler:
    """Scales `lowest` to 0 and `highest` to 1. All values map to 0.5 if they are equal or None."""

    lowest: float | None
    highest: float | None

    @classmethod
    def fit(cls, rows: DataFrame, column: str) -> "MinMaxScaler":
        value = F.col(column).cast("double")
        return cls(*rows.agg(F.min(value), F.max(value)).first())

    def transform(self, rows: DataFrame, column: str, output: str) -> DataFrame:
        """Add the scaled `column` as `output`. Values outside the fitted range are not clipped."""
        value = F.col(column)
        min_value = F.lit(self.lowest).cast("double")
        scaled = F.try_divide(value - min_value, F.lit(self.highest) - min_value)
        return rows.withColumn(
            output, F.when(value.isNotNull(), F.coalesce(scaled, F.lit(0.5)))
        )


@dataclass(frozen=True)
class QuantileBucketer:
    """Bins values into buckets of approximately equal frequency in the training data."""

    cuts: list

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        column: str,
        buckets: int = BUCKET_COUNT,
        exact: bool = False,
    ) -> "QuantileBucketer":
        """Compute the cut points, using a quantile sketch unless `exact` is set."""
        return cls((exact_cuts if exact else approximate_cuts)(rows, column, buckets))

    def transform(self, rows: DataFrame, column: str, output: str) -> DataFrame:
        return bucketize(rows, column, output, self.cuts)


def min_max_scale(rows: DataFrame, column: str, output: str) -> DataFrame:
    """Add `column` scaled to [0, 1] as `output`. A constant column becomes 0.5."""
    return MinMaxScaler.fit(rows, column).transform(rows, column, output)


def approximate_cuts(rows: DataFrame, column: str, buckets: int = BUCKET_COUNT) -> list:
    """Estimate `buckets - 1` ascending cut points; empty if `column` has no non-null values."""
    quantiles = [cut / buckets for cut in range(1, buckets)]
    return (
        rows.agg(F.percentile_approx(column, quantiles, _SKETCH_ACCURACY)).first()[0]
        or []
    )


def exact_cuts(rows: DataFrame, column: str, buckets: int = BUCKET_COUNT) -> list:
    """Compute exact ascending cut points: cut j has rank ceil(j * n / buckets) among n values."""
    histogram, total = _cumulative_histogram(rows.select(F.col(column).alias("value")))
    if total == 0:
        return []
    first = integer_divide((F.col("through") - F.col("rows")) * buckets, total) + 1
    last = F.least(
        integer_divide(F.col("through") * buckets, total), F.lit(buckets - 1)
    )
    cuts = histogram.filter(first <= last).select(
        "value", F.explode(F.sequence(first, last))
    )
    return sorted(cut.value for cut in cuts.collect())


def bucketize(rows: DataFrame, column: str, output: str, cuts: list) -> DataFrame:
    """Add the number of distinct `cuts` at or below `column` as `output`, preserving nulls."""
    value = F.col(column)
    lower_cuts = F.filter(F.lit(sorted(set(cuts))), lambda cut: cut <= value)
    return rows.withColumn(output, F.when(value.isNotNull(), F.size(lower_cuts)))


def describe_bucket_boundaries(
    rows: DataFrame, column: str, buckets: int = BUCKET_COUNT
) -> DataFrame:
    """Return the approximate cut points as `(cut_no, cut_value, bucket, row_count)` rows."""
    quantiles = [cut / buckets for cut in range(1, buckets)]
    summary = rows.agg(
        F.percentile_approx(column, quantiles, _SKETCH_ACCURACY).alias("cuts"),
        F.count(column).alias("row_count"),
    )
    return summary.select("*", F.posexplode("cuts").alias("place", "cut_value")).select(
        (F.col("place") + 1).alias("cut_no"),
        "cut_value",
        F.array_position(F.array_distinct("cuts"), F.col("cut_value"))
        .cast("int")
        .alias("bucket"),
        "row_count",
    )


def exact_quantile(rows: DataFrame, column: str, quantile: Fraction):
    """Return the value at rank ceil(quantile * n) of the n non-null values, or None if n is 0.

    A quantile sketch first bounds the result. Clamping values to those bounds preserves the
    quantile, so only a small fraction of the distinct values needs to be shuffled.
    """
    margin = Fraction(10, _SKETCH_ACCURACY)
    quantile_range = [
        float(max(quantile - margin, 0)),
        float(min(quantile + margin, 1)),
    ]
    bounds = rows.agg(
        F.percentile_approx(column, quantile_range, _SKETCH_ACCURACY)
    ).first()[0]
    if bounds is None:
        return None
    clamped = F.least(F.greatest(F.col(column), F.lit(bounds[0])), F.lit(bounds[1]))
    values = rows.dropna(subset=column).select(clamped.alias("value"))
    histogram, total = _cumulative_histogram(values)
    candidates = histogram.filter(F.col("through") >= math.ceil(quantile * total))
    return candidates.agg(F.min("value")).first()[0]


def _cumulative_histogram(values: DataFrame) -> tuple[DataFrame, int]:
    """Return the count (`rows`) and cumulative count (`through`) per `value`, and the total."""
    histogram = values.dropna().groupBy("value").agg(F.count("*").alias("rows"))
    cumulative, totals = compute_running_totals(
        histogram, [F.col("value")], {"through": F.col("rows")}
    )
    return cumulative, totals["through"]
