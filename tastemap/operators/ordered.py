"""Skew-tolerant running sums and lags over ordered groups of any size.

A window function processes each group in a single task. This module first estimates group sizes
from a small sample. If any group is skewed, a second, bounded sample selects boundaries that split
it into slices. Slices are processed by separate tasks, then corrected using a small summary of the
preceding slices. Sampling only affects how the work is partitioned: the result always matches a
plain window, and every row is shuffled once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tastemap.operators.groups import top_k_per_group
from tastemap.scratch import materialize, materialize_with_metrics
from tastemap.sizing import get_shuffle_partitions, get_small_group_threshold

# The slice count bounds the size of the sample and of every broadcast in this module.
_MAX_SLICES = 1 << 16
_SLICES_PER_TASK = 16
_SAMPLES_PER_SLICE = 16
# Groups with fewer slices than this fit easily in one task and are not split.
_MIN_SLICES_TO_SPLIT = 8
# Expected sample size during skew detection for a group at the small-group threshold.
_SAMPLES_PER_SMALL_GROUP = 64


@dataclass(frozen=True)
class Lag:
    """A lag of `column` by `distance` rows; null for the first `distance` rows of a group."""

    column: str
    distance: int = 1


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    *,
    running: Mapping[str, Column] | None = None,
    preceding: Mapping[str, Lag] | None = None,
    slice_column: str | None = None,
    row_count: int | None = None,
    is_skewed: bool = False,
) -> DataFrame:
    """Add running sum and lag columns within each group, sorted ascending by `order_by`.

    `running` maps output names to non-null weights summed through the current row, and `preceding`
    maps output names to lags. Ties are ordered arbitrarily. Groups with a null key are never split.
    `df` is scanned twice, so materialize it if it is expensive to compute. Passing a known
    `row_count` can skip the first scan (skew detection), and setting `is_skewed` always does.

    `slice_column` names an output column for the slice index, which is null in unsplit groups.
    Grouping by the keys and that column needs no further shuffle.
    """
    running, preceding = running or {}, preceding or {}
    columns = [*df.columns, *running, *preceding]
    columns += [F.col("_slice").alias(slice_column)] if slice_column else []
    lag_columns = {lag.column for lag in preceding.values()}
    is_skewed = is_skewed or _has_hot_key(df, list(keys), row_count)
    if is_skewed and (
        slices := _Slices.cut(materialize(df), list(keys), order_by, lag_columns)
    ):
        windowed = slices.scan(running, preceding)
    else:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        windowed = _with_null_slice(_apply_window(df, window, running, preceding))
    return windowed.select(columns)


def with_skew_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], slice_column: str
) -> DataFrame:
    """Add a slice index that increases with `order_by` in skewed groups and is null elsewhere."""
    is_skewed = _has_hot_key(df, list(keys), None)
    slices = is_skewed and _Slices.cut(materialize(df), list(keys), order_by, set())
    sliced = slices.rows if slices else _with_null_slice(df)
    return sliced.select(*df.columns, F.col("_slice").alias(slice_column))


def compute_running_totals(
    df: DataFrame, order_by: Sequence[Column], running: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Return global running sums in ascending `order_by` order, and the grand total of each."""
    materialized, (count, *totals) = materialize_with_metrics(
        df, F.count("*"), *map(F.sum, running.values())
    )
    # Hide the constant key from the optimizer to avoid the unpartitioned window warning.
    keyed = materialized.withColumn("_table", F.explode(F.array(F.lit(0))))
    windowed = with_window_columns(
        keyed, ["_table"], order_by, running=running, row_count=count
    )
    return windowed.drop("_table"), {
        name: total or 0 for name, total in zip(running, totals)
    }


def _with_null_slice(df: DataFrame) -> DataFrame:
    return df.withColumn("_slice", F.lit(None).cast("int"))


def _has_hot_key(df: DataFrame, keys: list[str], row_count: int | None) -> bool:
    """Estimate whether a group exceeds the small-group threshold and half an average partition."""
    threshold = get_small_group_threshold(df.sparkSession)
    if row_count is not None and row_count <= threshold:
        return False
    rate = _SAMPLES_PER_SMALL_GROUP / max(threshold, _SAMPLES_PER_SMALL_GROUP)
    sizes = (
        df.select(keys)
        .sample(rate, seed=0)
        .groupBy(keys)
        .agg(F.count("*").alias("_rows"))
    )
    max_size, total = sizes.agg(F.max("_rows"), F.sum("_rows")).first()
    rows_per_task = (total or 0) / get_shuffle_partitions(df.sparkSession)
    return (max_size or 0) > max(
        threshold * rate, rows_per_task * _MIN_SLICES_TO_SPLIT / _SLICES_PER_TASK
    )


def _apply_window(
    df: DataFrame,
    window: WindowSpec,
    running: Mapping[str, Column],
    preceding: Mapping[str, Lag],
) -> DataFrame:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {
        name: F.sum(weight).over(cumulative_window) for name, weight in running.items()
    }
    lags = {
        name: F.lag(lag.column, lag.distance).over(window)
        for name, lag in preceding.items()
    }
    return df.withColumns(sums | lags)


@dataclass(frozen=True)
class _Slices:
    """Rows with a `_slice` index that is non-decreasing in `place`, their full sort key.

    `cuts` has one row per split group; `_slice` is null in all other groups. Its `_cuts` array
    holds the slice boundaries: the sort key of the last row of every slice except the final one.
    """

    rows: DataFrame
    cuts: DataFrame
    keys: list[str]
    place: list[str]

    @classmethod
    def cut(
        cls,
        source_df: DataFrame,
        keys: list[str],
        order_by: Sequence[Column],
        lag_columns: set[str],
    ) -> "_Slices | None":
        """Split a materialized DataFrame into slices; return None if no group is large enough."""
        # The file row index is a deterministic tiebreaker, so boundaries can split duplicate rows.
        sort_exprs = [*order_by, F.col("_metadata.row_index")]
        sort_columns = {
            f"_order_{index}": column for index, column in enumerate(sort_exprs)
        }
        df = source_df.withColumns(sort_columns)
        sort_key = [*sort_columns, *sorted(lag_columns)]
        cuts, (max_cuts,) = materialize_with_metrics(
            _sample_slice_boundaries(df, keys, sort_key), F.max(F.size("_cuts"))
        )
        if not max_cuts:
            return None
        df = _assign_slices(
            df.join(F.broadcast(cuts), keys, "left"), F.struct(*sort_key), max_cuts
        )
        return cls(df.drop("_cuts"), cuts, keys, sort_key)

    def scan(
        self, running: Mapping[str, Column], preceding: Mapping[str, Lag]
    ) -> DataFrame:
        window = Window.partitionBy(*self._slice_key).orderBy(*self.place)
        df = _apply_window(self.rows, window, {**running, "_row": F.lit(1)}, preceding)
        if running:
            df = df.join(
                F.broadcast(self._sums_before(running)), self._slice_key, "left"
            )
            offsets = {
                name: F.coalesce(F.col("_offsets")[name], F.lit(0)) for name in running
            }
            df = df.withColumns({name: F.col(name) + offsets[name] for name in running})
        if preceding:
            max_lag = max(lag.distance for lag in preceding.values())
            df = df.join(
                F.broadcast(self._rows_before(max_lag)), self._slice_key, "left"
            )
            df = df.withColumns(
                {name: _lag_across_slices(name, lag) for name, lag in preceding.items()}
            )
        return df

    @property
    def _slice_key(self) -> list[str]:
        return [*self.keys, "_slice"]

    @property
    def _split_rows(self) -> DataFrame:
        return self.rows.filter(F.col("_slice").isNotNull())

    @property
    def _in_slice_order(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def _sums_before(self, running: Mapping[str, Column]) -> DataFrame:
        """Return one row per slice, with the sums over its group's earlier slices in `_offsets`."""
        sums = (F.sum(weight).alias(name) for name, weight in running.items())
        per_slice = self._split_rows.groupBy(self._slice_key).agg(*sums)
        prior_slices = self._in_slice_order.rowsBetween(Window.unboundedPreceding, -1)
        offsets = F.struct(
            *(F.sum(name).over(prior_slices).alias(name) for name in running)
        )
        return per_slice.select(*self._slice_key, offsets.alias("_offsets"))

    def _rows_before(self, max_lag: int) -> DataFrame:
        """Return one row per slice, with enough preceding rows in `_earlier` to cover `max_lag`."""
        if max_lag == 1:
            cuts = self.cuts.select(*self.keys, F.posexplode("_cuts"))
            return cuts.select(*self.keys, F.col("pos") + 1, F.array("col")).toDF(
                *self._slice_key, "_earlier"
            )
        descending_order = [F.desc(name) for name in self.place]
        tails = (
            top_k_per_group(
                self._split_rows, self._slice_key, descending_order, max_lag
            )
            .groupBy(self._slice_key)
            .agg(F.sort_array(F.collect_list(F.struct(*self.place))).alias("tail"))
        )
        prior_tails = F.collect_list("tail").over(
            self._in_slice_order.rowsBetween(-max_lag, -1)
        )
        return tails.select(*self._slice_key, F.flatten(prior_tails).alias("_earlier"))


def _assign_slices(df: DataFrame, sort_key: Column, max_cuts: int) -> DataFrame:
    """Add `_slice`, the number of `_cuts` below `sort_key`, using binary search.

    One projection per bit keeps the search in generated code. The final `explode` is an optimizer
    barrier: without it, the join key would be inlined into an exponentially large expression.
    """
    index = F.col("_slice")
    df = df.withColumn("_slice", F.lit(0))
    for bit in reversed(range(max_cuts.bit_length())):
        is_above_cut = F.get("_cuts", index + (2**bit - 1)) < sort_key
        df = df.withColumn("_slice", index + F.when(is_above_cut, 2**bit).otherwise(0))
    return df.withColumn(
        "_slice", F.explode(F.array(F.when(F.col("_cuts").isNotNull(), index)))
    )


def _lag_across_slices(name: str, lag: Lag) -> Column:
    """Return lag column `name`, reading from `_earlier` when the lag crosses a slice boundary."""
    offset = F.col("_row") - lag.distance - 1
    prior_slice_value = F.try_element_at("_earlier", offset.cast("int"))[lag.column]
    return F.when(offset < 0, prior_slice_value).otherwise(F.col(name))


def _sample_slice_boundaries(
    df: DataFrame, keys: list[str], sort_key: list[str]
) -> DataFrame:
    """Return one row per group large enough to split, with evenly spaced boundaries in `_cuts`."""
    num_slices = min(
        _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_SLICES
    )
    rows_per_slice = max(df.count() // num_slices, 1)
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sorted_samples = F.sort_array(F.collect_list(F.struct(*sort_key)))
    return (
        df.sample(stride / rows_per_slice, seed=0)
        .groupBy(keys)
        .agg(
            F.filter(sorted_samples, lambda _, index: (index + 1) % stride == 0).alias(
                "_cuts"
            )
        )
        .filter(F.size("_cuts") >= _MIN_SLICES_TO_SPLIT)
    )
