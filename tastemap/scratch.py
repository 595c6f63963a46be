"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, fixes non-deterministic results,
and gives Spark accurate size statistics for join planning.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Row, SparkSession

from tastemap.filesystem import TemporaryDirectory

_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_paths: ContextVar[set[str] | None] = ContextVar("scope_paths", default=None)
_run_folders: dict[tuple[SparkContext, str], TemporaryDirectory] = {}
_run_folders_lock = Lock()


def new_scratch_path(spark: SparkSession, label: str = "table") -> str:
    """Return a new path on shared storage, valid until the application or current scope ends."""
    path = _get_run_folder(spark).new_path(label)
    if (scope_paths := _scope_paths.get()) is not None:
        scope_paths.add(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete a block's scratch tables on exit so they do not accumulate in a long-running job.

    A result must be written out inside the block or passed to the yielded function, which
    materializes it and transfers ownership to the enclosing scope.
    """
    parent_paths, paths = _scope_paths.get(), set()

    def retain(df: DataFrame) -> DataFrame:
        materialized_df = materialize(df)
        retained_paths = paths & {_table_paths[materialized_df]}
        paths.difference_update(retained_paths)
        if parent_paths is not None:
            parent_paths.update(retained_paths)
        return materialized_df

    token = _scope_paths.set(paths)
    try:
        yield retain
    finally:
        _scope_paths.reset(token)
        for path in paths:
            _get_run_folder(spark).remove(path)


def keeps_only_result[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Wrap a DataFrame function to materialize its small result and drop intermediate tables."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        df = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        )
        with scratch_scope(df.sparkSession) as retain:
            return retain(materialize_small(compute(*args, **kwargs)))

    return wrapper


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and return a scan of it. No-op if already materialized."""
    if df in _table_paths:
        return df
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _table_paths[materialized_df] = path
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Row]:
    """Materialize `df` and return it with `aggregates` computed over the materialized rows."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.agg(*aggregates).first()


def materialize_small(df: DataFrame) -> DataFrame:
    """Materialize a table far smaller than the job's input, coalescing to two files per core.

    Shuffle partitions are sized for that input, so each task would otherwise write a tiny file.
    """
    if df in _table_paths:
        return df
    return materialize(df.coalesce(2 * df.sparkSession.sparkContext.defaultParallelism))


def drop_scratch_table(df: DataFrame) -> None:
    """Delete a scratch table that will not be read again. No-op for any other DataFrame."""
    if path := _table_paths.pop(df, None):
        _get_run_folder(df.sparkSession).remove(path)


def _get_run_folder(spark: SparkSession) -> TemporaryDirectory:
    """Return this application's scratch directory. Nothing outside it is ever deleted."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = Path(tempfile.gettempdir()).as_uri()
    with _run_folders_lock:
        if (sc, checkpoint_dir) not in _run_folders:
            _run_folders[sc, checkpoint_dir] = TemporaryDirectory(sc, checkpoint_dir)
        return _run_folders[sc, checkpoint_dir]
