"""Base class for tables that are updated incrementally, without reprocessing historical rows."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.scratch import scratch_scope
from tastemap.sizing import get_small_group_threshold
from tastemap.sources.commits import CommitLog, DatasetWriter, Part

_ROWS_DATASET = "rows"
_MAX_PARTS = 16
# The base part (oldest and largest) is rewritten only once deltas reach this fraction of its size.
_REWRITE_RATIO = 0.1


class IncrementalTable(ABC):
    """A persisted merge-on-read aggregate table, updated one batch at a time.

    Each batch is aggregated and committed as a delta, without rewriting the table. Deltas are
    merged by `keys` on read, and permanently on compaction. Journals are append-only auxiliary
    tables that commit atomically with the deltas.
    """

    keys: ClassVar[list[str]]

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._log = CommitLog(spark, path)

    @abstractmethod
    def summarise(self, batch: DataFrame, write_dataset: DatasetWriter) -> DataFrame:
        """Compute a batch's delta, with one row per key. `write_dataset` appends to a journal."""

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key. Must be commutative and associative."""

    def present(self, df: DataFrame) -> DataFrame:
        """Convert merged aggregates to the output schema."""
        return df

    def condense(self, journal_name: str, entries: DataFrame) -> DataFrame:
        """Return the journal entries to retain on compaction."""
        return entries

    @property
    def version(self) -> int:
        """The zero-based number of the latest committed batch, or -1 if there is none."""
        return self._log.version

    def add(self, batch: DataFrame, **journals: DataFrame) -> None:
        """Atomically commit one batch along with any entries for `journals`."""
        with scratch_scope(self.spark), self._log.commit() as write_dataset:
            write_dataset(_ROWS_DATASET, self.summarise(batch, write_dataset))
            for name, entries in journals.items():
                write_dataset(name, entries)
        if len(self._log.parts()) > _MAX_PARTS:
            self.compact()

    def preview(self, batch: DataFrame) -> DataFrame:
        """Return the delta for `batch` in the output schema, without committing it."""
        return self.present(self.summarise(batch, lambda _, df: df))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest."""
        return self.present(self.read_merged(version))

    def read_merged(self, version: int | None = None) -> DataFrame:
        """Like `read`, but return the aggregates in their storage schema."""
        parts = self._log.parts(version)
        if not parts:
            raise FileNotFoundError(f"Nothing has been added to {self.path} yet.")
        return self._merged(parts)

    def journal(self, name: str) -> DataFrame | None:
        """Return all committed entries of a journal, or None if it was never written."""
        return self._log.read(name, self._log.parts())

    def compact(self) -> None:
        """Merge the pending deltas and persist the resulting updates, inserts and deletes."""
        parts = self._log.parts()
        size_in_bytes = self._log.size_in_bytes
        if size_in_bytes(parts[1:]) < _REWRITE_RATIO * size_in_bytes(parts[:1]):
            parts = parts[1:]
        if len(parts) < 2:
            return
        with self._log.commit(replacing=parts) as write_dataset:
            write_dataset(_ROWS_DATASET, self._merged(parts))
            for journal_name in set().union(*(part.datasets for part in parts)) - {
                _ROWS_DATASET
            }:
                write_dataset(
                    journal_name,
                    self.condense(journal_name, self._log.read(journal_name, parts)),
                )

    def _merged(self, parts: list[Part]) -> DataFrame:
        base = self._log.read(_ROWS_DATASET, parts[:1])
        deltas = self._log.read(_ROWS_DATASET, parts[1:])
        if deltas is None:
            return base
        row_threshold = get_small_group_threshold(self.spark)
        if base.count() <= row_threshold or deltas.count() > row_threshold:
            return self.merge(base.union(deltas))
        # Small deltas on a large table: broadcast their keys to avoid shuffling unchanged rows.
        changed_keys = F.broadcast(deltas.select(self.keys))
        updated = self.merge(
            base.join(changed_keys, self.keys, "left_semi").unionByName(deltas)
        )
        return updated.unionByName(base.join(changed_keys, self.keys, "left_anti"))
