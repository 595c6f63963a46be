"""An append-only directory of Parquet datasets with atomic, versioned commits.

Each commit writes a new subdirectory (a part) that is visible only once it claims its version range.
A claim is a marker directory that names the part and is moved into place only if none exists, so
the later of two concurrent writers gets an error. No data is overwritten, moved or deleted, so an
interrupted writer leaves the latest version readable.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemap.filesystem import Location

_PART_NAME_PATTERN = re.compile(r"v(\d+)-(\d+)-[0-9a-f]+")

# Writes a DataFrame as a named dataset of an open commit and returns a scan of the written data.
DatasetWriter = Callable[[str, DataFrame], DataFrame]


class StaleTableError(RuntimeError):
    """Another writer has committed a version since this table was opened."""


@dataclass
class Part:
    """A directory containing the datasets for versions `first` through `last`."""

    spark: SparkSession
    path: str
    first: int
    last: int

    @cached_property
    def datasets(self) -> set[str]:
        return set(Location(self.spark, self.path).child_names())

    @cached_property
    def is_committed(self) -> bool:
        part_names = filter(_PART_NAME_PATTERN.fullmatch, self._claim.child_names())
        return min(part_names, default=None) == self._name

    def commit(self) -> bool:
        """Try to claim the version range and return whether the commit succeeded."""
        Location(self.spark, f"{self.path}/_claim/{self._name}").create_empty_file()
        if not self._claim.exists():
            Location(self.spark, f"{self.path}/_claim").move_to(self._claim)
        return self.is_committed

    @property
    def _name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def _claim(self) -> Location:
        return Location(self.spark, f"{self.path.rpartition('-')[0]}.claim")


class CommitLog:
    """A snapshot of a directory's parts at open time, plus those committed by this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._schemas: dict[str, StructType] = {}
        self._ending_at: dict[int, list[Part]] = defaultdict(list)
        for name in Location(spark, path).child_names():
            if match := _PART_NAME_PATTERN.fullmatch(name):
                part = Part(spark, f"{path}/{name}", *map(int, match.groups()))
                self._ending_at[part.last].append(part)
        versions_desc = sorted(self._ending_at, reverse=True)
        self._version = next(
            (version for version in versions_desc if self._committed(version)), -1
        )

    @property
    def version(self) -> int:
        """The latest committed version, starting at 0, or -1 if there are no commits."""
        return self._version

    def parts(self, version: int | None = None) -> list[Part]:
        """Return the fewest parts needed to reconstruct a version, oldest first."""
        end_version = self._version if version is None else version
        selected_parts = []
        if end_version > self._version:
            raise ValueError(f"{self._path} has no version {version}.")
        while end_version >= 0:
            selected_parts.append(
                min(self._committed(end_version), key=lambda part: part.first)
            )
            end_version = selected_parts[-1].first - 1
        return selected_parts[::-1]

    def read(self, dataset: str, parts: list[Part]) -> DataFrame | None:
        """Read a dataset from `parts`, or return None if no part contains it."""
        paths = [f"{part.path}/{dataset}" for part in parts if dataset in part.datasets]
        if not paths:
            return None
        if dataset not in self._schemas:
            self._schemas[dataset] = self._spark.read.parquet(paths[-1]).schema
        return self._spark.read.schema(self._schemas[dataset]).parquet(*paths)

    def size_in_bytes(self, parts: list[Part]) -> int:
        return sum(Location(self._spark, part.path).size_in_bytes() for part in parts)

    @contextmanager
    def commit(self, replacing: list[Part] | None = None) -> Iterator[DatasetWriter]:
        """Open a commit for the next version, or to compact consecutive parts in `replacing`."""
        start_version = end_version = self.version + 1
        if replacing:
            start_version = replacing[0].first
            end_version = replacing[-1].last
        part_path = (
            f"{self._path}/v{start_version:08d}-{end_version:08d}-{uuid.uuid4().hex}"
        )

        def write_dataset(dataset: str, df: DataFrame) -> DataFrame:
            df.write.parquet(f"{part_path}/{dataset}")
            self._schemas[dataset] = df.schema
            return self._spark.read.schema(df.schema).parquet(f"{part_path}/{dataset}")

        yield write_dataset
        part = Part(self._spark, part_path, start_version, end_version)
        # A compaction conflict is safe to ignore: another writer has compacted the same versions.
        if not part.commit() and not replacing:
            raise StaleTableError(
                f"{self._path} already has a version {end_version}; open it again."
            )
        self._ending_at[end_version].append(part)
        self._version = max(self._version, end_version)

    def _committed(self, end_version: int) -> list[Part]:
        return [part for part in self._ending_at[end_version] if part.is_committed]
