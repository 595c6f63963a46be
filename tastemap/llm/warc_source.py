"""Python data source that provides the `warc` format for `spark.read` and `DataFrame.write`.

Predicates on any column except `headers`, `payload` and `body` are pushed down to the scan. WARC
header predicates are evaluated before HTTP header predicates. The rest of a non-matching record is
skipped, and payloads are only read if a selected column needs them.

Prefer `read_warc` to `spark.read.format("warc")`. Spark 4.1 retains the filters last pushed down to
a Python source, so a directly loaded DataFrame returns wrong rows when reused with other filters.
"""

import gzip
import io
import operator
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tastemap.llm.http_bodies import decode_body
from tastemap.llm.storage import resolve_filesystem
from tastemap.llm.warc_records import (
    CorruptArchiveError,
    Record,
    build_gzip_member,
    read_records,
    serialize_record,
)

# Maps each header column to its WARC header name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
SCHEMA = StructType(
    [
        *(StructField(name, StringType()) for name in HEADER_COLUMNS),
        StructField("content_length", LongType()),
        StructField("file", StringType()),
        StructField("headers", MapType(StringType(), StringType())),
        StructField("http_status", LongType()),
        StructField("http_content_type", StringType()),
        StructField("payload", BinaryType()),
    ]
)

# Returns a record's value for the given column name.
_ColumnGetter = Callable[[str], object]

_HTTP_COLUMNS = ("http_status", "http_content_type")
_CONTENT_COLUMNS = ("payload", "body")
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_SUFFIXES = (".warc", ".warc.gz")
_MAX_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 1024
_TARGET_FILE_BYTES = 128 << 20
_OPEN_COST_BYTES = 256 << 10


def register(spark: SparkSession) -> None:
    """Register the `warc` data source with the session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark resolves Python sources through the thread's active session, which a new thread lacks.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: Column | str = "true",
    skip_damaged: bool = False,
) -> DataFrame:
    """Read records from one archive, or from all `.warc` and `.warc.gz` files under a directory.

    `headers` contains all headers keyed by lowercase name; missing headers are null. A corrupt file
    raises an error unless `skip_damaged` is set, which keeps the records read so far and continues
    with the next file.

    In addition to the `SCHEMA` columns, `columns` accepts any header name (e.g. `WARC-IP-Address`)
    and `body`: the dechunked, decompressed HTTP payload, or null if decoding fails.

    The `where` predicate on those columns is pushed down to the scan. Later filters are not, so the
    result is safe to reuse across queries.
    """
    register(spark)
    schema = StructType([_get_schema_field(name) for name in columns or SCHEMA.names])
    options = {
        "tasks": spark.sparkContext.defaultParallelism,
        "skipDamaged": skip_damaged,
    }
    records = (
        spark.read.format(WarcDataSource.name())
        .schema(schema)
        .options(**options)
        .load(path)
    )
    # The second predicate is always true; it acts as a pushdown barrier for later filters.
    return records.where(where).where(F.spark_partition_id() >= 0)


def write_warc(records: DataFrame, path: str, **options: int) -> None:
    """Append the records to a directory as new WARC files.

    `records` has a `block` column, any of the header columns, and an optional map of extra
    `headers`. Set `compressionLevel` to 0 for uncompressed files; `fileBytes` is the rollover size.
    """
    register(records.sparkSession)
    records.write.format(WarcDataSource.name()).mode("append").options(**options).save(
        path
    )


class WarcDataSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are only ever added to a folder; use the mode 'append'."
            )
        return WarcWriter(self.options)


class WarcReader(datasource.DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType):
        self._path, self._schema = options["path"], schema
        self._tasks = int(options.get("tasks", 1))
        self._skip_damaged = options.get("skipDamaged") == "true"
        self._tests: list[Callable[[_ColumnGetter], bool | None]] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        filters = sorted(
            filters,
            key=lambda condition: _get_filter_column(condition) in _HTTP_COLUMNS,
        )
        predicates = [_compile_filter(condition) for condition in filters]
        self._tests += filter(None, predicates)
        return [
            condition
            for condition, predicate in zip(filters, predicates)
            if predicate is None
        ]

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack whole files, largest first, into partitions of roughly equal size.

        Files are not splittable: a record boundary is indistinguishable from a record header
        embedded in a payload.
        """
        archives = sorted(self._archives(), key=lambda info: (-info.size, info.path))
        target_bytes = min(
            sum(info.size + _OPEN_COST_BYTES for info in archives) / self._tasks,
            _TARGET_FILE_BYTES,
        )
        file_groups, group_bytes = [[]], 0
        for info in archives:
            if group_bytes and group_bytes + info.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(info.path)
            group_bytes += info.size + _OPEN_COST_BYTES
        return [datasource.InputPartition(paths) for paths in file_groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = (row for path in partition.value for row in self._rows(path))
        for batch in _chunk_by_size(rows, _estimate_row_bytes, _MAX_BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(list(batch), schema)

    def _archives(self) -> list[fs.FileInfo]:
        filesystem, root = resolve_filesystem(self._path)
        if (info := filesystem.get_file_info(root)).is_file:
            return [info]
        entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        return [
            info for info in entries if info.is_file and info.path.endswith(_SUFFIXES)
        ]

    def _rows(self, path: str) -> Iterator[dict]:
        try:
            with resolve_filesystem(self._path)[0].open_input_file(path) as file:
                for record in read_records(
                    io.BufferedReader(file, _OPEN_COST_BYTES), file.size()
                ):
                    get_value = partial(_get_column_value, record, path)
                    if all(predicate(get_value) for predicate in self._tests):
                        yield {
                            column: get_value(column) for column in self._schema.names
                        }
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            if not self._skip_damaged:
                raise CorruptArchiveError(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    paths: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes temporary `.open` files and renames them when the job commits.

    This keeps output from failed or duplicate task attempts from being read as archives.
    """

    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._level = int(options.get("compressionLevel", 3))
        self._file_bytes = int(options.get("fileBytes", _TARGET_FILE_BYTES))

    def write(self, batches: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = resolve_filesystem(self._path)
        slices = (
            batch[i : i + 256] for batch in batches for i in range(0, len(batch), 256)
        )
        records = (
            self._encoded(row)
            for batch_slice in slices
            for row in batch_slice.to_pylist()
        )
        paths = []
        for chunk in _chunk_by_size(records, len, self._file_bytes):
            filesystem.create_dir(output_dir)
            paths.append(
                f"{output_dir}/{uuid.uuid4().hex}.warc{'.gz' if self._level else ''}"
            )
            with filesystem.open_output_stream(
                f"{paths[-1]}.open", buffer_size=_OPEN_COST_BYTES
            ) as file:
                file.writelines(chunk)
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, output_dir = resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            filesystem.move(f"{path}.open", path)

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, _ = resolve_filesystem(self._path)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            filesystem.delete_file(f"{path}.open")

    def _encoded(self, row: dict) -> bytes:
        headers = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
        reserved = {"content-length", *map(str.lower, headers)}
        headers |= [
            pair for pair in row.get("headers") or () if pair[0].lower() not in reserved
        ]
        record = serialize_record(headers, row["block"] or b"")
        return build_gzip_member(record, self._level) if self._level else record


def _get_schema_field(column: str) -> StructField:
    if column == "body":
        return StructField(column, BinaryType())
    return StructField(column, StringType()) if "-" in column else SCHEMA[column]


def _get_column_value(record: Record, path: str, column: str) -> object:
    match column:
        case "content_length":
            return record.length
        case "file":
            return path
        case "headers" | "http_status" | "payload":
            return getattr(record, column)
        case "http_content_type":
            return record.http_headers.get("content-type")
        case "body":
            return decode_body(record.payload, record.http_headers)
    return record.headers.get(HEADER_COLUMNS.get(column, column).lower())


def _estimate_row_bytes(row: dict) -> int:
    return _ROW_OVERHEAD_BYTES + sum(
        len(row.get(column) or b"") for column in _CONTENT_COLUMNS
    )


def _get_filter_column(condition: datasource.Filter) -> str:
    is_negated = isinstance(condition, datasource.Not)
    return _get_filter_column(condition.child) if is_negated else condition.attribute[0]


def _compile_filter(
    condition: datasource.Filter,
) -> Callable[[_ColumnGetter], bool | None] | None:
    """Compile a filter to a predicate with SQL three-valued logic; return None if unsupported."""
    if isinstance(condition, datasource.Not):
        inner = _compile_filter(condition.child)
        return inner and (
            lambda row: None if (result := inner(row)) is None else not result
        )
    column = _get_filter_column(condition)
    if column in ("headers", *_CONTENT_COLUMNS):
        return None
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return lambda row: (row(column) is None) == isinstance(
            condition, datasource.IsNull
        )
    if compare := _COMPARISONS.get(type(condition)):
        return lambda row: (
            None if row(column) is None else compare(row(column), condition.value)
        )
    return None


def _chunk_by_size(
    items: Iterator, size_of: Callable, limit: int
) -> Iterator[Iterator]:
    """Lazily split `items` into chunks, ending each once its total size reaches `limit`."""

    def iter_chunk(first) -> Iterator:
        total = 0
        for item in chain([first], items):
            yield item
            total += size_of(item)
            if total >= limit:
                return

    return map(iter_chunk, items)
