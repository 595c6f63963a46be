"""Exactly-once ingestion into an incremental table, from a stream or from CSV deliveries.

A table must use the same ingestion mode for its entire lifetime.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tastemap.filesystem import Location
from tastemap.operators.groups import lookup_join
from tastemap.operators.ratings import RATING_TYPES
from tastemap.scratch import materialize
from tastemap.sources.raw_lines import parse_rating_lines
from tastemap.streaming.maintained import IncrementalTable

_CHECKPOINT_DIR = "_stream"
_DELIVERIES_DATASET = "deliveries"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory."""
    options = (
        {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    )
    return spark.readStream.schema(schema).options(**options).parquet(path)


def run_stream(writer: DataStreamWriter, trigger_interval: str | None = None) -> None:
    """Process the available data and stop, or run a micro-batch every `trigger_interval` if set."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def build_stream_writer(table: IncrementalTable, stream: DataFrame) -> DataStreamWriter:
    """Build a writer that commits each micro-batch to `table`, with the batch ID as its version.

    On restart, Spark replays the last batch with the same rows, and it is skipped if already
    committed. The checkpoint is stored in the table's directory, so the two stay together.
    """
    checkpoint_path = f"{table.path}/{_CHECKPOINT_DIR}"
    if table.version >= 0 and not Location(table.spark, checkpoint_path).exists():
        raise ValueError(f"{table.path} was not started by a stream.")

    def commit_if_new(batch: DataFrame, batch_id: int) -> None:
        if batch_id > table.version:
            table.add(batch)

    return stream.writeStream.foreachBatch(commit_if_new).option(
        "checkpointLocation", checkpoint_path
    )


def run_stream_to_table(
    table: IncrementalTable, stream: DataFrame, trigger_interval: str | None = None
) -> DataFrame:
    """Write `stream` to `table` and return its contents, which are empty if no data has arrived."""
    run_stream(build_stream_writer(table, stream), trigger_interval)
    if table.version < 0:
        return table.preview(table.spark.createDataFrame([], stream.schema))
    return table.read()


def apply_deliveries(table: IncrementalTable, lines: DataFrame) -> int:
    """Ingest the ratings from unprocessed deliveries and return the number of deliveries applied.

    `lines` has the columns `(delivery_id, line)` and must contain only complete deliveries. Their
    IDs are committed atomically with their changes, so none is applied twice or partially.
    """
    if Location(table.spark, f"{table.path}/{_CHECKPOINT_DIR}").exists():
        raise ValueError(f"{table.path} is fed by a stream.")
    pending_ids = lines.select("delivery_id").distinct()
    applied_ids = table.journal(_DELIVERIES_DATASET)
    if applied_ids is not None:
        pending_ids = pending_ids.join(applied_ids, "delivery_id", "left_anti")
    pending_ids = materialize(pending_ids)
    delivery_count = pending_ids.count()
    if delivery_count:
        records = parse_rating_lines(
            lookup_join(lines, pending_ids, "delivery_id", "left_semi")
        ).records
        table.add(records.select(*RATING_TYPES), **{_DELIVERIES_DATASET: pending_ids})
    return delivery_count


def sync_table(
    table: IncrementalTable, read_history: Callable[[], DataFrame], lines: DataFrame
) -> None:
    """Backfill a new table from historical ratings, then apply new deliveries and compact.

    `read_history` is not called once the table exists, so historical ratings are read only once.
    """
    if table.version < 0:
        table.add(read_history())
    apply_deliveries(table, lines)
    table.compact()
