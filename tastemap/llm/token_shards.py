"""Read and write a tokenized corpus as grammar-compressed shards.

A corpus is a directory with shard files under `shards` and a Parquet table, `manifest`, that lists
each file with its global token offset, `start`. Each task attempt writes to unique file names and
Spark commits the manifest last, so files from failed or duplicate attempts are never read.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.filesystem import Location
from tastemap.llm.arrays import binary_array, lengths_to_offsets, slice_text_batches
from tastemap.llm.shard_file import ShardReader, encode_shard
from tastemap.llm.storage import resolve_filesystem
from tastemap.llm.texts import select_key_and_text
from tastemap.llm.tokens import TEXT_BYTES_PER_CALL, Encoder
from tastemap.operators.ordered import compute_running_totals
from tastemap.sizing import get_shuffle_partitions

SHARD_TOKENS = 1 << 20

_MANIFEST_SCHEMA = (
    "task long, shard long, file string, first_doc_id long, last_doc_id long, n_documents long, "
    "n_tokens long, n_bytes long"
)


def write_token_shards(
    documents: DataFrame,
    encoder: Encoder,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize documents and write them to a new corpus at `path`, in ascending document id order.

    Each shard holds whole documents and is closed once it reaches `shard_tokens` tokens. Null and
    empty texts are encoded as just the end token. Rows with duplicate ids are all written, ordered
    by text hash, and null ids sort last. Empty input produces a corpus with no shards.
    """
    spark = documents.sparkSession
    if Location(spark, f"{path}/manifest").exists():
        raise FileExistsError(f"{path} already holds a corpus.")
    get_worker_encoder = encoder.per_worker(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, shard_dir = resolve_filesystem(f"{path}/shards")
        fs.create_dir(shard_dir)
        partition_id = TaskContext.get().partitionId()
        shards = _iter_shard_contents(batches, get_worker_encoder(), shard_tokens)
        for shard_index, (doc_ids, lengths, token_ids) in enumerate(shards):
            file_name = f"{partition_id:06}-{shard_index:05}-{uuid.uuid4().hex}.tokens"
            with fs.open_output_stream(f"{shard_dir}/{file_name}") as file:
                bytes_written = file.write(encode_shard(doc_ids, lengths, token_ids))
            yield pa.record_batch(
                {
                    "task": [partition_id],
                    "shard": [shard_index],
                    "file": [file_name],
                    "first_doc_id": doc_ids[:1],
                    "last_doc_id": doc_ids[-1:],
                    "n_documents": [len(doc_ids)],
                    "n_tokens": [len(token_ids)],
                    "n_bytes": [bytes_written],
                }
            )

    texts = select_key_and_text(
        documents, text_column, id=F.col(id_column).cast("long")
    )
    sort_keys = [F.asc_nulls_last("id"), F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA)
    shard_order = [F.col("task"), F.col("shard")]
    manifest, _ = compute_running_totals(
        shards, shard_order, {"end": F.col("n_tokens")}
    )
    manifest = manifest.withColumn("start", F.col("end") - F.col("n_tokens"))
    manifest.drop("task", "shard", "end").write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard with its file name, document id range, token range and size."""
    return spark.read.parquet(f"{path}/manifest")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    `ids` holds the token ids as little-endian unsigned 32-bit integers.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, shard_dir = resolve_filesystem(f"{path}/shards")
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{shard_dir}/{entry['file']}") as file:
                shard = ShardReader(file)
                token_ids = shard.read(0, shard.offsets[-1])
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids,
                    "start": entry["start"] + shard.offsets[:-1],
                    "n_tokens": np.diff(shard.offsets),
                    "ids": binary_array(token_ids, shard.offsets).cast(pa.binary()),
                }
            )

    shards = read_manifest(spark, path).select("file", "start")
    return shards.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> np.ndarray:
    """Read the token ids at corpus offsets `[start, stop)` without decoding any other tokens."""
    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    fs, shard_dir = resolve_filesystem(f"{path}/shards")
    chunks = [np.zeros(0, "<u4")]
    for entry in read_manifest(spark, path).filter(overlaps).orderBy("start").collect():
        with fs.open_input_file(f"{shard_dir}/{entry.file}") as file:
            chunks.append(
                ShardReader(file).read(start - entry.start, stop - entry.start)
            )
    return np.concatenate(chunks)


def _iter_shard_contents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, per-document token counts and token ids for each shard in a partition."""
    doc_ids = pa.array([], pa.int64())
    lengths = np.zeros(0, np.int64)
    token_ids = np.zeros(0, "<u4")
    for batch in slice_text_batches(batches, TEXT_BYTES_PER_CALL):
        batch_token_ids, batch_lengths = encoder.encode(batch["text"])
        doc_ids = pa.concat_arrays([doc_ids, batch["id"]])
        lengths = np.append(lengths, batch_lengths)
        token_ids = np.append(token_ids, batch_token_ids)
        while len(token_ids) >= shard_tokens:
            offsets = lengths_to_offsets(lengths)
            num_docs = np.searchsorted(offsets, shard_tokens)
            yield doc_ids[:num_docs], lengths[:num_docs], token_ids[: offsets[num_docs]]
            doc_ids = doc_ids[num_docs:]
            lengths = lengths[num_docs:]
            token_ids = token_ids[offsets[num_docs] :]
    if len(doc_ids):
        yield doc_ids, lengths, token_ids
