"""Detect near-duplicate documents with SetSketch and verify them on full shingle sets.

1. Sketch every text in one pass and deduplicate texts with identical shingle sets.
2. Hash bands of registers into LSH buckets, and merge buckets with the same minimum id into groups.
3. Within each group, cluster the candidate pairs that pass a likelihood test on their sketches.
4. Shuffle only the clustered texts and verify their matches on the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.arrays import (
    Words,
    binary_array,
    byte_view,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    iter_slice_bounds,
    slice_text_batches,
)
from tastemap.llm.components import connected_components
from tastemap.llm.joins import split_by_key_bitmap, unique_column_name
from tastemap.llm.linking import link_within_groups
from tastemap.llm.set_sketch import NUM_REGISTERS, Banding, Comparison, compute_sketches
from tastemap.llm.texts import select_key_and_text
from tastemap.operators.groups import clear_output_partitioning, lookup_join
from tastemap.scratch import keeps_only_result, materialize, materialize_small

# When sizing verification blocks, a document counts as one extra row per this many shingles.
_SHINGLES_PER_ROW = 500


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and false negative tolerance for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of `shingle_words` words after ASCII
    lowercasing; a shorter text is a single shingle. Texts match if the Jaccard similarity of their
    sets is at least `threshold`. LSH banding and the likelihood test each miss a pair at the
    threshold with probability at most `miss_chance`, and more similar pairs far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-6

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check the threshold in integer arithmetic, so a similarity exactly equal to it passes."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * ratio.denominator >= union * ratio.numerator

    def shingle_sets(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted set of 64-bit shingle hashes, concatenated, and the set sizes."""
        words = Words.of(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.first[:-1], counts)
        widths = np.repeat(widths, counts)
        hashes = words.hashes()
        shingles = hashes[starts]
        for step in range(1, self.shingle_words):
            extended = mix64(shingles) + hashes.take(starts + step, mode="clip")
            shingles = np.where(step < widths, extended, shingles)

        offsets = lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first_occurrence = np.ones(len(shingles) + 1, bool)
        is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
        is_first_occurrence[offsets] = True
        return shingles[is_first_occurrence[:-1]], segment_sums(
            is_first_occurrence, offsets
        )


@keeps_only_result
def near_duplicate_components(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = 2048,
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the document's connected component of near duplicates, and
    `kept` marks the document with that id. Texts that are null or have no words match nothing.
    Rows that share an id count as one document with the matches of all its texts. Rows with a null
    id are not matched: they get a null component and are kept. Other columns are ignored.

    `block_rows` limits how much one task compares at a time and does not affect the result.
    """
    texts = select_key_and_text(
        documents, text_column, id=F.col(id_column).cast("long")
    )
    sketches = materialize(
        texts.mapInArrow(
            lambda batches: _sketch_batches(batches, similarity),
            "id long, size long, digest binary, registers binary",
        )
    )
    valid_sketches = sketches.filter(F.col("id").isNotNull() & (F.col("size") > 0))
    distinct_sketches = materialize_small(
        valid_sketches.groupBy("digest", "size", "registers").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    duplicate_roots = distinct_sketches.filter(F.col("copies") > 1).select(
        "digest", F.col("id").alias("root")
    )
    duplicate_edges = lookup_join(valid_sketches, duplicate_roots, "digest").select(
        "id", "root"
    )

    clusters = _candidate_clusters(distinct_sketches, similarity, block_rows)
    verified_edges = _verify_candidates(texts, clusters, similarity, block_rows)
    labelled = lookup_join(
        sketches,
        connected_components(verified_edges.union(duplicate_edges)),
        "id",
        "left",
    )
    component = F.coalesce("component_id", "id")
    return labelled.select(
        "id", "size", component, component.eqNullSafe(F.col("id"))
    ).toDF(id_column, "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    If several rows share that id, one whose text sorts last is kept. All rows with a null id are
    kept.
    """
    key_column = unique_column_name(documents, "verdict_id")
    kept_column = unique_column_name(documents, "verdict")
    components = near_duplicate_components(
        documents, similarity, id_column, text_column
    )
    keep_flags = components.groupBy(
        F.col(id_column).alias(key_column), F.col("kept").alias(kept_column)
    ).count()
    keep_flags = materialize_small(
        keep_flags.filter(~F.col(kept_column) | (F.col("count") > 1)).drop("count")
    )

    doc_id = F.col(id_column).cast("long")
    candidates, unaffected = split_by_key_bitmap(
        documents, doc_id, keep_flags.select(key_column)
    )
    flagged = lookup_join(
        candidates.withColumn(key_column, doc_id), keep_flags, key_column, "left"
    )
    flagged = materialize(flagged.filter(F.coalesce(kept_column, F.lit(True))))
    row = F.struct("*").dropFields(key_column, kept_column)
    max_text_row = F.max_by(row, F.coalesce(text_column, F.lit(""))).alias("row")
    deduplicated = (
        flagged.filter(kept_column)
        .groupBy(key_column)
        .agg(max_text_row)
        .select("row.*")
    )
    return unaffected.union(
        flagged.filter(F.col(kept_column).isNull()).drop(key_column, kept_column)
    ).union(deduplicated)


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingles, sizes = similarity.shingle_sets(batch["text"])
        shingle_sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
        register_offsets = np.arange(len(sizes) + 1) * NUM_REGISTERS
        yield pa.record_batch(
            {
                "id": batch["id"],
                "size": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets
                ],
                "registers": binary_array(
                    compute_sketches(shingles, sizes), register_offsets
                ).cast(pa.binary()),
            }
        )


def _candidate_groups(sketches: DataFrame, banding: Banding) -> DataFrame:
    """Return `(group, id)` pairs such that two similar documents share at least one group.

    Buckets are grouped by their minimum id, so near duplicates are compared once rather than once
    per band. Documents with too few bucket collisions have no match and are dropped. This filters
    out most documents that only share a common passage with others.
    """
    band = F.substring(
        "registers", F.col("band") * banding.width + 1, F.lit(banding.width)
    )
    buckets = sketches.withColumn(
        "band", F.explode(F.lit(list(range(banding.count))))
    ).select("id", F.xxhash64("band", band).alias("bucket"))
    shared_buckets = materialize_small(
        buckets.groupBy("bucket")
        .agg(F.min("id").alias("group"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    collisions = lookup_join(
        split_by_key_bitmap(buckets, "bucket", shared_buckets.select("bucket"))[0],
        shared_buckets,
        "bucket",
    )
    return (
        collisions.groupBy("id")
        .agg(F.count("*").alias("buckets"), F.collect_set("group").alias("groups"))
        .filter(F.col("buckets") >= banding.shared)
        .select(F.explode("groups").alias("group"), "id")
    )


def _candidate_clusters(
    sketches: DataFrame, similarity: Similarity, block_rows: int
) -> DataFrame:
    """Return `(id, group, size)` for the connected components of pairs that pass the sketch test."""

    def build_matcher(block: pa.Table):
        registers = byte_view(block["registers"])[0].reshape(-1, NUM_REGISTERS)
        sizes = block["size"].to_numpy()

        def matches(row: int, candidates: np.ndarray) -> np.ndarray:
            size = sizes[row]
            candidate_sizes = sizes[candidates]
            mask = similarity.reached(
                np.minimum(size, candidate_sizes), np.maximum(size, candidate_sizes)
            )
            comparison = Comparison.of(
                registers[row], registers[candidates[mask]], size, candidate_sizes[mask]
            )
            mask[mask] = comparison.may_reach(
                similarity.threshold, similarity.miss_chance
            )
            return mask

        return matches

    banding = Banding.for_threshold(similarity.threshold, similarity.miss_chance)
    payloads = sketches.select("id", "size", "registers", F.lit(1).alias("weight"))
    members = materialize_small(
        payloads.join(_candidate_groups(sketches, banding), "id")
    )
    clusters = connected_components(
        link_within_groups(members, build_matcher, block_rows)
    )
    sizes = members.groupBy("id").agg(F.max("size").alias("size"))
    return materialize_small(clusters.toDF("id", "group").join(sizes, "id"))


def _verify_candidates(
    texts: DataFrame, clusters: DataFrame, similarity: Similarity, block_rows: int
) -> DataFrame:
    """Return edges connecting the documents in each cluster that match on full shingle sets."""

    def build_matcher(block: pa.Table):
        chunks = [
            similarity.shingle_sets(block["text"][s])
            for s in iter_slice_bounds(block["text"])
        ]
        shingles, sizes = map(np.concatenate, zip(*chunks))
        # Skip shingles that occur only once in the block, as they cannot be in any intersection.
        _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        lengths = segment_sums(counts[codes] > 1, lengths_to_offsets(sizes))
        codes, offsets = codes[counts[codes] > 1], lengths_to_offsets(lengths)
        last_seen_row = np.full(len(counts), -1, np.int32)

        def matches(row: int, candidates: np.ndarray) -> np.ndarray:
            last_seen_row[codes[offsets[row] : offsets[row + 1]]] = row
            hits = (
                last_seen_row[
                    codes[concat_ranges(offsets[candidates], lengths[candidates])]
                ]
                == row
            )
            intersection = segment_sums(hits, lengths_to_offsets(lengths[candidates]))
            return (intersection > 0) & similarity.reached(
                intersection, sizes[row] + sizes[candidates] - intersection
            )

        return matches

    weight = 1 + F.floor(F.col("size") / _SHINGLES_PER_ROW)
    members = lookup_join(
        split_by_key_bitmap(texts, "id", clusters.select("id"))[0], clusters, "id"
    )
    return link_within_groups(
        clear_output_partitioning(members).withColumn("weight", weight),
        build_matcher,
        block_rows,
    )
