"""Pseudonymize PII with realistic surrogates that are consistent across a corpus."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.arrays import slice_text_batches
from tastemap.llm.edits import apply_edits, collect_edit_lists
from tastemap.llm.entities import (
    ANY_NAME_PREFILTER,
    STRUCTURED_PII_PREFILTER,
    NAME_PREFILTER,
    find_mentions,
)
from tastemap.llm.joins import row_key
from tastemap.llm.names import extend_given_names
from tastemap.llm.surrogate_values import propose_surrogate, render
from tastemap.llm.texts import select_key_and_text
from tastemap.operators.groups import lookup_join
from tastemap.scratch import materialize, scratch_scope

# Attempt numbers tried in each round for entities that still have no surrogate.
_ATTEMPT_RANGES = (range(1), range(1, 8), range(8, 32), range(32, 96), range(96, 256))
_MAX_SLICE_BYTES = 8 << 20


def replace_personal_data(
    documents: DataFrame,
    secret: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_column: str = "n_replaced",
    given_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace names, email and IP addresses, phone, card and account numbers, and access tokens.

    Returns all rows and columns, with the updated text and the number of replaced mentions in
    `count_column`, overwriting any existing column of that name. Each entity maps to one unique
    surrogate, regardless of where it appears or how it is formatted. Texts without mentions,
    including null and empty texts, are unchanged. Null and duplicate ids do not affect the result.

    `given_names` extends the short built-in list, e.g. `{"Ngozi": "female", "Tariq": "male"}`.
    Intermediate tables containing the original PII are deleted before this function returns.
    """

    def render_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(render, *(column.to_pylist() for column in columns)), pa.string()
        )

    with scratch_scope(documents.sparkSession) as keep:
        mentions = materialize(
            detect_mentions(documents, id_column, text_column, given_names)
        )
        assigned = lookup_join(
            mentions, assign_surrogates(mentions, secret), ["kind", "value"]
        )
        replacement = F.arrow_udf(render_batch, "string")(
            "kind", "written", "surrogate"
        )
        edit_lists = keep(
            collect_edit_lists(assigned.withColumn("replacement", replacement))
        )
    return apply_edits(
        documents,
        row_key(id_column, text_column),
        edit_lists,
        text_column,
        count_column,
    )


def detect_mentions(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    given_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per PII mention.

    Each row has `key.id`, the UTF-8 byte offsets `start` and `end`, `kind`, `value` and `written`.
    """
    texts = select_key_and_text(
        documents, text_column, key=row_key(id_column, text_column)
    )
    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        lambda batches: _mention_batches(batches, given_names or {}),
        f"key {key_type}, start long, end long, kind string, value string, written string",
    )


def assign_surrogates(entities: DataFrame, secret: bytes) -> DataFrame:
    """Assign each distinct `(kind, value)` a unique `surrogate` that matches no original value.

    Candidates are derived from the secret and rejected if they match an original value or an
    assigned surrogate. Collisions are resolved by lowest attempt number, then smallest value, and
    unassigned entities are retried with more candidates. The result depends only on the secret and
    the set of entities.
    """

    def propose_batch(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([propose_surrogate(secret, *row) for row in rows], pa.string())

    key_columns = ["kind", "value"]
    unassigned = distinct_entities = materialize(
        entities.select(key_columns).distinct()
    )
    assigned = distinct_entities.limit(0).withColumn("surrogate", F.col("value"))
    for attempts in _ATTEMPT_RANGES:
        used_values = distinct_entities.select(F.col("value").alias("surrogate")).union(
            assigned.select("surrogate")
        )
        newly_assigned = materialize(
            unassigned.withColumn("attempt", F.explode(F.lit(list(attempts))))
            .withColumn(
                "surrogate",
                F.arrow_udf(propose_batch, "string")(*key_columns, "attempt"),
            )
            .join(used_values, "surrogate", "left_anti")
            .groupBy("surrogate")
            .agg(F.min(F.struct("attempt", *key_columns)).alias("first"))
            .groupBy("first.kind", "first.value")
            .agg(F.min_by("surrogate", "first.attempt").alias("surrogate"))
        )
        assigned = assigned.union(newly_assigned)
        unassigned = unassigned.join(newly_assigned, key_columns, "left_anti")
        if assigned.count() == distinct_entities.count():
            return assigned
    raise ValueError(
        "The corpus uses up all values of a kind, so no free surrogate is left."
    )


def _mention_batches(
    batches: Iterator[pa.RecordBatch], given_names: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of mentions, searching only texts that match a linear-time regex prefilter."""
    known_names = extend_given_names(given_names)
    name_prefilter = ANY_NAME_PREFILTER if given_names else NAME_PREFILTER
    for batch in slice_text_batches(batches, _MAX_SLICE_BYTES):
        texts = batch["text"]
        may_have_name = pc.match_substring_regex(texts, name_prefilter)
        may_have_pii = pc.or_(
            may_have_name, pc.match_substring_regex(texts, STRUCTURED_PII_PREFILTER)
        )
        mentions = [
            (i, *mention)
            for i in pc.indices_nonzero(may_have_pii).to_pylist()
            for mention in _find_mentions_with_byte_offsets(
                texts[i].as_buffer().to_pybytes(), may_have_name[i].as_py(), known_names
            )
        ]
        if mentions:
            row_indices, *columns = map(pa.array, zip(*mentions))
            column_names = ["key", "start", "end", "kind", "value", "written"]
            yield pa.record_batch(
                [batch["key"].take(row_indices), *columns], column_names
            )


def _find_mentions_with_byte_offsets(
    text_bytes: bytes, include_names: bool, known_names: Mapping[str, str]
) -> Iterator[tuple[int, int, str, str, str]]:
    """Yield the mentions in a text, converting character offsets to UTF-8 byte offsets."""
    text = text_bytes.decode(errors="surrogateescape")
    char_offset = 0
    byte_offset = 0
    for mention in find_mentions(text, include_names, known_names):
        start = byte_offset + len(
            text[char_offset : mention.start].encode(errors="surrogateescape")
        )
        written = text[mention.start : mention.end]
        char_offset = mention.end
        byte_offset = start + len(written.encode())
        yield start, byte_offset, mention.kind, mention.value, written
