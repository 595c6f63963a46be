"""Archive web pages as WARC files with payload deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.joins import split_by_key_bitmap
from tastemap.llm.texts import limit_arrow_batch_size
from tastemap.llm.warc_source import read_warc, write_warc
from tastemap.operators.groups import lookup_join
from tastemap.scratch import materialize

_PAGE_ID_HEADER = "WARC-Page-ID"
_DIGEST_LABEL = "sha256:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    path: str,
    least_revisit_bytes: int = 100,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one WARC record per `(page_id, url, html)` row to the directory `path`.

    Among identical payloads of at least `least_revisit_bytes`, the page with the smallest id is
    written as a response and the others as revisits that refer to it. Rows that tie for that id
    are all responses, and null ids sort last. Null HTML becomes an empty payload, and the header
    for a null id or URL is omitted.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    page_id = F.col("page_id").cast("long")
    captures = limit_arrow_batch_size(pages).select(
        page_id, "url", payload.alias("payload")
    )
    captures = captures.withColumn("digest", F.sha2("payload", 256))
    first_page = F.min(
        F.struct(F.col("page_id").isNull().alias("is_last"), "page_id", "url")
    )
    originals = materialize(
        captures.filter(F.length("payload") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(first_page.alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    candidates, unique = split_by_key_bitmap(
        captures, "digest", originals.select("digest")
    )
    with_originals = lookup_join(candidates, originals, "digest", "left")
    write_warc(
        _build_warc_records(
            with_originals.unionByName(unique, allowMissingColumns=True), captured_at
        ),
        path,
    )


def read_page_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per page.

    Size and SHA-256 are computed from the stored payload; a revisit uses the payload of the
    response it refers to. `refers_to` is that response's page id, or null for a response record.
    """
    page_id = F.col("headers")[_PAGE_ID_HEADER.lower()].cast("long").alias("page_id")

    def read_records(record_type: str, *columns: str) -> DataFrame:
        type_filter = F.col("record_type") == record_type
        return read_warc(
            spark, path, ["record_type", "headers", *columns], where=type_filter
        )

    responses = materialize(
        read_records("response", "record_id", "payload").select(
            page_id,
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            "record_id",
        )
    )
    revisits = read_records("revisit", "refers_to").select(
        page_id, "record_type", F.col("refers_to").alias("record_id")
    )
    targets = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = lookup_join(revisits, targets, "record_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")


def _build_warc_records(captures: DataFrame, captured_at: str) -> DataFrame:
    original = F.col("original")
    is_revisit = original.isNotNull() & ~original["page_id"].eqNullSafe(
        F.col("page_id")
    )
    http_head = F.format_string(_HTTP_HEAD, F.length("payload")).cast("binary")
    extra_headers = {
        _PAGE_ID_HEADER: F.col("page_id").cast("string"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original["url"]),
    }
    return captures.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(F.col("page_id"), F.col("url")).alias("record_id"),
        F.lit(captured_at).alias("date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit(_DIGEST_LABEL), "digest").alias("payload_digest"),
        F.when(is_revisit, _record_id(original["page_id"], original["url"])).alias(
            "refers_to"
        ),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(
            F.lit(list(extra_headers)), F.array(*extra_headers.values())
        ).alias("headers"),
        F.when(is_revisit, http_head)
        .otherwise(F.concat(http_head, "payload"))
        .alias("block"),
    )


def _record_id(page_id: Column, url: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without a lookup."""
    name_hash = F.md5(F.concat_ws(" ", "digest", page_id, url))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
