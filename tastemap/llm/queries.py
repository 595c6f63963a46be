"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.embedding_duplicates import embedding_components
from tastemap.llm.mixing import Mixture, plan_mixture, repeating_weights
from tastemap.llm.near_duplicates import Similarity, near_duplicate_components
from tastemap.llm.packing import split_into_pieces, pack_pieces
from tastemap.llm.page_archive import archive_pages, read_page_captures
from tastemap.llm.pivot_search import PivotIndex, quantize
from tastemap.llm.quality import compute_document_statistics, fit_quality_model
from tastemap.llm.sentence_spans import remove_repeated_spans
from tastemap.llm.surrogates import replace_personal_data
from tastemap.llm.token_shards import read_token_shards, write_token_shards
from tastemap.llm.tokens import Encoder, get_tokenizer_path
from tastemap.scratch import new_scratch_path
from tastemap.sources.tables import load_table

SECRET_CONFIG_KEY = "spark.tastemap.surrogateSecret"
MIXTURE = Mixture(repeating_weights([5, 2, 1]), budget=1.5, most_copies=2)
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2


def get_surrogate_secret(spark: SparkSession) -> bytes:
    """Return the surrogate secret key. The default is public and only safe for synthetic data."""
    return spark.conf.get(SECRET_CONFIG_KEY, "not a secret").encode()


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the one-third holdout set, which is never trained on."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in `data_dir`, excluding the holdout set."""
    return load_table(spark, data_dir, "labels").filter(~is_held_out())


def packed_digests(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    encoder = Encoder(get_tokenizer_path("byte_bpe_50k.json"), EOS_TOKEN_ID)
    pieces = split_into_pieces(documents, encoder, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data (PII) in every text with surrogates."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(documents, get_surrogate_secret(spark))


def balanced_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mixture takes from each document."""
    return plan_mixture(load_table(spark, data_dir, "documents"), MIXTURE).drop(
        "row_hash"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component at cosine similarity 0.93, per label."""
    return embedding_components(
        load_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read back the capture of each page."""
    path = new_scratch_path(spark, "archive")
    archive_pages(load_table(spark, data_dir, "pages"), path, least_revisit_bytes=100)
    return read_page_captures(spark, path)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training labels and predict each document's probability of being high quality."""
    document_stats = compute_document_statistics(
        load_table(spark, data_dir, "documents")
    )
    score = fit_quality_model(
        document_stats, read_training_labels(spark, data_dir)
    ).score("statistics")
    scored = document_stats.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across all texts, keeping the first occurrence."""
    return remove_repeated_spans(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by quantized inner product for every twentieth vector."""
    embeddings = load_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding"), 64)).toDF(
        "id", "vector"
    )
    top_k = PivotIndex.build(vectors, k=20).search(
        vectors.filter(F.col("id") % 20 == 0)
    )
    return top_k.withColumnRenamed("id", "vec_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at similarity 0.85 on five-word shingles."""
    documents = load_table(spark, data_dir, "documents")
    return near_duplicate_components(
        documents, Similarity(threshold=0.85, shingle_words=5)
    )


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compressed token shards and read back each document's position, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    encoder = Encoder(
        get_tokenizer_path("word_bpe_49k.json"), EOS_TOKEN_ID, remembered_words=1 << 20
    )
    write_token_shards(load_table(spark, data_dir, "documents"), encoder, path)
    return (
        read_token_shards(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 1,024-token sequences as the packing algorithm can find."""
    return packed_digests(load_table(spark, data_dir, "documents"))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), page_id)
              AS original
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(original = page_id, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM originals
"""

TOP_INNER_PRODUCTS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""
