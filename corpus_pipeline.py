"""Pipeline from raw documents to packed training sequences, materializing each stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm import queries
from tastemap.llm.joins import unique_column_name
from tastemap.llm.mixing import apply_mixture, plan_mixture
from tastemap.llm.near_duplicates import Similarity, drop_near_duplicates
from tastemap.llm.quality import compute_labelled_statistics, fit_quality_model
from tastemap.llm.surrogates import replace_personal_data
from tastemap.scratch import new_scratch_path, scratch_scope
from tastemap.sources.tables import load_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labels in `sf_dir` and drop documents scoring below 0.5."""
    labels = queries.read_training_labels(spark, sf_dir)
    return fit_quality_model(
        compute_labelled_statistics(docs, labels), labels
    ).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, Similarity(threshold=0.8, shingle_words=5))


def use_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute `n_chars` for the modified documents."""
    count_col = unique_column_name(docs, "n_replaced")
    replaced = replace_personal_data(
        docs, queries.get_surrogate_secret(spark), count_column=count_col
    )
    n_chars = F.when(F.col(count_col) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return replaced.withColumn("n_chars", n_chars).drop(count_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target weight of each source."""
    return apply_mixture(docs, plan_mixture(docs, queries.MIXTURE))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks, including those of upsampled copies, into training sequences."""
    return queries.packed_digests(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", use_surrogates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, deleting scratch tables after each stage."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
