"""Movie embeddings trained incrementally on new ratings while preserving the embedding space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.draws import random_fraction
from tastemap.functions.vectors import cosine
from tastemap.operators.groups import global_aggregate
from tastemap.operators.sequences import (
    like_counts,
    like_sentences,
    get_affected_history,
)
from tastemap.operators.skip_gram import SkipGram
from tastemap.scratch import materialize
from tastemap.sources.commits import DatasetWriter
from tastemap.streaming.history import SequenceTable

_NEGATIVE_SAMPLES_PER_LIKE = 2
_DRAWS_PER_ROW = 1000


class MovieVectors(SequenceTable):
    """`(movie_id, like_count, embedding)` for every movie with at least `min_count` total likes.

    Retraining from scratch would rotate the embedding space, so each batch warm-starts from the
    stored model. It trains on its likes, with the same users' surrounding likes as context. New
    movies get full updates, updates to existing movies are scaled by the fraction of their likes
    that are new, and all others are frozen. Weights are stored as additive deltas.
    """

    keys = ["movie_id"]

    def __init__(self, spark: SparkSession, path: str, settings: SkipGram = SkipGram()):
        super().__init__(spark, path)
        self._settings = settings
        self.context_length = settings.window

    def summarise(self, batch: DataFrame, write_dataset: DatasetWriter) -> DataFrame:
        likes, history = self.record(batch, write_dataset)
        if history is None:
            trained = self._settings.train(like_sentences(likes, self.context_length))
            return trained.withColumnRenamed("occurrences", "like_count")

        stored_model = self.read_merged().toDF("movie_id", "old_count", "old_weights")
        counts = materialize(like_counts(likes).join(stored_model, "movie_id", "full"))
        new_like_fraction = F.col("like_count") / (
            F.col("like_count") + F.col("old_count")
        )
        initial_weights = counts.filter(F.col("old_count").isNotNull()).select(
            "movie_id",
            F.col("old_weights").alias("weights"),
            F.coalesce(new_like_fraction, F.lit(0.0)).alias("mobility"),
        )
        affected_history = get_affected_history(history, likes, self.context_length)
        training_likes = materialize(likes.unionByName(affected_history))
        sentences = like_sentences(training_likes, self.context_length).drop("user_id")
        negative_sentences = _sample_negative_sentences(
            counts, training_likes.count(), self._settings.seed
        )
        trained = self._settings.train(
            sentences.unionByName(negative_sentences), initial_weights
        )

        weight_delta = F.zip_with("weights", "old_weights", lambda new, old: new - old)
        return trained.join(
            counts.filter(F.col("like_count").isNotNull()), "movie_id"
        ).select(
            "movie_id",
            "like_count",
            F.coalesce(weight_delta, "weights").alias("weights"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        weight_sums = (
            F.sum(F.col("weights")[index])
            for index in range(2 * self._settings.vector_size)
        )
        return df.groupBy(self.keys).agg(
            F.sum("like_count").alias("like_count"),
            F.array(*weight_sums).alias("weights"),
        )

    def present(self, df: DataFrame) -> DataFrame:
        vocabulary = df.filter(F.col("like_count") >= self._settings.min_count)
        return vocabulary.select(
            "movie_id", "like_count", self._settings.embedding().alias("embedding")
        )

    def compare_with(self, version: int) -> DataFrame:
        """Return the latest embeddings with their `status`, `old_embedding` and `cosine_to_old`.

        The status is 'added', 'updated' or 'unchanged' relative to `version`.
        """
        old_embeddings = self.read(version).toDF(
            "movie_id", "old_like_count", "old_embedding"
        )
        status = (
            F.when(F.col("old_embedding").isNull(), "added")
            .when(F.col("like_count") > F.col("old_like_count"), "updated")
            .otherwise("unchanged")
        )
        return (
            self.read()
            .join(old_embeddings, "movie_id", "left")
            .select(
                "movie_id",
                status.alias("status"),
                "like_count",
                "embedding",
                "old_embedding",
                cosine(F.col("embedding"), F.col("old_embedding")).alias(
                    "cosine_to_old"
                ),
            )
        )


def _sample_negative_sentences(
    counts: DataFrame, num_likes: int, seed: int
) -> DataFrame:
    """Sample single-movie sentences, weighted by `old_count`, to serve as negative samples.

    Without them, a batch of similar movies would have no dissimilar negatives to train against.
    """
    sampling_rate = (
        _NEGATIVE_SAMPLES_PER_LIKE
        * num_likes
        / global_aggregate(counts, F.sum("old_count"))
    )
    expected_samples = F.col("old_count") * F.least(sampling_rate, F.lit(1.0))
    sample_counts = counts.withColumn(
        "draws", F.floor(expected_samples + random_fraction(seed, "movie_id"))
    )
    chunks = F.explode(F.sequence("draws", F.lit(1), F.lit(-_DRAWS_PER_ROW))).alias(
        "left"
    )
    chunk_size = F.least("left", F.lit(_DRAWS_PER_ROW)).cast("int")
    return (
        sample_counts.filter(F.col("draws") > 0)
        .select("movie_id", chunks)
        .hint("rebalance")
        .select(F.lit(0), F.explode(F.array_repeat(F.array("movie_id"), chunk_size)))
        .toDF("lead", "movie_ids")
    )
