"""Exact nearest-neighbour search for movies by cosine similarity of multi-hot genre vectors.

Movies with the same genres have the same neighbours, so the search runs on distinct genre sets,
each represented by its `k + 1` smallest movie ids. Only sets that share a genre are compared.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.operators.catalogue import genre_sets
from tastemap.operators.groups import lookup_join, top_k_per_group
from tastemap.operators.neighbours import NEIGHBOUR_COUNT
from tastemap.operators.tiles import ExactScores, rank_matches, search_tiles
from tastemap.scratch import materialize, materialize_with_metrics
from tastemap.sizing import repartition_if_small

# Larger ("wide") sets have too many subsets to enumerate and are matched per genre instead.
MAX_NARROW_GENRES = 8

_GENRES_PER_PRODUCT = 1024
# Strict lower bound on the cosine similarity of any two sets that share a genre.
_MIN_SHARED_GENRE_COSINE = 1e-10


def similar_by_genre(
    movies: DataFrame,
    k: int = NEIGHBOUR_COUNT,
    max_narrow_genres: int = MAX_NARROW_GENRES,
) -> DataFrame:
    """Find each movie's top `k` neighbours among the movies it shares a genre with.

    Returns `(movie_id, neighbour_rank, neighbour_id, cosine)`.
    """
    movie_genres = materialize(genre_sets(movies))
    is_wide = F.size("genres") > max_narrow_genres
    # Keep `k + 1` matches throughout to allow for the self-match, which is removed at the end.
    members, (num_wide_members,) = materialize_with_metrics(
        top_k_per_group(
            movie_genres.toDF("id", "genres"), ["genres"], ["id"], k + 1, "member_no"
        ),
        F.count(F.when(is_wide, 1)),
    )
    representatives = members.filter(F.col("member_no") == 1)

    matches = _match_by_subsets(members.filter(~is_wide), k + 1)
    if num_wide_members:
        matches = _add_wide_matches(matches, members, max_narrow_genres, k + 1)
    ranked = F.sort_array(
        F.collect_list(F.struct("neighbour_rank", "neighbour_id", "cosine"))
    )
    matches_per_set = (
        rank_matches(matches, k + 1).groupBy("id").agg(ranked.alias("ranked"))
    )

    neighbours = F.filter(
        "ranked", lambda match: match["neighbour_id"] != F.col("movie_id")
    )
    return (
        lookup_join(movie_genres, representatives.join(matches_per_set, "id"), "genres")
        .select(
            "movie_id", F.posexplode(F.slice(neighbours, 1, k)).alias("place", "match")
        )
        .select(
            "movie_id",
            (F.col("place") + 1).alias("neighbour_rank"),
            "match.neighbour_id",
            "match.cosine",
        )
    )


def _match_by_subsets(members: DataFrame, k: int) -> DataFrame:
    """Match sets by joining on genre subsets, keeping the `k` smallest ids per subset and set size.

    The pruning is lossless: a movie dropped from the subset it shares with a query is outranked by
    `k` movies with the same set size and at least as much overlap.
    """
    subsets = materialize(
        members.select(
            "id", "member_no", F.size("genres").alias("size"), _explode_genre_subsets()
        )
    )
    candidates = top_k_per_group(subsets, ["subset", "size"], ["id"], k).select(
        "subset",
        F.col("id").alias("neighbour_id"),
        F.col("size").alias("neighbour_size"),
    )
    overlap = F.size("subset")
    cosine = F.sqrt(overlap * overlap / (F.col("size") * F.col("neighbour_size")))
    return (
        lookup_join(
            repartition_if_small(subsets.filter(F.col("member_no") == 1)),
            candidates,
            "subset",
        )
        .groupBy("id", "neighbour_id")
        .agg(F.max(cosine).alias("cosine"))
    )


def _explode_genre_subsets() -> Column:
    """Explode `genres` into one row per non-empty `subset`."""
    masks = F.sequence(F.lit(1), F.pow(2, F.size("genres")).cast("int") - 1)

    def apply_mask(mask: Column) -> Column:
        return F.filter("genres", lambda _, i: F.getbit(mask, i) == 1)

    return F.explode(F.transform(masks, apply_mask)).alias("subset")


def _add_wide_matches(
    matches: DataFrame, members: DataFrame, max_narrow: int, k: int
) -> DataFrame:
    """Add matches where either set is wide, using a tiled search with genre as the blocking key.

    Each query probes its rarest genre first. A candidate with none of the query's rarer genres can
    only overlap on the remaining ones, which gives an upper bound on its cosine. Other genres are
    probed only if that bound reaches the cosine of the `k`-th best match (prefix filtering).
    """
    size = F.size("genres")
    exploded = members.withColumn("genre", F.explode("genres"))
    rarest_first = Window.partitionBy("id").orderBy("count", "genre")
    exploded = materialize(
        lookup_join(exploded, exploded.groupBy("genre").count(), "genre").withColumn(
            "most_shared", size + 1 - F.row_number().over(rarest_first)
        )
    )
    # Compare wide queries with all candidates, and narrow queries with wide candidates only.
    is_wide = size > max_narrow
    block_key = F.struct("genre", "for_wide").alias("cell")
    for_wide = F.explode(F.when(is_wide, F.lit([True, False])).otherwise(F.lit([True])))
    candidates = exploded.withColumn("for_wide", for_wide).select(
        block_key, "id", "genres"
    )
    queries = exploded.filter(F.col("member_no") == 1).withColumn("for_wide", is_wide)

    def search(probes: DataFrame, threshold: Column, existing: DataFrame) -> DataFrame:
        probes = probes.select(block_key, "id", "genres", threshold.alias("floor"))
        return existing.unionByName(
            search_tiles(probes, candidates, _score_sets, k)
        ).distinct()

    is_rarest = F.col("most_shared") == size
    min_cosine = F.lit(_MIN_SHARED_GENRE_COSINE)
    top_k = materialize(
        rank_matches(search(queries.filter(is_rarest), min_cosine, matches), k)
    )
    thresholds = top_k.filter(F.col("neighbour_rank") == k).select("id", "cosine")
    threshold = F.coalesce("cosine", min_cosine)
    max_overlap = F.col("most_shared").cast("double")
    min_candidate_size = F.when(is_wide, max_overlap).otherwise(max_narrow + 1)
    can_reach_top_k = (
        F.sqrt(max_overlap * max_overlap / (size * min_candidate_size)) >= threshold
    )
    extra_probes = (
        queries.filter(~is_rarest)
        .join(thresholds, "id", "left")
        .filter(can_reach_top_k)
    )
    return search(extra_probes, threshold, top_k.drop("neighbour_rank"))


def _score_sets(
    queries: pa.Table, candidates: pa.Table
) -> tuple[np.ndarray, ExactScores]:
    """Compute pairwise cosines as square roots of integer ratios, so equal ratios tie exactly."""
    left = queries["genres"].combine_chunks()
    right = candidates["genres"].combine_chunks()
    genres = pc.unique(left.flatten())
    genres = genres.filter(pc.is_in(genres, right.flatten()))
    overlap = np.zeros((len(left), len(right)))
    for start in range(0, len(genres), _GENRES_PER_PRODUCT):
        chunk = genres[start : start + _GENRES_PER_PRODUCT]
        overlap += _multi_hot(left, chunk) @ _multi_hot(right, chunk).T
    sizes = [
        sets.value_lengths().to_numpy().astype(np.float64) for sets in (left, right)
    ]
    cosines = np.sqrt(overlap * overlap / np.outer(*sizes))
    return cosines, lambda rows, columns: cosines[rows, columns]


def _multi_hot(sets: pa.ListArray, genres: pa.Array) -> np.ndarray:
    col_indices = pc.index_in(sets.flatten(), genres)
    row_indices = sets.value_parent_indices().filter(col_indices.is_valid())
    matrix = np.zeros((len(sets), len(genres)), np.float32)
    matrix[row_indices.to_numpy(), col_indices.drop_null().to_numpy()] = 1
    return matrix
