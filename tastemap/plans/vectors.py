"""Queries on the item vectors in the `embeddings` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.vectors import is_finite_vector, vector_to_text
from tastemap.operators.neighbours import (
    nearest_neighbours,
    nearest_to_vector,
    similar_items,
    usable_vectors,
)
from tastemap.scratch import new_scratch_path
from tastemap.sources.exports import read_vectors_csv, write_vectors_csv
from tastemap.sources.tables import load_vectors

APPROXIMATE_RECALL = 0.75

_FINITE_VECTORS_CTE = """finite AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))"""
_NEIGHBOURS_CTE = f"""{_FINITE_VECTORS_CTE},
usable AS (FROM finite WHERE list_bool_or([x <> 0 FOR x IN vector])),
scored AS (
    SELECT a.vec_id, b.vec_id AS neighbour_id,
           round(list_cosine_similarity(a.vector, b.vector), 12) AS cosine
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id),
neighbours AS (
    SELECT vec_id,
           (row_number() OVER (PARTITION BY vec_id ORDER BY cosine DESC, neighbour_id))::INT
               AS neighbour_rank,
           neighbour_id, cosine
    FROM scored)"""


def vectors_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each finite vector as a comma-separated string."""
    finite_df = load_vectors(spark, data_dir).filter(is_finite_vector(F.col("vector")))
    return finite_df.select("id", vector_to_text(F.col("vector"))).toDF(
        "vec_id", "embedding"
    )


EMBEDDING_CSV_EXPORT_SQL = f"""
WITH {_FINITE_VECTORS_CTE}
SELECT vec_id, generate_subscripts(vector, 1)::INT AS element_no, unnest(vector) AS element
FROM finite
"""


def embedding_csv_export(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export the vectors as CSV, read them back and return one row per element."""
    path = path or new_scratch_path(spark, "vectors")
    write_vectors_csv(load_vectors(spark, data_dir), path, "id", "vector")
    elements = read_vectors_csv(spark, path).select("item", F.posexplode("embedding"))
    return elements.select("item", F.col("pos") + 1, "col").toDF(
        "vec_id", "element_no", "element"
    )


SIMILAR_VECTORS_SQL = f"""
WITH {_NEIGHBOURS_CTE}
SELECT neighbour_rank, neighbour_id AS vec_id, cosine FROM neighbours n
WHERE n.vec_id = (SELECT min(vec_id) FROM usable) AND neighbour_rank <= 20
"""


def similar_vectors(
    spark: SparkSession, data_dir: str, query_id: int | None = None
) -> DataFrame:
    """Return the 20 nearest neighbours of `query_id` (default: lowest id with a usable vector)."""
    items = load_vectors(spark, data_dir)
    if query_id is None:
        query_id = usable_vectors(items).agg(F.min("id")).first()[0]
    neighbours = (
        nearest_to_vector(items, [])
        if query_id is None
        else similar_items(items, query_id)
    )
    return neighbours.withColumnRenamed("id", "vec_id")


ALL_SIMILAR_VECTORS_SQL = (
    f"WITH {_NEIGHBOURS_CTE} FROM neighbours WHERE neighbour_rank <= 10"
)


def all_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 10 nearest neighbours of every item."""
    return nearest_neighbours(load_vectors(spark, data_dir)).withColumnRenamed(
        "id", "vec_id"
    )


def approx_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 approximate nearest neighbours per item, probing only the best candidate cells."""
    neighbours = nearest_neighbours(
        load_vectors(spark, data_dir), recall=APPROXIMATE_RECALL
    )
    return neighbours.withColumnRenamed("id", "vec_id")
