"""Queries that ingest raw lines from incremental deliveries.

Queries that persist their output write it to `path`, which defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tastemap.jobs.ingest import write_parsed_lines
from tastemap.plans.sql import (
    EDGES_CTE,
    RATING_STATS_AGGREGATES,
    TYPED_RATINGS_CTE,
    parse_finite_double_expr,
    parse_bigint_expr,
)
from tastemap.scratch import new_scratch_path
from tastemap.sources.questionnaires import FIELD_TYPES
from tastemap.sources.raw_lines import (
    parse_json_lines,
    parse_rating_lines,
    profile_json_fields,
)
from tastemap.sources.tables import load_ratings, load_table
from tastemap.streaming.feeds import sync_table
from tastemap.streaming.maintained import IncrementalTable
from tastemap.streaming.tables import LatestRatings, MovieRatingStats, TransitionCounts
from tastemap.streaming.vectors import MovieVectors

RATING_CSV_INGEST_SQL = rf"""
WITH split AS (
    SELECT delivery_id,
           [regexp_replace(field, '^"([^"]*)"$', '\1') FOR field IN string_split(line, ',')] AS f
    FROM rating_lines),
parsed AS (
    SELECT delivery_id, {parse_bigint_expr("f[1]")} AS user_id, {parse_bigint_expr("f[2]")} AS movie_id,
           {parse_finite_double_expr("f[3]")} AS rating, {parse_bigint_expr("f[4]")} AS ts
    FROM split WHERE len(f) = 4)
SELECT * FROM parsed WHERE COLUMNS(*) IS NOT NULL
"""


def rating_csv_ingest(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Parse the CSV deliveries into typed records and quarantine invalid lines."""
    parsed = parse_rating_lines(load_table(spark, data_dir, "rating_lines"))
    return write_parsed_lines(parsed, path or new_scratch_path(spark, "ratings")).drop(
        "line_no"
    )


# DuckDB also accepts NaN, infinities and trailing commas, which are not valid JSON.
_JSON_OBJECTS_CTE = r"""objects AS MATERIALIZED (
    SELECT file_id, line FROM survey_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
    AND NOT regexp_matches(
        regexp_replace(line, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]'))"""
_JSON_TYPES = {"string": "'VARCHAR'", "double": "'BIGINT', 'UBIGINT', 'DOUBLE'"}
_JSON_SELECT_LIST = ", ".join(
    f"(line->>'{name}')::{data_type} AS {name}"
    for name, data_type in FIELD_TYPES.items()
)
_JSON_TYPE_PREDICATE = " AND ".join(
    f"coalesce(json_type(line, '$.{name}'), 'NULL') IN ('NULL', {_JSON_TYPES[data_type]})"
    for name, data_type in FIELD_TYPES.items()
)

QUESTIONNAIRE_JSON_INGEST_SQL = f"""
WITH {_JSON_OBJECTS_CTE} SELECT file_id, {_JSON_SELECT_LIST} FROM objects WHERE {_JSON_TYPE_PREDICATE}
"""


def questionnaire_json_ingest(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Parse the JSON Lines files into typed records and quarantine invalid lines."""
    parsed = parse_json_lines(load_table(spark, data_dir, "survey_lines"), FIELD_TYPES)
    return write_parsed_lines(parsed, path or new_scratch_path(spark, "answers")).drop(
        "line_no"
    )


QUESTIONNAIRE_JSON_SCHEMA_SQL = f"""
WITH {_JSON_OBJECTS_CTE},
members AS (
    SELECT key AS field_name,
           CASE WHEN type = 'UBIGINT' AND TRY_CAST(value::VARCHAR AS BIGINT) IS NULL THEN 'DOUBLE'
                ELSE nullif(type, 'NULL') END AS kind
    FROM objects, json_each(line))
SELECT field_name,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            ELSE 'string' END AS field_type,
       count(kind) AS filled_rows
FROM members GROUP BY field_name
"""


def questionnaire_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and non-null count of each field in the JSON Lines files."""
    return profile_json_fields(load_table(spark, data_dir, "survey_lines"))


_ALL_RATINGS_CTE = f"""all_ratings AS (
    FROM typed UNION ALL SELECT user_id, movie_id, rating, ts FROM ({RATING_CSV_INGEST_SQL}))"""

MERGE_RATING_STATS_SQL = f"""
WITH {TYPED_RATINGS_CTE}, {_ALL_RATINGS_CTE}
SELECT movie_id, {RATING_STATS_AGGREGATES} FROM all_ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""


def merge_rating_stats(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Merge the deliveries into the stored per-movie rating statistics and return the result."""
    table = MovieRatingStats(spark, path or new_scratch_path(spark, "rating-stats"))
    _sync_table(table, data_dir)
    return table.read()


MERGE_TRANSITION_COUNTS_SQL = f"""
WITH {EDGES_CTE}, {_ALL_RATINGS_CTE},
new_pairs AS (
    SELECT movie_id AS src, lead(movie_id) OVER (PARTITION BY user_id ORDER BY ts, movie_id) AS dst
    FROM all_ratings WHERE rating >= 3.5 AND COLUMNS(*) IS NOT NULL),
new_edges AS (SELECT src, dst, count(*) AS cnt FROM new_pairs WHERE dst IS NOT NULL GROUP BY ALL)
SELECT src, dst, coalesce(edges.cnt, 0) AS old_cnt, coalesce(new_edges.cnt, 0) AS new_cnt
FROM edges FULL JOIN new_edges USING (src, dst)
"""


def merge_transition_counts(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Merge the deliveries into the transition graph and return the old and new edge counts."""
    table = TransitionCounts(spark, path or new_scratch_path(spark, "transitions"))
    _sync_table(table, data_dir)
    return table.compare_with(version=0)


UPSERT_LATEST_RATINGS_SQL = f"""
WITH {TYPED_RATINGS_CTE}, {_ALL_RATINGS_CTE}
SELECT * FROM all_ratings WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1
"""


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Upsert the deliveries and return the latest rating per user and movie."""
    table = LatestRatings(spark, path or new_scratch_path(spark, "latest-ratings"))
    _sync_table(table, data_dir)
    return table.read()


def embedding_refresh(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Refresh the movie embeddings from the deliveries and return the old and new vectors."""
    table = MovieVectors(spark, path or new_scratch_path(spark, "movie-vectors"))
    _sync_table(table, data_dir)
    return table.compare_with(version=0)


def _sync_table(table: IncrementalTable, data_dir: str) -> None:
    lines = load_table(table.spark, data_dir, "rating_lines")
    sync_table(table, lambda: load_ratings(table.spark, data_dir), lines)
