"""Common table expressions, in DuckDB's dialect, shared by the SQL queries."""


def parse_bigint_expr(column: str) -> str:
    """Build SQL that parses `column` as a BIGINT, or null if it is invalid."""
    pattern = "[[:space:]]*[+-]?[0-9]+[[:space:]]*"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN TRY_CAST({column} AS BIGINT) END"


def parse_finite_double_expr(column: str) -> str:
    """Build SQL that parses `column` as a finite DOUBLE, or null if it is invalid."""
    pattern = (
        "[[:space:]]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*"
    )
    value = f"TRY_CAST({column} AS DOUBLE)"
    is_valid = f"regexp_full_match({column}, '{pattern}') AND isfinite({value})"
    return f"CASE WHEN {is_valid} THEN {value} END"


def min_max_scale_expr(column: str) -> str:
    """Build SQL that min-max scales `column` to [0, 1] over all rows."""
    min_expr = f"min({column}) OVER ()"
    max_expr = f"max({column}) OVER ()"
    return f"""CASE WHEN {column} IS NULL THEN NULL WHEN {max_expr} = {min_expr} THEN 0.5
        ELSE ({column} - {min_expr}) / ({max_expr} - {min_expr}) END"""


RATING_STATS_AGGREGATES = "count(*) AS rating_count, avg(rating) AS avg_rating, var_samp(rating) AS var_rating"

TYPED_RATINGS_CTE = f"""typed AS (
    SELECT {parse_bigint_expr("user_id")} AS user_id, {parse_bigint_expr("movie_id")} AS movie_id,
           {parse_finite_double_expr("rating")} AS rating, {parse_bigint_expr("ts")} AS ts
    FROM ratings)"""

LIKES_CTE = f"""{TYPED_RATINGS_CTE},
likes AS (
    SELECT user_id, movie_id, ts FROM typed
    WHERE rating >= 3.5 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL)"""

EDGES_CTE = f"""{LIKES_CTE},
pairs AS (
    SELECT user_id, row_number() OVER w AS pair_no, movie_id AS src, lead(movie_id) OVER w AS dst
    FROM likes WINDOW w AS (PARTITION BY user_id ORDER BY ts, movie_id)
    QUALIFY dst IS NOT NULL),
edges AS (SELECT src, dst, count(*) AS cnt FROM pairs GROUP BY ALL)"""

GENRES_CTE = f"""catalogue AS (SELECT {parse_bigint_expr("movie_id")} AS movie_id, title, genres FROM movies),
genre_rows AS (
    SELECT movie_id, title, unnest(string_split(genres, '|')) AS genre
    FROM catalogue WHERE genres <> ''),
movie_genres AS (SELECT DISTINCT movie_id, genre FROM genre_rows WHERE movie_id IS NOT NULL),
vocabulary AS (
    SELECT genre, count(*) AS cnt,
           (row_number() OVER (ORDER BY count(*) DESC, genre) - 1)::INT AS genre_index
    FROM genre_rows GROUP BY genre),
multi_hot AS (
    SELECT movie_id, list(genre_index ORDER BY genre_index) AS genre_indexes
    FROM movie_genres JOIN vocabulary USING (genre) GROUP BY movie_id)"""
