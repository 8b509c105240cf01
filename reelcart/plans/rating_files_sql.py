"""DuckDB reference queries for the jobs that process raw rating text files."""

from __future__ import annotations

from reelcart.plans import ratings_sql
from reelcart.plans.ratings_sql import (
    AGE_MEANS,
    TITLE,
    split_genres_sql,
    format_mean_sql,
)

_SEPARATOR = r"::|\t|[,;][ \t]*"
_BLANKS = "' ' || chr(9)"


def integer(expr: str, data_type: str = "BIGINT") -> str:
    """Return a SQL expression that parses an integer, or yields null if invalid."""
    matches_format = f"regexp_full_match({expr}, '[+-]?[0-9]+')"
    return f"CASE WHEN {matches_format} THEN TRY_CAST({expr} AS {data_type}) END"


def number(expr: str, data_type: str = "DOUBLE") -> str:
    """Return a SQL expression that parses a finite decimal number, or yields null if invalid."""
    matches_format = rf"regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    is_finite = f"isfinite(TRY_CAST({expr} AS DOUBLE))"
    return f"CASE WHEN {matches_format} AND {is_finite} THEN TRY_CAST({expr} AS {data_type}) END"


def _split_fields_sql(folder: str) -> str:
    return f"""
    SELECT *, list_transform(parts, lambda part: trim(part, {_BLANKS})) AS f
    FROM (
        SELECT line_id, regexp_replace(trim(line, {_BLANKS}), '^' || chr(65279), '') AS cleaned,
               regexp_split_to_array(cleaned, '{_SEPARATOR}') AS parts
        FROM text_lines
        WHERE folder = '{folder}'
    )"""


SCAN_LINES = r"""
SELECT folder, file_name, count(*) AS n_lines,
       count(*) FILTER (regexp_full_match(text, '[ \t]*')) AS n_blank,
       sum(length(text))::BIGINT AS n_chars, max(length(text))::INTEGER AS max_chars
FROM (SELECT *, replace(line, chr(65279), '') AS text FROM text_lines)
GROUP BY ALL
"""

INGEST_RATINGS = f"""
SELECT line_id, status,
       CASE WHEN status = 'ok' THEN {integer("f[1]")} END AS user_id,
       CASE WHEN status = 'ok' THEN {integer("f[2]")} END AS movie_id,
       CASE WHEN status = 'ok' THEN {number("f[3]")} END AS rating,
       CASE WHEN status = 'ok' THEN {integer("f[4]")} END AS rated_at
FROM (
    SELECT *, CASE WHEN len(f) < 3 THEN 'too_few_fields'
                   WHEN {integer("f[2]")} IS NULL OR {number("f[3]")} IS NULL THEN 'bad_number'
                   ELSE 'ok' END AS status
    FROM ({_split_fields_sql("ratings")})
    WHERE regexp_matches(cleaned, '^[-0-9]')
)
"""

REJECTED_RATING_LINES = f"""
SELECT line_id, file_name, cleaned AS line, status
FROM text_lines
JOIN ({INGEST_RATINGS}) USING (line_id)
JOIN ({_split_fields_sql("ratings")}) USING (line_id)
WHERE status <> 'ok'
"""

INGEST_MOVIES = f"""
SELECT movie_id,
       arg_max(title, line_id) FILTER (title <> '') AS title,
       coalesce(arg_max(genres, line_id) FILTER (len(genres) > 0), []) AS genres
FROM (
    SELECT line_id, {integer("f[1]")} AS movie_id,
           regexp_extract_all(cleaned, '{_SEPARATOR}') AS separators,
           length(parts[1] || separators[1]) + 1 AS title_from,
           length(cleaned) - length(separators[-1] || parts[-1]) AS title_to,
           CASE WHEN len(f) = 2 THEN f[2]
                ELSE trim(cleaned[title_from:title_to], {_BLANKS}) END AS title,
           CASE WHEN len(f) > 2 THEN {split_genres_sql("f[-1]")} END AS genres
    FROM ({_split_fields_sql("movies")})
    WHERE len(f) >= 2
)
WHERE movie_id IS NOT NULL
GROUP BY movie_id
"""

USERS_WITH_LINE_COUNTS = f"""
SELECT {integer("f[1]")} AS user_id,
       arg_max(nullif(upper(regexp_extract(f[2], '^[MFmf]')), ''), line_id) AS gender,
       arg_max({integer("f[3]", "INTEGER")}, line_id) AS age,
       arg_max({integer("f[4]")}, line_id) AS occupation_id,
       arg_max(nullif(f[5], ''), line_id) AS zip,
       count(*) AS n_lines
FROM ({_split_fields_sql("users")})
WHERE len(f) >= 2 AND user_id IS NOT NULL
GROUP BY user_id
"""

INGEST_USERS = f"SELECT * EXCLUDE (n_lines) FROM ({USERS_WITH_LINE_COUNTS})"

INGEST_OCCUPATIONS = f"""
SELECT {integer("f[1]")} AS occupation_id, arg_max(f[2], line_id) AS occupation
FROM ({_split_fields_sql("occupations")})
WHERE occupation_id IS NOT NULL AND f[2] <> ''
GROUP BY occupation_id
"""

_STRICT_LINES = f"""
SELECT line_id, file_name,
       list_transform(string_split(line, ','), lambda part: trim(part, {_BLANKS})) AS f,
       {integer("f[1]")} AS user_id, {integer("f[2]")} AS movie_id,
       {number("f[3]")} AS rating, {integer("f[4]")} AS rated_at,
       user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_at IS NULL AS bad
FROM text_lines
WHERE folder = 'ratings'
"""

INGEST_RATINGS_STRICT = f"""
SELECT file_name, NOT bool_or(bad) AS accepted,
       CASE WHEN accepted THEN count(*) ELSE 0 END AS n_loaded,
       CASE WHEN accepted THEN sum(rating) END AS rating_sum,
       min(line_id) FILTER (bad) AS first_bad_line_id
FROM ({_STRICT_LINES})
GROUP BY file_name
"""

_INGESTED = f"""
WITH parsed AS ({INGEST_RATINGS}),
     ratings AS (SELECT * FROM parsed WHERE status = 'ok'),
     movies AS ({INGEST_MOVIES}),
     users AS ({INGEST_USERS})"""

INGEST_AUDIT = f"""{_INGESTED}
SELECT file_name,
       count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'bad_number') AS n_bad_number,
       count(*) FILTER (status = 'too_few_fields') AS n_too_few_fields,
       count(*) FILTER (status = 'ok' AND genres[1] IS NULL) AS n_no_genre,
       count(*) FILTER (status = 'ok' AND gender IS NULL) AS n_no_gender,
       count(*) FILTER (status = 'ok' AND age IS NULL) AS n_no_age
FROM text_lines
LEFT JOIN parsed USING (line_id)
LEFT JOIN movies USING (movie_id)
LEFT JOIN users USING (user_id)
WHERE folder = 'ratings'
GROUP BY file_name
"""

MOVIE_RATING_REPORT = f"""{_INGESTED}, means AS (
    SELECT movie_id, {TITLE} AS title, avg(rating) AS mean, count(*) AS n
    FROM ratings LEFT JOIN movies USING (movie_id)
    GROUP BY ALL
)
SELECT 'movie' AS kind, movie_id,
       title || chr(9) || 'Average rating: ' || {format_mean_sql("mean", 1)}
       || ' (Total ratings: ' || n || ')' AS line
FROM means
UNION ALL (
    SELECT 'best', movie_id,
           title || ' is the highest rated movie with an average rating of ' || {format_mean_sql("mean", 1)}
           || ' among movies with at least 5 ratings.'
    FROM means WHERE n >= 5 ORDER BY mean DESC, movie_id LIMIT 1
)
"""

GENRE_RATING_REPORT = f"""{_INGESTED}
SELECT genre, avg(rating) AS avg_rating, count(*) AS n_ratings,
       genre || repeat(' ', 12 - length(genre)) || ' Avg: ' || {format_mean_sql("avg(rating)")}
       || ', Count: ' || count(*) AS line
FROM ratings JOIN (SELECT movie_id, unnest(genres) AS genre FROM movies) USING (movie_id)
GROUP BY genre
"""

GENDER_RATING_REPORT = f"""{_INGESTED}
SELECT movie_id,
       avg(rating) FILTER (gender = 'M') AS male_avg,
       avg(rating) FILTER (gender = 'F') AS female_avg,
       {TITLE} || chr(9) || 'Male: ' || {format_mean_sql("male_avg", missing="0.00")}
       || ', Female: ' || {format_mean_sql("female_avg", missing="0.00")} AS line
FROM ratings JOIN users USING (user_id) LEFT JOIN movies USING (movie_id)
WHERE gender IS NOT NULL
GROUP BY movie_id, title
"""

AGE_RATING_REPORT = f"""{_INGESTED}
SELECT movie_id, {AGE_MEANS},
       {TITLE} || chr(9) || '0-18: ' || {format_mean_sql("avg_0_18")}
       || '  18-35: ' || {format_mean_sql("avg_18_35")} || '  35-50: ' || {format_mean_sql("avg_35_50")}
       || '  50+: ' || {format_mean_sql("avg_50_plus")} AS line
FROM ratings JOIN users USING (user_id) LEFT JOIN movies USING (movie_id)
WHERE age IS NOT NULL
GROUP BY movie_id, title
"""

RATING_ANALYSIS_RUN = f"""
WITH ratings AS (FROM ({_STRICT_LINES}) QUALIFY NOT bool_or(bad) OVER (PARTITION BY file_name)),
     movies AS (SELECT * REPLACE (array_to_string(genres, '|') AS genres) FROM ({INGEST_MOVIES})),
     users AS ({INGEST_USERS}),
     occupations AS ({INGEST_OCCUPATIONS})
SELECT 'movie_stats' AS report, line FROM ({ratings_sql.MOVIE_STATS})
UNION ALL SELECT 'top_movie', coalesce(min(line), 'Not Found') FROM ({ratings_sql.TOP_MOVIE})
UNION ALL SELECT 'genre_stats', line FROM ({ratings_sql.GENRE_STATS})
UNION ALL SELECT 'movie_by_gender', line FROM ({ratings_sql.MOVIE_BY_GENDER})
UNION ALL SELECT 'movie_by_age', line FROM ({ratings_sql.MOVIE_BY_AGE})
UNION ALL SELECT 'occupation_stats', line FROM ({ratings_sql.OCCUPATION_STATS})
UNION ALL SELECT 'yearly_stats', line FROM ({ratings_sql.YEARLY_STATS})
"""
