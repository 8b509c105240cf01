"""DuckDB reference queries for the jobs that process the typed rating tables."""

from __future__ import annotations


def format_mean_sql(mean_expr: str, scale: int = 2, missing: str = "NA") -> str:
    """Return a SQL expression that formats a mean as a string, using half-up rounding."""
    rounded_expr = (
        f"round(({mean_expr})::DECIMAL(38, 12), {scale})::DECIMAL(38, {scale})"
    )
    return f"coalesce({rounded_expr}::VARCHAR, '{missing}')"


def split_genres_sql(genres_expr: str) -> str:
    """Return a SQL expression that splits a pipe-delimited genre list."""
    names_expr = f"list_transform(string_split({genres_expr}, '|'), lambda name: trim(name, ' '))"
    return f"list_filter({names_expr}, lambda name: lower(name) NOT IN ('', '(no genres listed)'))"


TITLE = "coalesce(title, 'MovieID ' || movie_id)"
GENDER = "nullif(upper(regexp_extract(gender, '^ *([MFmf])', 1)), '')"
AGE_BAND = """CASE WHEN age < 18 THEN '0-18' WHEN age < 35 THEN '18-35'
                   WHEN age < 50 THEN '35-50' WHEN age >= 50 THEN '50+' END"""
AGE_MEANS = """avg(rating) FILTER (age < 18) AS avg_0_18,
       avg(rating) FILTER (age BETWEEN 18 AND 34) AS avg_18_35,
       avg(rating) FILTER (age BETWEEN 35 AND 49) AS avg_35_50,
       avg(rating) FILTER (age >= 50) AS avg_50_plus"""

DATED_RATINGS = """
SELECT *, DATE '1970-01-01' + floor(rated_at / 86400)::INTEGER AS rating_date
FROM ratings
WHERE rated_at BETWEEN -62135596800 AND 253402300799
"""

EXPLODE_GENRES = f"""
SELECT movie_id, generate_subscripts(names, 1)::INTEGER AS genre_no, unnest(names) AS genre
FROM (SELECT movie_id, {split_genres_sql("genres")} AS names FROM movies)
"""

MOVIE_MEANS = f"""
SELECT movie_id, {TITLE} AS title, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM ratings JOIN movies USING (movie_id)
GROUP BY ALL
"""

MOVIE_STATS = f"""
SELECT *, title || ' AverageRating: ' || {format_mean_sql("avg_rating")}
          || ' (TotalRatings: ' || n_ratings || ')' AS line
FROM ({MOVIE_MEANS})
"""

TOP_MOVIE = f"""
SELECT *, title || ' is the highest rated movie with an average rating of '
          || {format_mean_sql("avg_rating")} || ' among movies with at least 5 ratings.' AS line
FROM ({MOVIE_MEANS})
WHERE n_ratings >= 5
ORDER BY avg_rating DESC, movie_id
LIMIT 1
"""

GENRE_STATS = f"""
SELECT genre, avg(rating) AS avg_rating, count(*) AS n_ratings,
       genre || ' - AverageRating: ' || {format_mean_sql("avg(rating)")}
       || ' (TotalRatings: ' || count(*) || ')' AS line
FROM ratings JOIN ({EXPLODE_GENRES}) USING (movie_id)
GROUP BY genre
"""

MOVIE_BY_GENDER = f"""
SELECT *, title || ' - Male_Avg: ' || {format_mean_sql("male_avg")}
          || ', Female_Avg: ' || {format_mean_sql("female_avg")} AS line
FROM (
    SELECT movie_id, {TITLE} AS title,
           avg(rating) FILTER (gender = 'M') AS male_avg,
           avg(rating) FILTER (gender IS DISTINCT FROM 'M') AS female_avg
    FROM ratings JOIN users USING (user_id) JOIN movies USING (movie_id)
    GROUP BY ALL
)
"""

MOVIE_BY_AGE = f"""
SELECT *, title || ' [0-18: ' || {format_mean_sql("avg_0_18")} || ', 18-35: ' || {format_mean_sql("avg_18_35")}
          || ', 35-50: ' || {format_mean_sql("avg_35_50")} || ', 50+: ' || {format_mean_sql("avg_50_plus")}
          || ']' AS line
FROM (
    SELECT movie_id, {TITLE} AS title, {AGE_MEANS}
    FROM ratings JOIN users USING (user_id) JOIN movies USING (movie_id)
    WHERE age IS NOT NULL
    GROUP BY ALL
)
"""

OCCUPATION_STATS = f"""
SELECT occupation_id, occupation, avg(rating) AS avg_rating, count(*) AS n_ratings,
       occupation || ' - AverageRating: ' || {format_mean_sql("avg(rating)")}
       || ' (TotalRatings: ' || count(*) || ')' AS line
FROM ratings JOIN users USING (user_id) JOIN occupations USING (occupation_id)
GROUP BY occupation_id, occupation
"""

YEARLY_STATS = f"""
SELECT *, year || ' - TotalRatings: ' || n_ratings
          || ', AverageRating: ' || {format_mean_sql("avg_rating")} AS line
FROM (
    SELECT year(rating_date)::INTEGER AS year, count(*) AS n_ratings, avg(rating) AS avg_rating
    FROM ({DATED_RATINGS})
    GROUP BY ALL
)
ORDER BY year
"""

RATING_FACTS = f"""
SELECT user_id, movie_id, rating, rated_at, {TITLE} AS title, {GENDER} AS gender,
       {AGE_BAND} AS age_band, occupation
FROM ratings
JOIN users USING (user_id)
LEFT JOIN movies USING (movie_id)
LEFT JOIN occupations USING (occupation_id)
"""

UNMATCHED_RATINGS = f"""
SELECT * FROM (
    SELECT user_id, movie_id, rating, rated_at,
           movie_id NOT IN (SELECT movie_id FROM ({EXPLODE_GENRES})) AS no_genre,
           {GENDER} IS NULL AS no_gender,
           age IS NULL AS no_age
    FROM ratings LEFT JOIN users USING (user_id)
)
WHERE no_genre OR no_gender OR no_age
"""

RATING_INTEGRITY_AUDIT = """
WITH verdicts AS (
    SELECT rating < 0.5 OR rating > 5 AS rating_out_of_range,
           rating % 0.5 <> 0 AS rating_not_in_half_stars,
           rated_at IS NULL AS time_missing,
           rated_at <= 0 OR rated_at > 253402300799 AS time_implausible,
           count(*) OVER (PARTITION BY user_id, movie_id, rating, rated_at) > 1 AS rating_repeated,
           NOT EXISTS (FROM users WHERE user_id = ratings.user_id) AS rating_without_user,
           NOT EXISTS (FROM movies WHERE movie_id = ratings.movie_id) AS rating_without_movie
    FROM ratings
)
SELECT check_name, (SELECT count(*) FROM ratings) AS n_checked, n_failed
FROM (SELECT count(nullif(COLUMNS(*), false)) FROM verdicts)
UNPIVOT (n_failed FOR check_name IN (COLUMNS(*)))
"""

GENRE_BY_AUDIENCE = f"""
SELECT genre, coalesce({GENDER}, 'unknown') AS gender, coalesce({AGE_BAND}, 'unknown') AS age_band,
       count(*) AS n_ratings, avg(rating) AS avg_rating, count(DISTINCT user_id) AS n_users
FROM ratings JOIN ({EXPLODE_GENRES}) USING (movie_id) LEFT JOIN users USING (user_id)
GROUP BY ALL
"""

GENRE_YEARLY_TREND = f"""
WITH yearly AS (
    SELECT genre, year(rating_date)::INTEGER AS year, count(*) AS n_ratings,
           avg(rating) AS avg_rating
    FROM ({DATED_RATINGS}) JOIN ({EXPLODE_GENRES}) USING (movie_id)
    GROUP BY ALL
)
SELECT this.*,
       this.n_ratings / sum(this.n_ratings) OVER (PARTITION BY this.year) AS year_share,
       prev.avg_rating AS prev_avg_rating
FROM yearly this LEFT JOIN yearly prev ON prev.genre = this.genre AND prev.year = this.year - 1
"""

TOP_MOVIES_PER_GENRE = f"""
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, movie_id)::INTEGER AS place,
       movie_id, title, avg_rating, n_ratings
FROM ({MOVIE_MEANS}) JOIN (SELECT DISTINCT movie_id, genre FROM ({EXPLODE_GENRES})) USING (movie_id)
WHERE n_ratings >= 5
QUALIFY place <= 10
"""

GENDER_GAP_MOVIES = f"""
SELECT *, female_avg - male_avg AS gap
FROM (
    SELECT movie_id, title,
           count(*) FILTER (gender = 'M') AS n_male,
           count(*) FILTER (gender = 'F') AS n_female,
           avg(rating) FILTER (gender = 'M') AS male_avg,
           avg(rating) FILTER (gender = 'F') AS female_avg
    FROM ({RATING_FACTS})
    GROUP BY ALL
)
WHERE n_male >= 5 AND n_female >= 5
ORDER BY abs(gap) DESC, movie_id
"""

OCCUPATION_FAVOURITE_GENRES = f"""
SELECT occupation_id,
       row_number() OVER (
           PARTITION BY occupation_id ORDER BY avg(rating) DESC, genre)::INTEGER AS place,
       occupation, genre, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM ratings
JOIN users USING (user_id)
JOIN occupations USING (occupation_id)
JOIN ({EXPLODE_GENRES}) USING (movie_id)
GROUP BY occupation_id, occupation, genre
HAVING count(*) >= 5
QUALIFY place <= 3
"""

USER_RATING_PROFILES = f"""
WITH favourites AS (
    SELECT user_id, genre AS top_genre
    FROM ratings JOIN ({EXPLODE_GENRES}) USING (movie_id)
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
)
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at,
       top_genre
FROM ratings LEFT JOIN favourites USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY ALL
"""

SIMILAR_MOVIES = """
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size
    FROM (SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL)
), pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_common,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size
    HAVING count(*) >= 5
)
SELECT movie_id,
       row_number() OVER (
           PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id)::INTEGER AS place,
       other_movie_id, n_common, similarity
FROM pairs
QUALIFY place <= 10
"""

_BIAS_PASS = """
movie_bias_{this} AS MATERIALIZED (
    SELECT movie_id, sum(rating - overall - bias) / (count(*) + 5) AS bias
    FROM signed JOIN user_bias_{before} USING (user_id) GROUP BY movie_id
), user_bias_{this} AS MATERIALIZED (
    SELECT user_id, sum(rating - overall - bias) / (count(*) + 5) AS bias
    FROM signed JOIN movie_bias_{this} USING (movie_id) GROUP BY user_id
)"""

RATING_BIAS_ADJUSTMENT = f"""
WITH signed AS MATERIALIZED (
    SELECT *, avg(rating) OVER () AS overall FROM ratings WHERE user_id IS NOT NULL
), user_bias_0 AS (
    SELECT DISTINCT user_id, 0 AS bias FROM signed
), {",".join(_BIAS_PASS.format(this=iteration + 1, before=iteration) for iteration in range(10))}
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
       any_value(overall + bias) AS adjusted_rating
FROM signed JOIN movie_bias_10 USING (movie_id)
GROUP BY movie_id
"""

# Exact distinct user counts, the ground truth for the genre reach estimates.
EXACT_GENRE_REACH = f"""
SELECT genre, year(rating_date) AS year, count(DISTINCT user_id) AS n_users
FROM ({DATED_RATINGS}) JOIN ({EXPLODE_GENRES}) USING (movie_id)
WHERE user_id IS NOT NULL
GROUP BY GROUPING SETS ((genre, year(rating_date)), (genre))
"""
