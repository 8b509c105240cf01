"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from __future__ import annotations

from reelcart.plans.frames_sql import PARSED_FRAMES, removal_results_sql
from reelcart.plans.rating_files_sql import USERS_WITH_LINE_COUNTS
from reelcart.plans.ratings_sql import DATED_RATINGS, EXPLODE_GENRES, TITLE
from reelcart.plans.shop_sql import DELIVERY_PERFORMANCE, ITEM_FACTS

STREAM_MOVIE_STATS = f"""
SELECT movie_id, {TITLE} AS title, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM ratings LEFT JOIN movies USING (movie_id)
GROUP BY ALL
"""

STREAM_GENRE_DAILY = f"""
SELECT rating_date, genre, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ({DATED_RATINGS}) JOIN ({EXPLODE_GENRES}) USING (movie_id)
GROUP BY ALL
"""

STREAM_RATING_SESSIONS = f"""
WITH marked AS (
    SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) > 1800 AS fresh
    FROM ({DATED_RATINGS}) WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY user_id ORDER BY rated_at) AS session_no
    FROM marked
)
SELECT user_id, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM numbered
GROUP BY user_id, session_no
"""

STREAM_USERS_UPSERT = USERS_WITH_LINE_COUNTS

STREAM_CATEGORY_REVENUE = f"""
SELECT year(purchased_at)::INTEGER AS year, category, sum(revenue) AS revenue, count(*) AS n_items
FROM ({ITEM_FACTS})
WHERE purchased_at IS NOT NULL
GROUP BY ALL
"""

STREAM_LATE_SHIPMENTS = f"""
SELECT * EXCLUDE (performance) FROM ({DELIVERY_PERFORMANCE}) WHERE performance = 'Late'
"""

STREAM_PARSE_FRAMES = f"""
SELECT message_id, malformed, frame_time, frame_id, filename, length(data)::INTEGER AS data_chars
FROM ({PARSED_FRAMES})
"""

STREAM_REMOVE_BACKGROUNDS = f"""
SELECT * EXCLUDE (width, height, pixels_sha256) FROM ({removal_results_sql("mask > 0.1")})
"""

STREAM_FRAME_SUMMARY = f"""
SELECT connection_id, count(*) FILTER (status = 'Success') AS n_success,
       count(*) FILTER (status = 'Skipped') AS n_skipped,
       count(*) FILTER (status = 'Error') AS n_error, n_success + n_error AS n_processed
FROM ({STREAM_REMOVE_BACKGROUNDS})
GROUP BY connection_id
"""

STREAM_FRAME_RATE = f"""
SELECT connection_id, floor(frame_time)::BIGINT // 10 * 10 AS window_start, count(*) AS n_messages,
       count(DISTINCT frame_id) AS n_frames, coalesce(sum(length(data)), 0)::BIGINT AS data_chars
FROM ({PARSED_FRAMES})
WHERE frame_time BETWEEN 0 AND 253402300799
GROUP BY ALL
"""

# All frames, including duplicates. Deduplication keeps one arbitrary row per frame.
FRAME_COPIES = f"""
SELECT connection_id, frame_id, message_id, filename
FROM ({PARSED_FRAMES})
WHERE frame_id IS NOT NULL
"""
