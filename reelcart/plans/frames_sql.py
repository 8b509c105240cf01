"""DuckDB reference queries for the batch jobs over camera messages, assuming the stub model."""

from __future__ import annotations

from reelcart.frames.messages import ERROR_DESCRIPTIONS

PARSED_FRAMES = r"""
SELECT message_id, connection_id, object IS NULL AS malformed,
       (object ->> 'timestamp')::DOUBLE AS frame_time, (object ->> 'frame_id')::BIGINT AS frame_id,
       object ->> 'filename' AS filename, object ->> 'data' AS data
FROM (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*[{]') THEN line END AS object
    FROM frame_lines
)
"""

# Each message with its hex-encoded payload. The regex matches the PPM header, "P6\n<w> <h>\n255\n".
_PAYLOADS = f"""
SELECT *, regexp_extract(payload, '^50360A((?:3[0-9])+)20((?:3[0-9])+)0A3235350A(.*)',
                         ['width', 'height', 'body']) AS ppm,
       TRY_CAST(decode(unhex(ppm['width'])) AS INTEGER) AS width,
       TRY_CAST(decode(unhex(ppm['height'])) AS INTEGER) AS height,
       coalesce(ppm['body'] <> '' AND length(ppm['body']) = 6::HUGEINT * width * height, false)
           AS has_picture,
       CASE WHEN malformed THEN 'not_json'
            WHEN frame_id IS NULL OR filename IS NULL OR data IS NULL THEN 'missing_field'
            WHEN payload IS NULL THEN 'bad_base64'
            WHEN NOT has_picture THEN 'not_picture' END AS reason
FROM (
    SELECT *, CASE WHEN length(data) % 4 = 0 AND regexp_full_match(data, '[A-Za-z0-9+/]*=?=?')
                   THEN hex(from_base64(data)) END AS payload
    FROM ({PARSED_FRAMES})
)
"""

_PIXELS = f"""
WITH messages AS MATERIALIZED ({_PAYLOADS}), pixels AS (
    SELECT *, ('0x' || rgb[1:2])::INTEGER AS red, ('0x' || rgb[3:4])::INTEGER AS green,
           ('0x' || rgb[5:6])::INTEGER AS blue, (red + green + blue) / 768 - 0.5 AS mask
    FROM (
        SELECT message_id, width, height, unnest(cells) AS rgb,
               generate_subscripts(cells, 1)::INTEGER - 1 AS pixel_no
        FROM (SELECT *, regexp_extract_all(ppm['body'], '......') AS cells FROM messages)
        WHERE has_picture
    )
)"""

FRAMES_DECODE = f"""{_PIXELS}
SELECT message_id, width, height, sum(blue)::BIGINT AS sum_blue, sum(green)::BIGINT AS sum_green,
       sum(red)::BIGINT AS sum_red,
       sha256(unhex(string_agg(rgb[5:6] || rgb[3:4] || rgb[1:2], '' ORDER BY pixel_no)))
           AS bgr_sha256
FROM pixels
GROUP BY ALL
"""

FRAMES_SEGMENT = f"""{_PIXELS}
SELECT message_id, count(*) AS n_pixels, count(*) FILTER (mask > 0.1) AS n_foreground,
       min(pixel_no // width) FILTER (mask > 0.1) AS min_row,
       max(pixel_no // width) FILTER (mask > 0.1) AS max_row,
       min(pixel_no % width) FILTER (mask > 0.1) AS min_col,
       max(pixel_no % width) FILTER (mask > 0.1) AS max_col
FROM pixels
GROUP BY ALL
"""

CAMERA_HEALTH = f"""
SELECT connection_id, count(*) AS n_pictures, count(DISTINCT (width, bgr_sha256)) AS n_different,
       count(*) FILTER ((sum_red + sum_green + sum_blue) / (3 * width * height) < 32) AS n_dark
FROM ({FRAMES_DECODE}) JOIN frame_lines USING (message_id)
GROUP BY ALL
"""

FRAME_MOTION = f"""{_PIXELS}, firsts AS (
    SELECT connection_id, frame_id, min(message_id) AS message_id
    FROM messages WHERE has_picture AND frame_id IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT *, lag(frame_id) OVER camera AS previous_frame_id, lag(message_id) OVER camera AS earlier
    FROM firsts WINDOW camera AS (PARTITION BY connection_id ORDER BY frame_id)
), changes AS (
    SELECT pairs.message_id, count(*) AS n_pixels, count(*) FILTER (
        greatest(abs(a.red - b.red), abs(a.green - b.green), abs(a.blue - b.blue)) > 25
    ) AS changed_pixels
    FROM pairs JOIN pixels a ON a.message_id = pairs.message_id
    LEFT JOIN pixels b ON b.message_id = earlier AND b.pixel_no = a.pixel_no
        AND b.width = a.width AND b.height = a.height
    GROUP BY ALL HAVING count(b.pixel_no) > 0
)
SELECT connection_id, frame_id, previous_frame_id, changed_pixels,
       100 * changed_pixels > n_pixels AS moved
FROM pairs LEFT JOIN changes USING (message_id)
"""

FRAMES_QUARANTINE = f"""
SELECT message_id, connection_id, reason FROM ({_PAYLOADS}) WHERE reason IS NOT NULL
"""


def removal_results_sql(keep_condition: str) -> str:
    """Return SQL for each message's removal result, keeping pixels matching ``keep_condition``."""
    return f"""{_PIXELS}, painted AS (
        SELECT message_id, width, height, count(*) FILTER ({keep_condition}) AS kept_pixels,
               sum(if({keep_condition}, red + green + blue, 3 * 192))::BIGINT AS pixel_sum,
               sha256(unhex(string_agg(if({keep_condition}, rgb, 'C0C0C0'), '' ORDER BY pixel_no)))
                   AS pixels_sha256
        FROM pixels GROUP BY ALL
    )
    SELECT m.message_id, connection_id, frame_id, filename,
           CASE WHEN reason IS NULL THEN 'Success'
                WHEN reason = 'not_picture' THEN 'Skipped' ELSE 'Error' END AS status,
           if(reason IS NULL,
              'processed_' || frame_id || '_' || regexp_extract(filename, '[^/\\\\]*$'),
              '') AS out_name,
           painted.* EXCLUDE (message_id), MAP {ERROR_DESCRIPTIONS}[reason] AS detail
    FROM messages m LEFT JOIN painted ON painted.message_id = m.message_id AND reason IS NULL
    """


REMOVE_BACKGROUNDS = f"""
SELECT message_id, status, out_name, width, height, kept_pixels, pixel_sum, pixels_sha256
FROM ({removal_results_sql("mask <= 0.2")})
"""

FRAME_SEQUENCE_AUDIT = f"""
WITH numbered AS (
    SELECT connection_id, message_id, if(frame_id >= 0, frame_id, NULL) AS frame_id
    FROM ({PARSED_FRAMES})
)
SELECT connection_id, count(*) AS n_messages, count(DISTINCT frame_id) AS n_frames,
       count(frame_id) - n_frames AS n_resent,
       coalesce(max(frame_id) - n_frames + 1, 0) AS n_missing,
       count(*) FILTER (EXISTS (
           FROM numbered other
           WHERE other.connection_id = this.connection_id
             AND other.message_id < this.message_id AND other.frame_id > this.frame_id
       )) AS n_out_of_order
FROM numbered this
GROUP BY connection_id
"""
