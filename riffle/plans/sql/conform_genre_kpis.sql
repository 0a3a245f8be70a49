-- Genre KPIs in warehouse form.
SELECT track_genre, CAST(listen_count AS BIGINT) AS listen_count, CAST(CAST(avg_track_duration AS VARCHAR) AS DECIMAL(20,2)) AS average_track_duration, CAST(CAST(popularity_index AS VARCHAR) AS DECIMAL(20,2)) AS popularity_index, CAST(track_id AS VARCHAR) AS track_id
FROM (
WITH valid AS (
  SELECT TRY_CAST(user_id AS BIGINT) AS user_id, TRY_CAST(track_id AS BIGINT) AS track_id,
         TRY_CAST(listen_time AS TIMESTAMP) AS listen_ts
  FROM plays
  WHERE regexp_full_match(user_id, '[0-9]+') AND regexp_full_match(track_id, '[0-9]+')
    AND regexp_full_match(listen_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
    AND substr(listen_time, 12, 2) <= '23'
),
tok AS (SELECT unnest(['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS t),
clean AS (
  SELECT track_id, track_genre, duration_ms,
         CASE WHEN regexp_full_match(trim(popularity, E' \t\n\r\f\x0B'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(popularity, E' \t\n\r\f\x0B') AS DOUBLE) END AS p
  FROM tracks
  WHERE track_id IS NOT NULL AND duration_ms IS NOT NULL
    AND title IS NOT NULL AND title NOT IN (SELECT t FROM tok)
    AND artists IS NOT NULL AND artists NOT IN (SELECT t FROM tok)
    AND album_name IS NOT NULL AND album_name NOT IN (SELECT t FROM tok)
    AND track_genre IS NOT NULL AND track_genre NOT IN (SELECT t FROM tok)
    AND popularity IS NOT NULL AND popularity NOT IN (SELECT t FROM tok)
),
j AS (
  SELECT v.track_id, v.listen_ts, c.track_genre, c.duration_ms,
         CASE WHEN isfinite(c.p) THEN c.duration_ms * c.p END AS score100,
         count(*) OVER (PARTITION BY v.track_id) AS play_count
  FROM valid v JOIN clean c ON v.track_id = c.track_id
  WHERE v.user_id IS NOT NULL AND v.track_id IS NOT NULL AND v.listen_ts IS NOT NULL
)
SELECT track_genre,
       CAST(sum(play_count) AS BIGINT) AS listen_count,
       avg(duration_ms) AS avg_track_duration,
       coalesce(sum(score100), 0) / 100 AS popularity_index,
       first(track_id ORDER BY score100 DESC, listen_ts, track_id) FILTER (WHERE score100 IS NOT NULL) AS track_id,
       count(*) AS plays
FROM j
GROUP BY track_genre
) g
