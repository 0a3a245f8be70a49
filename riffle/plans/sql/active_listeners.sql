-- Distinct listeners per day and trailing seven days, and first-time listeners.
WITH tok AS (SELECT unnest(['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS t), valid AS (
  SELECT * FROM (
    SELECT CASE WHEN regexp_full_match(user_id, '[0-9]+') THEN TRY_CAST(user_id AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(track_id, '[0-9]+') THEN TRY_CAST(track_id AS BIGINT) END AS track_id,
           CASE WHEN regexp_full_match(listen_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') AND substr(listen_time, 12, 2) <= '23' THEN TRY_CAST(listen_time AS TIMESTAMP) END AS listen_ts
    FROM plays) v
  WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listen_ts IS NOT NULL
), clean AS (
  SELECT *, CASE WHEN regexp_full_match(trim(popularity, E' \t\n\r\f\x0B'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(popularity, E' \t\n\r\f\x0B') AS DOUBLE)) THEN TRY_CAST(trim(popularity, E' \t\n\r\f\x0B') AS DOUBLE) END AS popularity_value FROM tracks
  WHERE track_id IS NOT NULL AND duration_ms IS NOT NULL
    AND NOT (title IS NULL OR title IN (SELECT t FROM tok)) AND NOT (artists IS NULL OR artists IN (SELECT t FROM tok)) AND NOT (album_name IS NULL OR album_name IN (SELECT t FROM tok))
    AND NOT (track_genre IS NULL OR track_genre IN (SELECT t FROM tok)) AND NOT (popularity IS NULL OR popularity IN (SELECT t FROM tok))
),
d AS (SELECT DISTINCT user_id, CAST(listen_ts AS DATE) AS listen_date FROM valid)
SELECT x.listen_date, count(DISTINCT x.user_id),
       (SELECT count(DISTINCT w.user_id) FROM d w WHERE w.listen_date BETWEEN x.listen_date - 6 AND x.listen_date),
       (SELECT count(*) FROM (SELECT min(listen_date) AS first_date FROM d GROUP BY user_id) f WHERE f.first_date = x.listen_date)
FROM d x GROUP BY x.listen_date
