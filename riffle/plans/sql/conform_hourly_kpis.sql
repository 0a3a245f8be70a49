-- Hourly KPIs in warehouse form.
SELECT CAST(hour AS INTEGER) AS hour, CAST(unique_listeners AS BIGINT) AS unique_listeners, top_artist_per_hour, CAST(CAST(track_diversity_index AS VARCHAR) AS DECIMAL(10,6)) AS track_diversity_index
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
  SELECT track_id, artists
  FROM tracks
  WHERE track_id IS NOT NULL AND duration_ms IS NOT NULL
    AND title IS NOT NULL AND title NOT IN (SELECT t FROM tok)
    AND artists IS NOT NULL AND artists NOT IN (SELECT t FROM tok)
    AND album_name IS NOT NULL AND album_name NOT IN (SELECT t FROM tok)
    AND track_genre IS NOT NULL AND track_genre NOT IN (SELECT t FROM tok)
    AND popularity IS NOT NULL AND popularity NOT IN (SELECT t FROM tok)
),
j AS (
  SELECT CAST(hour(v.listen_ts) AS INTEGER) AS hour, v.user_id, v.track_id, c.artists
  FROM valid v LEFT JOIN clean c ON v.track_id = c.track_id
  WHERE v.user_id IS NOT NULL AND v.track_id IS NOT NULL AND v.listen_ts IS NOT NULL
),
a AS (SELECT hour, artists, count(*) AS n FROM j WHERE artists IS NOT NULL GROUP BY hour, artists),
top AS (SELECT hour, first(artists ORDER BY n DESC, artists) AS artist FROM a GROUP BY hour)
SELECT hour,
       count(DISTINCT user_id) AS unique_listeners,
       any_value(artist) AS top_artist_per_hour,
       count(DISTINCT track_id) / count(*) AS track_diversity_index
FROM j LEFT JOIN top USING (hour)
GROUP BY hour
) h
