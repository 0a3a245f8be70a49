-- Valid plays by the first of two time forms that fits: ISO order, or day first without seconds.
WITH read AS (
  SELECT CASE WHEN regexp_full_match(user_id, '[0-9]+') THEN TRY_CAST(user_id AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(track_id, '[0-9]+') THEN TRY_CAST(track_id AS BIGINT) END AS track_id,
         CASE WHEN regexp_full_match(listen_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                   AND substr(listen_time, 12, 2) <= '23' THEN TRY_CAST(listen_time AS TIMESTAMP) END AS iso,
         CASE WHEN regexp_full_match(listen_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') AND listen_time[12:13] <= '23'
              THEN TRY_CAST(listen_time[7:10] || '-' || listen_time[4:5] || '-' || listen_time[1:2] || ' ' || listen_time[12:16] || ':00' AS TIMESTAMP) END AS day_first
  FROM plays
)
SELECT user_id, track_id, coalesce(iso, day_first) AS listen_ts, CAST(hour(coalesce(iso, day_first)) AS INTEGER) AS hour,
       CASE WHEN iso IS NOT NULL THEN 1 ELSE 2 END AS format_no
FROM read WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND coalesce(iso, day_first) IS NOT NULL
