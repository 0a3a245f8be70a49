-- Valid plays and distinct listeners per listen date.
WITH valid AS (
  SELECT * FROM (
    SELECT CASE WHEN regexp_full_match(user_id, '[0-9]+') THEN TRY_CAST(user_id AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(track_id, '[0-9]+') THEN TRY_CAST(track_id AS BIGINT) END AS track_id,
           CASE WHEN regexp_full_match(listen_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') AND substr(listen_time, 12, 2) <= '23' THEN TRY_CAST(listen_time AS TIMESTAMP) END AS listen_ts
    FROM plays) v
  WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listen_ts IS NOT NULL
)
SELECT CAST(listen_ts AS DATE) AS listen_date, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM valid GROUP BY 1
