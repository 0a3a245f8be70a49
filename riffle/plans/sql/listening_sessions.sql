-- Each listener's plays split where more than 30 minutes pass between two.
WITH valid AS (
  SELECT * FROM (
    SELECT CASE WHEN regexp_full_match(user_id, '[0-9]+') THEN TRY_CAST(user_id AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(track_id, '[0-9]+') THEN TRY_CAST(track_id AS BIGINT) END AS track_id,
           CASE WHEN regexp_full_match(listen_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') AND substr(listen_time, 12, 2) <= '23' THEN TRY_CAST(listen_time AS TIMESTAMP) END AS listen_ts
    FROM plays) v
  WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listen_ts IS NOT NULL
),
g AS (SELECT *, lag(listen_ts) OVER (PARTITION BY user_id ORDER BY listen_ts) AS before FROM valid),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR listen_ts - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY listen_ts) AS session FROM g)
SELECT user_id, min(listen_ts), max(listen_ts), count(*), count(DISTINCT track_id) FROM s GROUP BY user_id, session
