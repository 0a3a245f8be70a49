-- The ten tracks that most often follow each track within 30 minutes.
WITH valid AS (
  SELECT * FROM (
    SELECT CASE WHEN regexp_full_match(user_id, '[0-9]+') THEN TRY_CAST(user_id AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(track_id, '[0-9]+') THEN TRY_CAST(track_id AS BIGINT) END AS track_id,
           CASE WHEN regexp_full_match(listen_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') AND substr(listen_time, 12, 2) <= '23' THEN TRY_CAST(listen_time AS TIMESTAMP) END AS listen_ts
    FROM plays) v
  WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listen_ts IS NOT NULL
), once AS (SELECT DISTINCT user_id, track_id, listen_ts FROM valid),
f AS (SELECT *, lead(track_id) OVER w AS next_track_id, lead(listen_ts) OVER w AS next_ts FROM once
      WINDOW w AS (PARTITION BY user_id ORDER BY listen_ts, track_id)),
c AS (SELECT track_id, next_track_id, count(*) AS follows FROM f WHERE next_ts <= listen_ts + INTERVAL 30 MINUTE GROUP BY ALL)
SELECT track_id, CAST(row_number() OVER (PARTITION BY track_id ORDER BY follows DESC, next_track_id) AS INTEGER) AS rank,
       next_track_id, follows, follows / sum(follows) OVER (PARTITION BY track_id) AS share
FROM c QUALIFY rank <= 10
