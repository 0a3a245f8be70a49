-- Each play with its zone-free listen time and hour of day.
SELECT user_id, track_id, listen_time, ts AS listen_ts, CAST(hour(ts) AS INTEGER) AS hour FROM (SELECT *, CASE WHEN regexp_full_match(listen_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') AND substr(listen_time, 12, 2) <= '23' THEN TRY_CAST(listen_time AS TIMESTAMP) END AS ts FROM plays) p
