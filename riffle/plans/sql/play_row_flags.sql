-- Every raw play row with the checks it fails.
WITH tok AS (SELECT unnest(['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS t)
SELECT user_id, track_id, listen_time, (user_id IS NULL OR user_id IN (SELECT t FROM tok) OR track_id IS NULL OR track_id IN (SELECT t FROM tok) OR listen_time IS NULL OR listen_time IN (SELECT t FROM tok)) AS has_missing, NOT coalesce(regexp_full_match(user_id, '[0-9]+') AND TRY_CAST(user_id AS BIGINT) IS NOT NULL, false) AS bad_user_id, NOT coalesce(regexp_full_match(track_id, '[0-9]+') AND TRY_CAST(track_id AS BIGINT) IS NOT NULL, false) AS bad_track_id, (CASE WHEN regexp_full_match(listen_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') AND substr(listen_time, 12, 2) <= '23' THEN TRY_CAST(listen_time AS TIMESTAMP) END) IS NULL AS bad_time FROM plays
