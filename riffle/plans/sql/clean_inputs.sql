-- Rows in and rows kept by cleaning, per dataset.
WITH tok AS (SELECT unnest(['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS t)
SELECT 'users' AS dataset, count(*) AS rows_in, count(*) FILTER (WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND NOT (username IS NULL OR username IN (SELECT t FROM tok))) AS rows_kept FROM users
UNION ALL
SELECT 'tracks' AS dataset, count(*) AS rows_in, count(*) FILTER (WHERE track_id IS NOT NULL AND duration_ms IS NOT NULL AND NOT (title IS NULL OR title IN (SELECT t FROM tok)) AND NOT (artists IS NULL OR artists IN (SELECT t FROM tok)) AND NOT (album_name IS NULL OR album_name IN (SELECT t FROM tok)) AND NOT (track_genre IS NULL OR track_genre IN (SELECT t FROM tok)) AND NOT (popularity IS NULL OR popularity IN (SELECT t FROM tok))) AS rows_kept FROM tracks
UNION ALL
SELECT 'plays' AS dataset, count(*) AS rows_in, count(*) FILTER (WHERE NOT (user_id IS NULL OR user_id IN (SELECT t FROM tok)) AND NOT (track_id IS NULL OR track_id IN (SELECT t FROM tok)) AND NOT (listen_time IS NULL OR listen_time IN (SELECT t FROM tok))) AS rows_kept FROM plays
