-- Failing checks of the default (not strict) gate; every input is present and carries its required columns.
SELECT dataset, check_name, column_name, n, false AS fatal FROM (
SELECT dataset, 'missing_values' AS check_name, column_name, n, CAST(NULL AS VARCHAR) AS detail FROM (
WITH tok AS (SELECT unnest(['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS t)
SELECT 'users' AS dataset, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS n FROM users
UNION ALL
SELECT 'users' AS dataset, 'username' AS column_name, count(*) FILTER (WHERE (username IS NULL OR username IN (SELECT t FROM tok))) AS n FROM users
UNION ALL
SELECT 'users' AS dataset, 'created_at' AS column_name, count(*) FILTER (WHERE created_at IS NULL) AS n FROM users
UNION ALL
SELECT 'plays' AS dataset, 'user_id' AS column_name, count(*) FILTER (WHERE (user_id IS NULL OR user_id IN (SELECT t FROM tok))) AS n FROM plays
UNION ALL
SELECT 'plays' AS dataset, 'track_id' AS column_name, count(*) FILTER (WHERE (track_id IS NULL OR track_id IN (SELECT t FROM tok))) AS n FROM plays
UNION ALL
SELECT 'plays' AS dataset, 'listen_time' AS column_name, count(*) FILTER (WHERE (listen_time IS NULL OR listen_time IN (SELECT t FROM tok))) AS n FROM plays
UNION ALL
SELECT 'tracks' AS dataset, 'track_id' AS column_name, count(*) FILTER (WHERE track_id IS NULL) AS n FROM tracks
UNION ALL
SELECT 'tracks' AS dataset, 'title' AS column_name, count(*) FILTER (WHERE (title IS NULL OR title IN (SELECT t FROM tok))) AS n FROM tracks
UNION ALL
SELECT 'tracks' AS dataset, 'artists' AS column_name, count(*) FILTER (WHERE (artists IS NULL OR artists IN (SELECT t FROM tok))) AS n FROM tracks
UNION ALL
SELECT 'tracks' AS dataset, 'album_name' AS column_name, count(*) FILTER (WHERE (album_name IS NULL OR album_name IN (SELECT t FROM tok))) AS n FROM tracks
UNION ALL
SELECT 'tracks' AS dataset, 'track_genre' AS column_name, count(*) FILTER (WHERE (track_genre IS NULL OR track_genre IN (SELECT t FROM tok))) AS n FROM tracks
UNION ALL
SELECT 'tracks' AS dataset, 'duration_ms' AS column_name, count(*) FILTER (WHERE duration_ms IS NULL) AS n FROM tracks
UNION ALL
SELECT 'tracks' AS dataset, 'popularity' AS column_name, count(*) FILTER (WHERE (popularity IS NULL OR popularity IN (SELECT t FROM tok))) AS n FROM tracks
) m
UNION ALL
SELECT dataset, 'duplicate_rows', NULL, n, NULL FROM (
WITH tok AS (SELECT unnest(['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS t)
SELECT 'users' AS dataset, (SELECT count(*) FROM users) - (SELECT count(*) FROM (SELECT DISTINCT user_id, CASE WHEN username IN (SELECT t FROM tok) THEN NULL ELSE username END AS username, created_at FROM users)) AS n
UNION ALL
SELECT 'plays' AS dataset, (SELECT count(*) FROM plays) - (SELECT count(*) FROM (SELECT DISTINCT CASE WHEN user_id IN (SELECT t FROM tok) THEN NULL ELSE user_id END AS user_id, CASE WHEN track_id IN (SELECT t FROM tok) THEN NULL ELSE track_id END AS track_id, CASE WHEN listen_time IN (SELECT t FROM tok) THEN NULL ELSE listen_time END AS listen_time FROM plays)) AS n
UNION ALL
SELECT 'tracks' AS dataset, (SELECT count(*) FROM tracks) - (SELECT count(*) FROM (SELECT DISTINCT track_id, CASE WHEN title IN (SELECT t FROM tok) THEN NULL ELSE title END AS title, CASE WHEN artists IN (SELECT t FROM tok) THEN NULL ELSE artists END AS artists, CASE WHEN album_name IN (SELECT t FROM tok) THEN NULL ELSE album_name END AS album_name, CASE WHEN track_genre IN (SELECT t FROM tok) THEN NULL ELSE track_genre END AS track_genre, duration_ms, CASE WHEN popularity IN (SELECT t FROM tok) THEN NULL ELSE popularity END AS popularity FROM tracks)) AS n
) d
UNION ALL
SELECT dataset, 'data_types', column_name, NULL, data_type FROM (
WITH tok AS (SELECT unnest(['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS t)
SELECT 'users' AS dataset, 'user_id' AS column_name, 'bigint' AS data_type
UNION ALL
SELECT 'users' AS dataset, 'username' AS column_name, CASE WHEN count(*) = 0 THEN 'double' WHEN bool_and(regexp_full_match(x, '[+-]?[0-9]+')) THEN 'bigint' WHEN bool_and(regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double' ELSE 'string' END AS data_type FROM (SELECT username AS x FROM users WHERE username IS NOT NULL AND username NOT IN (SELECT t FROM tok)) s
UNION ALL
SELECT 'users' AS dataset, 'created_at' AS column_name, 'timestamp_ntz' AS data_type
UNION ALL
SELECT 'plays' AS dataset, 'user_id' AS column_name, CASE WHEN count(*) = 0 THEN 'double' WHEN bool_and(regexp_full_match(x, '[+-]?[0-9]+')) THEN 'bigint' WHEN bool_and(regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double' ELSE 'string' END AS data_type FROM (SELECT user_id AS x FROM plays WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT t FROM tok)) s
UNION ALL
SELECT 'plays' AS dataset, 'track_id' AS column_name, CASE WHEN count(*) = 0 THEN 'double' WHEN bool_and(regexp_full_match(x, '[+-]?[0-9]+')) THEN 'bigint' WHEN bool_and(regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double' ELSE 'string' END AS data_type FROM (SELECT track_id AS x FROM plays WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT t FROM tok)) s
UNION ALL
SELECT 'plays' AS dataset, 'listen_time' AS column_name, CASE WHEN count(*) = 0 THEN 'double' WHEN bool_and(regexp_full_match(x, '[+-]?[0-9]+')) THEN 'bigint' WHEN bool_and(regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double' ELSE 'string' END AS data_type FROM (SELECT listen_time AS x FROM plays WHERE listen_time IS NOT NULL AND listen_time NOT IN (SELECT t FROM tok)) s
UNION ALL
SELECT 'tracks' AS dataset, 'track_id' AS column_name, 'bigint' AS data_type
UNION ALL
SELECT 'tracks' AS dataset, 'title' AS column_name, CASE WHEN count(*) = 0 THEN 'double' WHEN bool_and(regexp_full_match(x, '[+-]?[0-9]+')) THEN 'bigint' WHEN bool_and(regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double' ELSE 'string' END AS data_type FROM (SELECT title AS x FROM tracks WHERE title IS NOT NULL AND title NOT IN (SELECT t FROM tok)) s
UNION ALL
SELECT 'tracks' AS dataset, 'artists' AS column_name, CASE WHEN count(*) = 0 THEN 'double' WHEN bool_and(regexp_full_match(x, '[+-]?[0-9]+')) THEN 'bigint' WHEN bool_and(regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double' ELSE 'string' END AS data_type FROM (SELECT artists AS x FROM tracks WHERE artists IS NOT NULL AND artists NOT IN (SELECT t FROM tok)) s
UNION ALL
SELECT 'tracks' AS dataset, 'album_name' AS column_name, CASE WHEN count(*) = 0 THEN 'double' WHEN bool_and(regexp_full_match(x, '[+-]?[0-9]+')) THEN 'bigint' WHEN bool_and(regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double' ELSE 'string' END AS data_type FROM (SELECT album_name AS x FROM tracks WHERE album_name IS NOT NULL AND album_name NOT IN (SELECT t FROM tok)) s
UNION ALL
SELECT 'tracks' AS dataset, 'track_genre' AS column_name, CASE WHEN count(*) = 0 THEN 'double' WHEN bool_and(regexp_full_match(x, '[+-]?[0-9]+')) THEN 'bigint' WHEN bool_and(regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double' ELSE 'string' END AS data_type FROM (SELECT track_genre AS x FROM tracks WHERE track_genre IS NOT NULL AND track_genre NOT IN (SELECT t FROM tok)) s
UNION ALL
SELECT 'tracks' AS dataset, 'duration_ms' AS column_name, 'bigint' AS data_type
UNION ALL
SELECT 'tracks' AS dataset, 'popularity' AS column_name, CASE WHEN count(*) = 0 THEN 'double' WHEN bool_and(regexp_full_match(x, '[+-]?[0-9]+')) THEN 'bigint' WHEN bool_and(regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double' ELSE 'string' END AS data_type FROM (SELECT popularity AS x FROM tracks WHERE popularity IS NOT NULL AND popularity NOT IN (SELECT t FROM tok)) s
) t
UNION ALL
SELECT dataset, CASE WHEN column_name = 'user_id' THEN 'invalid_user_ids' ELSE 'invalid_track_ids' END, column_name, n_invalid, NULL FROM (
SELECT 'users' AS dataset, 'user_id' AS column_name, count(*) FILTER (WHERE NOT coalesce(regexp_full_match(CAST(user_id AS VARCHAR), '[0-9]+'), false)) AS n_invalid, count(*) AS n_rows FROM users
UNION ALL
SELECT 'plays' AS dataset, 'user_id' AS column_name, count(*) FILTER (WHERE NOT coalesce(regexp_full_match(CAST(user_id AS VARCHAR), '[0-9]+'), false)) AS n_invalid, count(*) AS n_rows FROM plays
UNION ALL
SELECT 'plays' AS dataset, 'track_id' AS column_name, count(*) FILTER (WHERE NOT coalesce(regexp_full_match(CAST(track_id AS VARCHAR), '[0-9]+'), false)) AS n_invalid, count(*) AS n_rows FROM plays
UNION ALL
SELECT 'tracks' AS dataset, 'track_id' AS column_name, count(*) FILTER (WHERE NOT coalesce(regexp_full_match(CAST(track_id AS VARCHAR), '[0-9]+'), false)) AS n_invalid, count(*) AS n_rows FROM tracks
) i
UNION ALL
SELECT 'plays', 'invalid_timestamps', 'listen_time', n_invalid, NULL FROM (
SELECT count(*) FILTER (WHERE (CASE WHEN regexp_full_match(listen_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') AND substr(listen_time, 12, 2) <= '23' THEN TRY_CAST(listen_time AS TIMESTAMP) END) IS NULL) AS n_invalid, count(*) AS n_rows FROM plays
) s
) r WHERE check_name <> 'data_types' AND n > 0
