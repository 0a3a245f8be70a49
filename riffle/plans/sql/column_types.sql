-- The type each raw column would be inferred as.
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
