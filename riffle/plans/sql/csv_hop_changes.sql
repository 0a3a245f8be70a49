-- Per column of the three inputs: type and missing values before and after a CSV hop with guessed types.
WITH tok AS (SELECT unnest(['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS t),
vals AS (
  SELECT 'users' AS dataset, 'user_id' AS column_name, 'bigint' AS stored_type, user_id::VARCHAR AS x FROM users
  UNION ALL SELECT 'users', 'username', 'string', username FROM users
  UNION ALL SELECT 'users', 'created_at', 'timestamp_ntz', created_at::VARCHAR FROM users
  UNION ALL SELECT 'plays', 'user_id', 'string', user_id FROM plays
  UNION ALL SELECT 'plays', 'track_id', 'string', track_id FROM plays
  UNION ALL SELECT 'plays', 'listen_time', 'string', listen_time FROM plays
  UNION ALL SELECT 'tracks', 'track_id', 'bigint', track_id::VARCHAR FROM tracks
  UNION ALL SELECT 'tracks', 'title', 'string', title FROM tracks
  UNION ALL SELECT 'tracks', 'artists', 'string', artists FROM tracks
  UNION ALL SELECT 'tracks', 'album_name', 'string', album_name FROM tracks
  UNION ALL SELECT 'tracks', 'track_genre', 'string', track_genre FROM tracks
  UNION ALL SELECT 'tracks', 'duration_ms', 'bigint', duration_ms::VARCHAR FROM tracks
  UNION ALL SELECT 'tracks', 'popularity', 'string', popularity FROM tracks
),
back AS (SELECT *, CASE WHEN x IS NOT NULL AND x NOT IN (SELECT t FROM tok) THEN x END AS y FROM vals)
SELECT dataset, column_name, stored_type,
       CASE WHEN count(y) = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(y, '[+-]?[0-9]+')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(y, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS read_type,
       count(*) - count(y) AS n_missing,
       count(x) - count(y) AS n_lost
FROM back GROUP BY dataset, column_name, stored_type
