-- Id values that are not digits only, per id column.
SELECT 'users' AS dataset, 'user_id' AS column_name, count(*) FILTER (WHERE NOT coalesce(regexp_full_match(CAST(user_id AS VARCHAR), '[0-9]+'), false)) AS n_invalid, count(*) AS n_rows FROM users
UNION ALL
SELECT 'plays' AS dataset, 'user_id' AS column_name, count(*) FILTER (WHERE NOT coalesce(regexp_full_match(CAST(user_id AS VARCHAR), '[0-9]+'), false)) AS n_invalid, count(*) AS n_rows FROM plays
UNION ALL
SELECT 'plays' AS dataset, 'track_id' AS column_name, count(*) FILTER (WHERE NOT coalesce(regexp_full_match(CAST(track_id AS VARCHAR), '[0-9]+'), false)) AS n_invalid, count(*) AS n_rows FROM plays
UNION ALL
SELECT 'tracks' AS dataset, 'track_id' AS column_name, count(*) FILTER (WHERE NOT coalesce(regexp_full_match(CAST(track_id AS VARCHAR), '[0-9]+'), false)) AS n_invalid, count(*) AS n_rows FROM tracks
