-- Catalogue with missing-value tokens in its text columns turned into NULL.
WITH tok AS (SELECT unnest(['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS t)
SELECT track_id, CASE WHEN title IN (SELECT t FROM tok) THEN NULL ELSE title END AS title, CASE WHEN artists IN (SELECT t FROM tok) THEN NULL ELSE artists END AS artists, CASE WHEN album_name IN (SELECT t FROM tok) THEN NULL ELSE album_name END AS album_name, CASE WHEN track_genre IN (SELECT t FROM tok) THEN NULL ELSE track_genre END AS track_genre, duration_ms, CASE WHEN popularity IN (SELECT t FROM tok) THEN NULL ELSE popularity END AS popularity FROM tracks
