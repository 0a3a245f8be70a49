-- Catalogue rows with no missing value in any column.
WITH tok AS (SELECT unnest(['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS t)
SELECT * FROM tracks WHERE track_id IS NOT NULL AND duration_ms IS NOT NULL AND NOT (title IS NULL OR title IN (SELECT t FROM tok)) AND NOT (artists IS NULL OR artists IN (SELECT t FROM tok)) AND NOT (album_name IS NULL OR album_name IN (SELECT t FROM tok)) AND NOT (track_genre IS NULL OR track_genre IN (SELECT t FROM tok)) AND NOT (popularity IS NULL OR popularity IN (SELECT t FROM tok))
