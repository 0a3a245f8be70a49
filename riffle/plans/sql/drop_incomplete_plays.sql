-- Play log rows with no missing value.
WITH tok AS (SELECT unnest(['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS t)
SELECT * FROM plays WHERE NOT (user_id IS NULL OR user_id IN (SELECT t FROM tok)) AND NOT (track_id IS NULL OR track_id IN (SELECT t FROM tok)) AND NOT (listen_time IS NULL OR listen_time IN (SELECT t FROM tok))
