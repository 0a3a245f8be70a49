-- Play log with missing-value tokens turned into NULL.
WITH tok AS (SELECT unnest(['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS t)
SELECT CASE WHEN user_id IN (SELECT t FROM tok) THEN NULL ELSE user_id END AS user_id, CASE WHEN track_id IN (SELECT t FROM tok) THEN NULL ELSE track_id END AS track_id, CASE WHEN listen_time IN (SELECT t FROM tok) THEN NULL ELSE listen_time END AS listen_time FROM plays
