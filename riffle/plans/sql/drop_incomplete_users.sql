-- User rows with no missing value.
WITH tok AS (SELECT unnest(['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS t)
SELECT * FROM users WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND NOT (username IS NULL OR username IN (SELECT t FROM tok))
