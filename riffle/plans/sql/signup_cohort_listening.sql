-- Accounts of each sign-up month that listen in each week.
WITH tok AS (SELECT unnest(['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS t), valid AS (
  SELECT * FROM (
    SELECT CASE WHEN regexp_full_match(user_id, '[0-9]+') THEN TRY_CAST(user_id AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(track_id, '[0-9]+') THEN TRY_CAST(track_id AS BIGINT) END AS track_id,
           CASE WHEN regexp_full_match(listen_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') AND substr(listen_time, 12, 2) <= '23' THEN TRY_CAST(listen_time AS TIMESTAMP) END AS listen_ts
    FROM plays) v
  WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listen_ts IS NOT NULL
),
u AS (SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS signup_month FROM users
      WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND username IS NOT NULL AND username NOT IN (SELECT t FROM tok)),
sizes AS (SELECT signup_month, count(*) AS cohort_size FROM u GROUP BY signup_month),
a AS (SELECT signup_month, CAST(date_trunc('week', listen_ts) AS DATE) AS week_start, count(DISTINCT user_id) AS active
      FROM u JOIN valid USING (user_id) GROUP BY ALL)
SELECT signup_month, week_start, cohort_size, active, active / cohort_size FROM a JOIN sizes USING (signup_month)
