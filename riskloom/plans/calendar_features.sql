-- Calendar and age features of valid labelled rows.
WITH raw AS (
  SELECT *, trim(trans_date_trans_time, ' ' || chr(9)) AS ts_txt, trim(dob, ' ' || chr(9)) AS dob_txt
  FROM txn_history),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(ts_txt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_cast(ts_txt AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_full_match(dob_txt, '\d{4}-\d{2}-\d{2}') THEN try_cast(dob_txt AS DATE) END AS dob_d
  FROM raw),
valid AS (
  SELECT *, CASE WHEN ts < TIMESTAMP '2025-05-01 00:00:00' THEN 'train' ELSE 'test' END AS split,
         CASE WHEN isnan(amt) THEN NULL ELSE amt END AS amt_c
  FROM typed WHERE ts IS NOT NULL AND (dob IS NULL OR dob_d IS NOT NULL))
SELECT idx, CAST(floor(datediff('day', dob_d, CAST(ts AS DATE)) / 365) AS BIGINT) AS age,
       CAST(hour(ts) AS BIGINT) AS hour, CAST(isodow(ts) - 1 AS INT) AS day_of_week,
       CASE WHEN hour(ts) < 6 OR hour(ts) >= 22 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM valid
