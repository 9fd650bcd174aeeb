-- Test-split categorical values that no training row has.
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
  FROM typed WHERE ts IS NOT NULL AND (dob IS NULL OR dob_d IS NOT NULL)),
s AS (SELECT split, 'gender' AS "column", gender AS value FROM valid
      UNION ALL SELECT split, 'category', category FROM valid
      UNION ALL SELECT split, 'state', state FROM valid
      UNION ALL SELECT split, 'job', job FROM valid)
SELECT "column", value, count(*) FILTER (WHERE split = 'test') AS test_rows
FROM s WHERE value IS NOT NULL GROUP BY 1, 2
HAVING count(*) FILTER (WHERE split = 'test') > 0 AND count(*) FILTER (WHERE split = 'train') = 0
