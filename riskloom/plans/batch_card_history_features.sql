-- Prior count and rolling mean amount per 3,000-row batch and card.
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
SELECT idx, batch, cc_num AS user_id, (row_number() OVER w - 1)::INT AS tx_count_user,
       avg(amt_c) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS amt_mean_user
FROM (SELECT *, CAST(floor(idx / 3000) AS BIGINT) AS batch FROM valid)
WINDOW w AS (PARTITION BY batch, cc_num ORDER BY ts, idx)
