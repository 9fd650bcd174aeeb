-- Whole-split card history minus batch-scoped card history, per row; copies keep one order in both.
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
h AS (
  SELECT idx, (row_number() OVER w - 1) AS wc, avg(amt_c) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS wm,
         (row_number() OVER b - 1) AS bc, avg(amt_c) OVER (b ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS bm
  FROM (SELECT *, row_number() OVER () AS rid FROM valid)
  WINDOW w AS (PARTITION BY split, cc_num ORDER BY ts, idx, rid),
         b AS (PARTITION BY floor(idx / 3000), cc_num ORDER BY ts, idx, rid))
SELECT idx, CAST(wc - bc AS INT) AS count_gap, wm - bm AS mean_gap FROM h
