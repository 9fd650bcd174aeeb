-- Per transaction: rows and frauds of its merchant, and frauds of its card, on earlier days.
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
  SELECT DISTINCT ON (idx) idx, merchant, cc_num, is_fraud, ts::DATE AS day
  FROM typed WHERE ts IS NOT NULL AND (dob IS NULL OR dob_d IS NOT NULL)),
counted AS (
  SELECT idx, merchant,
         count(*) OVER merchant_before AS merchant_rows,
         count(*) FILTER (WHERE is_fraud = 1) OVER merchant_before AS merchant_frauds,
         count(*) FILTER (WHERE is_fraud = 1) OVER card_before AS card_frauds
  FROM valid
  WINDOW merchant_before AS (PARTITION BY merchant ORDER BY day
                             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
         card_before AS (PARTITION BY cc_num ORDER BY day
                         RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT idx, CASE WHEN merchant IS NOT NULL THEN merchant_rows END AS merchant_rows,
       CASE WHEN merchant IS NOT NULL THEN merchant_frauds END AS merchant_frauds,
       CASE WHEN merchant IS NOT NULL AND merchant_rows > 0 THEN merchant_frauds / merchant_rows END AS merchant_fraud_share,
       card_frauds
FROM counted
