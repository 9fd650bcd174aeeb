-- Per card: cases of 24 hours, each opened by the first alert after the case before it.
WITH RECURSIVE once AS (
  SELECT DISTINCT ON (trans_num) * FROM txn_predictions ORDER BY trans_num, inserted_at, idx),
alerts AS (SELECT cc_num, trans_date_trans_time AS ts FROM once WHERE fraud_prediction = 1),
cases AS (
  SELECT cc_num, min(ts) AS opened FROM alerts GROUP BY cc_num
  UNION ALL
  SELECT c.cc_num, min(a.ts) FROM cases c JOIN alerts a
    ON a.cc_num = c.cc_num AND a.ts > c.opened + INTERVAL 24 HOURS
  GROUP BY c.cc_num)
SELECT c.cc_num, c.opened, count(*) FILTER (WHERE fraud_prediction = 1) AS alerts,
       sum(amt) FILTER (WHERE fraud_prediction = 1 AND NOT isnan(amt)) AS alert_amount,
       max(fraud_probability) FILTER (WHERE fraud_prediction = 1 AND NOT isnan(fraud_probability)) AS top_probability,
       count(*) FILTER (WHERE fraud_prediction IS DISTINCT FROM 1) AS unflagged
FROM cases c JOIN once o
  ON o.cc_num = c.cc_num AND o.trans_date_trans_time BETWEEN c.opened AND c.opened + INTERVAL 24 HOURS
GROUP BY c.cc_num, c.opened
