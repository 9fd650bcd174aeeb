-- Flagged rows per event-time hour over the whole table.
SELECT date_trunc('hour', trans_date_trans_time) AS "time", count(*) AS frauds
FROM txn_predictions WHERE fraud_prediction = 1 GROUP BY 1 ORDER BY 1
