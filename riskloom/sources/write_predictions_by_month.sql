-- Stored rows with their event month.
SELECT *, CAST(year(trans_date_trans_time) * 100 + month(trans_date_trans_time) AS INT) AS event_month
FROM txn_predictions
