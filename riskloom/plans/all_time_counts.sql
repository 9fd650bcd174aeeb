-- All rows and flagged rows over the whole table.
SELECT count(*) AS total, count(*) FILTER (WHERE fraud_prediction = 1) AS flagged FROM txn_predictions
