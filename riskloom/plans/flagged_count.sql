-- Flagged rows inserted in the review week.
SELECT count(*) AS count FROM txn_predictions WHERE inserted_at BETWEEN TIMESTAMP '2025-09-01 00:00:00' AND TIMESTAMP '2025-09-08 00:00:00' AND fraud_prediction = 1
