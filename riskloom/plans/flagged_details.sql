-- Flagged rows inserted in the review week, oldest insert first.
SELECT inserted_at, trans_date_trans_time AS "timestamp", trans_num, "first", "last", state,
       amt AS amount, fraud_probability
FROM txn_predictions WHERE inserted_at BETWEEN TIMESTAMP '2025-09-01 00:00:00' AND TIMESTAMP '2025-09-08 00:00:00' AND fraud_prediction = 1
ORDER BY inserted_at, idx, trans_num
