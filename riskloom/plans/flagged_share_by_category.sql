-- Per merchant category in the review week: rows, flagged rows, flagged share and amount.
SELECT category, count(*) AS transactions, count(*) FILTER (WHERE fraud_prediction = 1) AS flagged,
       count(*) FILTER (WHERE fraud_prediction = 1) / count(*) AS flagged_share,
       coalesce(sum(amt) FILTER (WHERE fraud_prediction = 1), 0.0) AS flagged_amount
FROM txn_predictions
WHERE inserted_at BETWEEN TIMESTAMP '2025-09-01 00:00:00' AND TIMESTAMP '2025-09-08 00:00:00'
GROUP BY category
