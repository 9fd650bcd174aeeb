-- Flagged rows per 30-second bucket of insert time.
SELECT CAST(floor(epoch(inserted_at) / 30) * 30 * 1000 AS BIGINT) AS t, count(*) AS count
FROM txn_predictions WHERE inserted_at BETWEEN TIMESTAMP '2025-09-01 00:00:00' AND TIMESTAMP '2025-09-08 00:00:00' AND fraud_prediction = 1 GROUP BY 1 ORDER BY 1
