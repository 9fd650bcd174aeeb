-- Flagged rows in the review week per half-degree cell of cardholder position.
SELECT CAST(floor(lat / 0.5) AS BIGINT) AS cell_lat, CAST(floor("long" / 0.5) AS BIGINT) AS cell_long,
       count(*) AS flagged
FROM txn_predictions WHERE inserted_at BETWEEN TIMESTAMP '2025-09-01 00:00:00' AND TIMESTAMP '2025-09-08 00:00:00' AND fraud_prediction = 1 GROUP BY 1, 2
