-- Rows inserted in the review week, stamped with the query time.
SELECT TIMESTAMP '2025-09-08 00:00:00' AS t, count(*) AS count FROM txn_predictions WHERE inserted_at BETWEEN TIMESTAMP '2025-09-01 00:00:00' AND TIMESTAMP '2025-09-08 00:00:00'
