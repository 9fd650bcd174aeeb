-- Flagged transactions per amount band inserted in the review week.
SELECT log_range, count(*) AS transactions
FROM (SELECT CASE WHEN amt < 100 THEN '0-100' WHEN amt < 250 THEN '100-250' WHEN amt < 500 THEN '250-500'
                  WHEN amt < 750 THEN '500-750' WHEN amt < 1000 THEN '750-1k' ELSE '1k+' END AS log_range,
             CASE WHEN amt < 100 THEN 0 WHEN amt < 250 THEN 1 WHEN amt < 500 THEN 2
                  WHEN amt < 750 THEN 3 WHEN amt < 1000 THEN 4 ELSE 5 END AS band
      FROM txn_predictions WHERE inserted_at BETWEEN TIMESTAMP '2025-09-01 00:00:00' AND TIMESTAMP '2025-09-08 00:00:00' AND fraud_prediction = 1)
GROUP BY band, log_range ORDER BY band
