-- Transactions per amount band inserted in the review week, lowest band first.
SELECT log_range, count(*) AS transactions
FROM (SELECT CASE WHEN amt < 10 THEN '0-10' WHEN amt < 50 THEN '10-50' WHEN amt < 100 THEN '50-100'
                  WHEN amt < 250 THEN '100-250' WHEN amt < 500 THEN '250-1k' ELSE '1k+' END AS log_range,
             CASE WHEN amt < 10 THEN 0 WHEN amt < 50 THEN 1 WHEN amt < 100 THEN 2
                  WHEN amt < 250 THEN 3 WHEN amt < 500 THEN 4 ELSE 5 END AS band
      FROM txn_predictions WHERE inserted_at BETWEEN TIMESTAMP '2025-09-01 00:00:00' AND TIMESTAMP '2025-09-08 00:00:00')
GROUP BY band, log_range ORDER BY band
