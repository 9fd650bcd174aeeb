-- Transactions stored more than once.
SELECT trans_num, count(*) AS copies, min(inserted_at) AS first_inserted_at, max(inserted_at) AS last_inserted_at,
       CASE WHEN min(fraud_probability) = max(fraud_probability) THEN 1 ELSE 0 END AS same_score
FROM txn_predictions GROUP BY trans_num HAVING count(*) > 1
