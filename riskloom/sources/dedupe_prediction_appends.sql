-- One row per transaction: its earliest insert, ties to the lowest idx.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY inserted_at, idx) AS rn FROM txn_predictions)
WHERE rn = 1
