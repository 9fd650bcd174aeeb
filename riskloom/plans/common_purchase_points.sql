-- Per merchant: cards, cards that shopped there before their first fraud, and how unusual their share is.
WITH raw AS (
  SELECT *, trim(trans_date_trans_time, ' ' || chr(9)) AS ts_txt, trim(dob, ' ' || chr(9)) AS dob_txt
  FROM txn_history),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(ts_txt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_cast(ts_txt AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_full_match(dob_txt, '\d{4}-\d{2}-\d{2}') THEN try_cast(dob_txt AS DATE) END AS dob_d
  FROM raw),
valid AS (SELECT * FROM typed WHERE ts IS NOT NULL AND (dob IS NULL OR dob_d IS NOT NULL)),
frauds AS (SELECT cc_num, min(ts) AS first_fraud FROM valid WHERE is_fraud = 1 GROUP BY cc_num),
merchants AS (
  SELECT merchant, count(DISTINCT cc_num) AS cards,
         count(DISTINCT cc_num) FILTER (WHERE ts < first_fraud) AS exposed_cards
  FROM valid LEFT JOIN frauds USING (cc_num)
  WHERE is_fraud = 0 AND merchant IS NOT NULL GROUP BY merchant)
SELECT merchant, cards, exposed_cards, exposed_cards / cards AS exposed_share,
       (exposed_cards / cards) / nullif(sum(exposed_cards) OVER () / sum(cards) OVER (), 0) AS lift
FROM merchants
