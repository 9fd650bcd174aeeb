-- The fourteen model inputs and the label per valid row and split.
WITH raw AS (
  SELECT *, trim(trans_date_trans_time, ' ' || chr(9)) AS ts_txt, trim(dob, ' ' || chr(9)) AS dob_txt
  FROM txn_history),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(ts_txt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_cast(ts_txt AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_full_match(dob_txt, '\d{4}-\d{2}-\d{2}') THEN try_cast(dob_txt AS DATE) END AS dob_d
  FROM raw),
valid AS (
  SELECT *, CASE WHEN ts < TIMESTAMP '2025-05-01 00:00:00' THEN 'train' ELSE 'test' END AS split,
         CASE WHEN isnan(amt) THEN NULL ELSE amt END AS amt_c
  FROM typed WHERE ts IS NOT NULL AND (dob IS NULL OR dob_d IS NOT NULL)),
dist AS (
  SELECT *, 2 * 6371 * asin(sqrt(CASE WHEN a > 1 THEN 1 ELSE a END)) AS distance_user_to_merch
  FROM (SELECT *, pow(sin((radians(merch_lat) - radians(lat)) / 2), 2)
                  + cos(radians(lat)) * cos(radians(merch_lat))
                  * pow(sin((radians(merch_long) - radians("long")) / 2), 2) AS a FROM valid))
SELECT idx, split, CAST(floor(datediff('day', dob_d, CAST(ts AS DATE)) / 365) AS BIGINT) AS age,
       CAST(hour(ts) AS BIGINT) AS hour, CAST(isodow(ts) - 1 AS INT) AS day_of_week,
       CASE WHEN hour(ts) < 6 OR hour(ts) >= 22 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN amt IS NULL OR isnan(CAST(amt AS DOUBLE)) OR amt <= -1 THEN NULL ELSE ln(1 + amt) END AS log_amt,
       CASE WHEN city_pop IS NULL OR isnan(CAST(city_pop AS DOUBLE)) OR city_pop <= -1 THEN NULL ELSE ln(1 + city_pop) END AS log_city_pop,
       CASE WHEN distance_user_to_merch IS NULL OR isnan(CAST(distance_user_to_merch AS DOUBLE)) OR distance_user_to_merch <= -1 THEN NULL ELSE ln(1 + distance_user_to_merch) END AS log_distance,
       (row_number() OVER w - 1)::INT AS tx_count_user,
       avg(amt_c) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS amt_mean_user,
       gender, category, state, job, is_fraud
FROM dist WINDOW w AS (PARTITION BY split, cc_num ORDER BY ts, idx)
