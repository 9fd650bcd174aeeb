-- Non-zero entries of each row's model vector: scaled numeric inputs, then one-hot blocks.
WITH inputs AS (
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
),
long_inputs AS (
  SELECT idx, split, 0 AS position, 'age' AS feature, CAST(age AS DOUBLE) AS x FROM inputs
  UNION ALL SELECT idx, split, 1 AS position, 'hour' AS feature, CAST(hour AS DOUBLE) AS x FROM inputs
  UNION ALL SELECT idx, split, 2 AS position, 'day_of_week' AS feature, CAST(day_of_week AS DOUBLE) AS x FROM inputs
  UNION ALL SELECT idx, split, 3 AS position, 'is_night' AS feature, CAST(is_night AS DOUBLE) AS x FROM inputs
  UNION ALL SELECT idx, split, 4 AS position, 'is_weekend' AS feature, CAST(is_weekend AS DOUBLE) AS x FROM inputs
  UNION ALL SELECT idx, split, 5 AS position, 'log_amt' AS feature, CAST(log_amt AS DOUBLE) AS x FROM inputs
  UNION ALL SELECT idx, split, 6 AS position, 'log_city_pop' AS feature, CAST(log_city_pop AS DOUBLE) AS x FROM inputs
  UNION ALL SELECT idx, split, 7 AS position, 'log_distance' AS feature, CAST(log_distance AS DOUBLE) AS x FROM inputs
  UNION ALL SELECT idx, split, 8 AS position, 'tx_count_user' AS feature, CAST(tx_count_user AS DOUBLE) AS x FROM inputs
  UNION ALL SELECT idx, split, 9 AS position, 'amt_mean_user' AS feature, CAST(amt_mean_user AS DOUBLE) AS x FROM inputs),
stats AS (
  SELECT position, feature, count(x) AS n, coalesce(avg(x), 0) AS mean,
         CASE WHEN stddev_pop(x) IS NULL OR stddev_pop(x) = 0 THEN 1 ELSE stddev_pop(x) END AS scale
  FROM long_inputs WHERE split = 'train' GROUP BY 1, 2),
cat_inputs AS (
  SELECT idx, split, 'gender' AS "column", gender AS value FROM inputs
  UNION ALL SELECT idx, split, 'category' AS "column", category AS value FROM inputs
  UNION ALL SELECT idx, split, 'state' AS "column", state AS value FROM inputs
  UNION ALL SELECT idx, split, 'job' AS "column", job AS value FROM inputs),
vocab AS (
  SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INT) AS position,
         count AS train_rows
  FROM (SELECT "column", value, count(*) AS count FROM cat_inputs
        WHERE split = 'train' AND value IS NOT NULL GROUP BY 1, 2)),
sizes AS (SELECT "column", count(*) AS n FROM vocab GROUP BY 1),
starts AS (
  SELECT "column", 10 + coalesce(sum(n) OVER (ORDER BY CASE "column" WHEN 'gender' THEN 0
         WHEN 'category' THEN 1 WHEN 'state' THEN 2 ELSE 3 END ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM sizes),
total AS (SELECT CAST(10 + sum(n) AS INT) AS size FROM sizes),
numeric_part AS (
  SELECT l.idx, l.split, CAST(s.position AS INT) AS position, (coalesce(l.x, s.mean) - s.mean) / s.scale AS value
  FROM long_inputs l JOIN stats s USING (feature)),
onehot_part AS (
  SELECT c.idx, c.split, CAST(st.start + v.position AS INT) AS position, 1.0::DOUBLE AS value
  FROM cat_inputs c JOIN vocab v ON v."column" = c."column" AND v.value = c.value
  JOIN starts st ON st."column" = c."column")
SELECT p.*, total.size FROM (SELECT * FROM numeric_part WHERE value <> 0 UNION ALL SELECT * FROM onehot_part) p, total
