-- Labelled rows that fail validation, with the reason.
WITH raw AS (
  SELECT *, trim(trans_date_trans_time, ' ' || chr(9)) AS ts_txt, trim(dob, ' ' || chr(9)) AS dob_txt
  FROM txn_history),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(ts_txt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_cast(ts_txt AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_full_match(dob_txt, '\d{4}-\d{2}-\d{2}') THEN try_cast(dob_txt AS DATE) END AS dob_d
  FROM raw)
SELECT idx, trans_num, trans_date_trans_time, dob,
       CASE WHEN ts IS NULL THEN 'bad_event_time' ELSE 'bad_dob' END AS reason
FROM typed WHERE ts IS NULL OR (dob IS NOT NULL AND dob_d IS NULL)
