-- Per-class precision, recall, F1 and support for each split at 0.3.
WITH s AS (SELECT split, is_fraud AS y,
                  CASE WHEN NOT isnan(fraud_probability) AND fraud_probability >= 0.3 THEN 1 ELSE 0 END AS p
           FROM model_scores),
c AS (SELECT split, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
             count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp
      FROM s GROUP BY split),
k AS (SELECT *, CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
                CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
                CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
                CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1 FROM c)
SELECT split, 0 AS label, p0::DOUBLE AS precision, r0::DOUBLE AS recall,
       (CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END)::DOUBLE AS f1, tn + fp AS support FROM k
UNION ALL
SELECT split, 1, p1, r1, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END, tp + fn FROM k
