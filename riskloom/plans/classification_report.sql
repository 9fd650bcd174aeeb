-- Per-class precision, recall, F1 and support, accuracy and averages, test split at 0.3.
WITH s AS (SELECT is_fraud AS y,
                  CASE WHEN NOT isnan(fraud_probability) AND fraud_probability >= 0.3 THEN 1 ELSE 0 END AS p
           FROM model_scores WHERE split = 'test'),
c AS (SELECT count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
             count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp FROM s),
k AS (SELECT *, tn + fp + fn + tp AS n,
             CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
             CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
             CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1 FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
                CASE WHEN n = 0 THEN 0 ELSE (tn + fp) / n END AS w0,
                CASE WHEN n = 0 THEN 0 ELSE (tp + fn) / n END AS w1 FROM k)
SELECT '0' AS label, p0::DOUBLE AS precision, r0::DOUBLE AS recall, f0::DOUBLE AS f1, tn + fp AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, tp + fn FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0 ELSE (tn + tp) / n END, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n FROM f
