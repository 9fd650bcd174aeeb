-- Test rows by true label and flag at 0.3, all four cells.
WITH s AS (SELECT is_fraud AS actual,
                  CASE WHEN NOT isnan(fraud_probability) AND fraud_probability >= 0.3 THEN 1 ELSE 0 END AS predicted
           FROM model_scores WHERE split = 'test'),
cells AS (SELECT a.actual, p.predicted FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT c.actual, c.predicted, count(s.actual) AS n
FROM cells c LEFT JOIN s ON s.actual = c.actual AND s.predicted = c.predicted
GROUP BY 1, 2
