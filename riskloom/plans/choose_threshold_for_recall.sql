-- Highest test score threshold whose recall still reaches 0.9.
WITH s AS (SELECT is_fraud AS y, fraud_probability AS p FROM model_scores WHERE split = 'test'),
pos AS (SELECT count(*) FILTER (WHERE y = 1) AS n FROM s),
t AS (SELECT DISTINCT p AS threshold FROM s WHERE NOT isnan(p)),
c AS (SELECT t.threshold, count(*) AS flagged, count(*) FILTER (WHERE s.y = 1) AS tp
      FROM t JOIN s ON s.p >= t.threshold AND NOT isnan(s.p) GROUP BY 1),
r AS (SELECT threshold, tp / flagged AS precision,
             CASE WHEN pos.n = 0 THEN 1.0 ELSE tp / pos.n END AS recall, flagged FROM c, pos)
SELECT threshold, precision, recall, flagged FROM r WHERE recall >= 0.9 ORDER BY threshold DESC LIMIT 1
