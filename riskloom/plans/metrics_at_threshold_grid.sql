-- Flagged, true positives, precision, recall and F1 per split at thresholds k/20.
WITH g AS (SELECT k / 20 AS threshold FROM range(1, 20) r(k)),
c AS (SELECT m.split, g.threshold,
             count(*) FILTER (WHERE NOT isnan(m.fraud_probability) AND m.fraud_probability >= g.threshold) AS flagged,
             count(*) FILTER (WHERE NOT isnan(m.fraud_probability) AND m.fraud_probability >= g.threshold
                              AND m.is_fraud = 1) AS true_positives,
             count(*) FILTER (WHERE m.is_fraud = 1) AS pos
      FROM model_scores m, g GROUP BY 1, 2),
k AS (SELECT *, CASE WHEN flagged = 0 THEN 0 ELSE true_positives / flagged END AS precision,
                CASE WHEN pos = 0 THEN 0 ELSE true_positives / pos END AS recall FROM c)
SELECT split, threshold::DOUBLE AS threshold, flagged, true_positives, precision::DOUBLE AS precision,
       recall::DOUBLE AS recall,
       (CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END)::DOUBLE AS f1
FROM k
