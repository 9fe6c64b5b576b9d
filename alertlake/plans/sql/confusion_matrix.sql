-- Confusion matrix at 0.5.
WITH ls AS (
  SELECT s.model, s.risk_score AS s, l.is_important AS y
  FROM alert_scores s JOIN alert_labels l ON CAST(l.id AS VARCHAR) = s.id
  WHERE s.risk_score IS NOT NULL
), c AS (
  SELECT model, count(*) FILTER (WHERE s < 0.5 AND y = 0) AS tn, count(*) FILTER (WHERE s >= 0.5 AND y = 0) AS fp,
         count(*) FILTER (WHERE s < 0.5 AND y = 1) AS fn, count(*) FILTER (WHERE s >= 0.5 AND y = 1) AS tp
  FROM ls GROUP BY model
), p AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c
)
SELECT model, tn, fp, fn, tp, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM p
