-- Per-class report at 0.5.
WITH ls AS (
  SELECT s.model, s.risk_score AS s, l.is_important AS y
  FROM alert_scores s JOIN alert_labels l ON CAST(l.id AS VARCHAR) = s.id
  WHERE s.risk_score IS NOT NULL
), c AS (
  SELECT model, count(*) FILTER (WHERE s < 0.5 AND y = 0) AS tn, count(*) FILTER (WHERE s >= 0.5 AND y = 0) AS fp,
         count(*) FILTER (WHERE s < 0.5 AND y = 1) AS fn, count(*) FILTER (WHERE s >= 0.5 AND y = 1) AS tp
  FROM ls GROUP BY model
), k AS (
  SELECT model, '1' AS label, tp AS a, fp AS b, fn AS m, tp + fn AS support, tp + tn + fp + fn AS total, tp + tn AS correct FROM c
  UNION ALL
  SELECT model, '0', tn, fn, fp, tn + fp, tp + tn + fp + fn, tp + tn FROM c
), pr AS (
  SELECT *, CASE WHEN a + b = 0 THEN 0 ELSE a / (a + b) END AS precision,
         CASE WHEN a + m = 0 THEN 0 ELSE a / (a + m) END AS recall FROM k
), cls AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pr
)
SELECT model, label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM cls
UNION ALL
SELECT model, 'accuracy', NULL, NULL, CASE WHEN max(total) = 0 THEN 0 ELSE max(correct) / max(total) END, CAST(max(total) AS BIGINT) FROM cls GROUP BY model
UNION ALL
SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(max(total) AS BIGINT) FROM cls GROUP BY model
UNION ALL
SELECT model, 'weighted avg', sum(precision * support) / max(total), sum(recall * support) / max(total),
       sum(f1 * support) / max(total), CAST(max(total) AS BIGINT) FROM cls GROUP BY model
