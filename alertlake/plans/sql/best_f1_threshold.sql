-- Best-F1 threshold and the stored legacy threshold.
WITH ls AS (
  SELECT s.model, s.risk_score AS s, l.is_important AS y
  FROM alert_scores s JOIN alert_labels l ON CAST(l.id AS VARCHAR) = s.id
  WHERE s.risk_score IS NOT NULL
), d AS (
  SELECT model, s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg FROM ls GROUP BY model, s
), cum AS (
  SELECT model, s, pos, neg,
         sum(pos) OVER (PARTITION BY model ORDER BY s DESC) AS tp,
         sum(neg) OVER (PARTITION BY model ORDER BY s DESC) AS fp,
         sum(pos) OVER (PARTITION BY model) AS positives
  FROM d
), curve AS (
  SELECT model, s AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, tp / (tp + fp) AS precision,
         CASE WHEN positives = 0 THEN 0 ELSE tp / positives END AS recall
  FROM cum
), curve2 AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM curve
), b AS (
  SELECT model, f1 AS best_f1, threshold AS best_thr
  FROM curve2 QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold ASC) = 1
), fr AS (SELECT model, max(threshold) AS full_t FROM curve2 WHERE recall >= 1 GROUP BY model)
SELECT b.model, b.best_f1, b.best_thr,
       COALESCE((SELECT max(c.threshold) FROM curve2 c, fr WHERE c.model = b.model AND fr.model = b.model
                 AND c.threshold < b.best_thr AND c.threshold >= fr.full_t), 0.5) AS legacy_thr
FROM b
