-- ROC AUC per model by brute force over positive-negative pairs.
WITH ls AS (
  SELECT s.model, s.risk_score AS s, l.is_important AS y
  FROM alert_scores s JOIN alert_labels l ON CAST(l.id AS VARCHAR) = s.id
  WHERE s.risk_score IS NOT NULL
), m AS (SELECT DISTINCT model FROM alert_scores), st AS (
  SELECT model, count(*) AS n, count(*) FILTER (WHERE y = 1) AS pos FROM ls GROUP BY model
), pairs AS (
  SELECT p.model, sum(CASE WHEN p.s > q.s THEN 1.0 WHEN p.s = q.s THEN 0.5 ELSE 0.0 END) AS u
  FROM ls p JOIN ls q ON p.model = q.model AND p.y = 1 AND q.y <> 1 GROUP BY p.model
)
SELECT m.model, COALESCE(n, 0) AS n, COALESCE(pos, 0) AS positives,
       CASE WHEN pos > 0 AND n - pos > 0 THEN u / (pos * (n - pos)) END AS auc
FROM m LEFT JOIN st USING (model) LEFT JOIN pairs USING (model)
