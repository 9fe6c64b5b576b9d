-- Step-sum average precision per model.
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
), m AS (SELECT DISTINCT model FROM alert_scores), st AS (
  SELECT model, count(*) AS n, count(*) FILTER (WHERE y = 1) AS pos FROM ls GROUP BY model
), a AS (
  SELECT model, sum(pos * tp / (tp + fp)) AS s FROM cum GROUP BY model
)
SELECT m.model, COALESCE(st.n, 0) AS n, COALESCE(st.pos, 0) AS positives, CASE WHEN st.pos > 0 THEN a.s / st.pos END AS ap
FROM m LEFT JOIN st USING (model) LEFT JOIN a USING (model)
