-- Canonical scores bucketed under the online profile (0.95 / 0.85 / 0.50).
WITH c AS (SELECT model, id, COALESCE(risk_score, score, pred_proba) AS s FROM alert_scores)
SELECT model, id, s AS score,
       CASE WHEN s IS NULL OR isnan(s) THEN NULL WHEN s >= 0.95 THEN 'Critical' WHEN s >= 0.85 THEN 'High'
            WHEN s >= 0.50 THEN 'Medium' ELSE 'Low' END AS bucket
FROM c
