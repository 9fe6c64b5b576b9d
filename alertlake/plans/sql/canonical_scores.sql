-- One reconciled score and bucket per score row.
SELECT model, id, COALESCE(risk_score, score, pred_proba) AS score, COALESCE(risk_bucket, bucket) AS bucket,
       scored_at, COALESCE(actual, 0) AS actual
FROM alert_scores
