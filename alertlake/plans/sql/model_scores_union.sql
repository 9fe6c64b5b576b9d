-- The three score sets with their model tag.
SELECT model, id, risk_score, risk_bucket, scored_at FROM alert_scores WHERE model IN ('rf', 'brf', 'published')
