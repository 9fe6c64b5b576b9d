-- The new published set: the brf rows.
SELECT id, risk_score, risk_bucket, scored_at FROM alert_scores WHERE model = 'brf'
