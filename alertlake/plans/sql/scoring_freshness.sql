-- Published rows and the latest scored_at.
SELECT count(*) AS total_scored, max(scored_at) AS last_scored_at FROM alert_scores WHERE model = 'published'
