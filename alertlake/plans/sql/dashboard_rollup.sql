-- Sums of alerts and scores per model and hour.
WITH alerts AS (
  SELECT _id AS id,
         CASE WHEN regexp_matches(replace(substr(timestamp, 1, 19), 'T', ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$')
                AND try_strptime(substr(timestamp, 1, 10), '%Y-%m-%d') IS NOT NULL
           THEN substr(replace(substr(timestamp, 1, 19), 'T', ' '), 1, 13) END AS hour
  FROM alert_events
)
SELECT s.model, hour, count(*) AS alerts, count(risk_score) AS scored, sum(risk_score) AS score_sum, min(risk_score) AS min_score,
       max(risk_score) AS max_score, count(*) FILTER (risk_score >= 0.9) AS critical,
       count(*) FILTER (risk_score >= 0.7 AND risk_score < 0.9) AS high,
       count(*) FILTER (risk_score >= 0.4 AND risk_score < 0.7) AS medium,
       count(*) FILTER (risk_score IS NULL OR risk_score < 0.4) AS low
FROM alerts JOIN alert_scores s USING (id)
WHERE s.model IN ('rf', 'brf', 'published')
GROUP BY ALL
UNION ALL
SELECT 'all', hour, count(*), 0, NULL, NULL, NULL, 0, 0, 0, 0 FROM alerts GROUP BY ALL
