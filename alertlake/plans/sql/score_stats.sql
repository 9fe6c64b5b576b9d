-- Count and rounded mean/min/max of the published scored alerts.
WITH alerts AS (
  SELECT _id AS id, rule_level, rule_description, srcip AS source_ip,
         COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS destination_ip,
         timestamp, srcip, COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS dstip
  FROM alert_events
)
SELECT count(*) AS total, round(CAST(sum(CAST(s.risk_score AS DECIMAL(38,18))) / count(s.risk_score) AS DECIMAL(38,10)), 4) AS avg_score, round(CAST(min(s.risk_score) AS DECIMAL(38,18)), 4) AS min_score,
       round(CAST(max(s.risk_score) AS DECIMAL(38,18)), 4) AS max_score
FROM alerts a JOIN alert_scores s ON s.id = a.id AND s.model = 'published'
