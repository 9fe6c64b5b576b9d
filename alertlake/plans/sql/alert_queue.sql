-- First page of the published model's queue.
WITH alerts AS (
  SELECT _id AS id, rule_level, rule_description, srcip AS source_ip,
         COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS destination_ip,
         timestamp, srcip, COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS dstip
  FROM alert_events
)
SELECT a.id, a.rule_level, a.rule_description, a.srcip, a.dstip, a.timestamp, s.risk_score, s.risk_bucket, s.scored_at
FROM alerts a JOIN alert_scores s ON s.id = a.id AND s.model = 'published'
WHERE a.rule_level >= 1
ORDER BY s.risk_score DESC NULLS LAST, a.timestamp DESC NULLS LAST, a.id DESC
LIMIT 50
