-- Alerts without a published score row.
WITH alerts AS (
  SELECT _id AS id, rule_level, rule_description, srcip AS source_ip,
         COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS destination_ip,
         timestamp, srcip, COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS dstip
  FROM alert_events
)
SELECT count(*) AS n FROM alerts a
WHERE a.id IS NULL OR NOT EXISTS (SELECT 1 FROM alert_scores s WHERE s.model = 'published' AND s.id = a.id)
