-- Alerts with their triage label.
WITH alerts AS (
  SELECT _id AS id, rule_level, rule_description, srcip AS source_ip,
         COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS destination_ip,
         timestamp, srcip, COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS dstip
  FROM alert_events
)
SELECT a.id, a.rule_level, a.rule_description, a.source_ip, a.destination_ip, a.timestamp, l.is_important
FROM alerts a JOIN alert_labels l ON CAST(l.id AS VARCHAR) = a.id
