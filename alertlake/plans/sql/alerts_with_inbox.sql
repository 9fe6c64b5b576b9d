-- Stored alerts followed by inbox alerts, duplicates kept.
WITH alerts AS (
  SELECT _id AS id, rule_level, rule_description, srcip AS source_ip,
         COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS destination_ip,
         timestamp, srcip, COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS dstip
  FROM alert_events
)
SELECT id, rule_level, rule_description, source_ip, destination_ip, timestamp FROM alerts
UNION ALL
SELECT id, rule_level, rule_description, source_ip, destination_ip, timestamp FROM alert_inbox
