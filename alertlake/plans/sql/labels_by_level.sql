-- Labelled alerts per rule level.
WITH alerts AS (
  SELECT _id AS id, rule_level, rule_description, srcip AS source_ip,
         COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS destination_ip,
         timestamp, srcip, COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS dstip
  FROM alert_events
), lab AS (
  SELECT a.id, a.rule_level, a.timestamp, l.is_important
  FROM alerts a JOIN alert_labels l ON CAST(l.id AS VARCHAR) = a.id
)
SELECT rule_level, count(*) FILTER (WHERE is_important = 1) AS important, count(*) FILTER (WHERE is_important = 0) AS not_important
FROM lab GROUP BY rule_level ORDER BY rule_level ASC NULLS FIRST
