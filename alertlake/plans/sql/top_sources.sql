-- Busiest sources of the published scored alerts.
WITH alerts AS (
  SELECT _id AS id, rule_level, rule_description, srcip AS source_ip,
         COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS destination_ip,
         timestamp, srcip, COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS dstip
  FROM alert_events
)
SELECT COALESCE(a.srcip, '(null)') AS source_ip, count(*) AS n
FROM alerts a JOIN alert_scores s ON s.id = a.id AND s.model = 'published'
GROUP BY 1 ORDER BY n DESC, source_ip ASC LIMIT 10
