-- Published scored alerts per stored bucket, by count.
WITH alerts AS (
  SELECT _id AS id, rule_level, rule_description, srcip AS source_ip,
         COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS destination_ip,
         timestamp, srcip, COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS dstip
  FROM alert_events
)
SELECT s.risk_bucket, count(*) AS n
FROM alerts a JOIN alert_scores s ON s.id = a.id AND s.model = 'published'
GROUP BY s.risk_bucket
ORDER BY n DESC, s.risk_bucket ASC NULLS LAST
