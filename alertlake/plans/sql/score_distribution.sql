-- brf scores re-bucketed at 0.90 / 0.70 / 0.40.
WITH alerts AS (
  SELECT _id AS id, rule_level, rule_description, srcip AS source_ip,
         COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS destination_ip,
         timestamp, srcip, COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS dstip
  FROM alert_events
)
SELECT CASE WHEN s.risk_score >= 0.90 THEN 'Critical' WHEN s.risk_score >= 0.70 THEN 'High'
            WHEN s.risk_score >= 0.40 THEN 'Medium' ELSE 'Low' END AS bucket, count(*) AS n
FROM alerts a JOIN alert_scores s ON s.id = a.id AND s.model = 'brf'
GROUP BY 1 ORDER BY bucket
