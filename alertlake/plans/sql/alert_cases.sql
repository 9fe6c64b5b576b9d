-- Cases of the published model's scored alerts: (minute, description, source, destination).
WITH alerts AS (
  SELECT _id AS id, rule_level, rule_description, timestamp, srcip,
         COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS dstip
  FROM alert_events
), s AS (
  SELECT a.*, sc.risk_score,
         replace(substr(a.timestamp, 1, 19), 'T', ' ') AS t19
  FROM alerts a JOIN alert_scores sc ON sc.id = a.id AND sc.model = 'published'
  WHERE sc.risk_score >= 0.0
), c AS (
  SELECT CASE WHEN regexp_matches(t19, '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$')
                   AND try_strptime(substr(t19, 1, 10), '%Y-%m-%d') IS NOT NULL
              THEN substr(t19, 1, 16) END AS minute,
         rule_description, srcip, dstip, count(*) AS n, max(risk_score) AS m, max(timestamp) AS last_seen
  FROM s GROUP BY ALL
)
SELECT minute, rule_description, srcip, dstip, n, round(CAST(m AS DECIMAL(38,18)), 4) AS max_score,
       CASE WHEN m >= 0.90 THEN 'Critical' WHEN m >= 0.70 THEN 'High' WHEN m >= 0.40 THEN 'Medium' ELSE 'Low' END AS bucket,
       last_seen
FROM c
ORDER BY n DESC, max_score DESC, minute ASC NULLS FIRST, rule_description ASC NULLS FIRST,
         srcip ASC NULLS FIRST, dstip ASC NULLS FIRST
LIMIT 100
