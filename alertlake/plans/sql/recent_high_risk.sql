-- Critical and High published alerts, newest first.
WITH alerts AS (
  SELECT _id AS id, rule_level, rule_description, srcip AS source_ip,
         COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS destination_ip,
         timestamp, srcip, COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS dstip
  FROM alert_events
), w AS (
  SELECT a.id, CASE WHEN regexp_matches(replace(substr(a.timestamp, 1, 19), 'T', ' '),
                                '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
                 AND try_strptime(substr(a.timestamp, 1, 10), '%Y-%m-%d') IS NOT NULL
            THEN replace(substr(a.timestamp, 1, 19), 'T', ' ') ELSE a.timestamp END AS ts,
         a.rule_level, a.rule_description, a.srcip, a.dstip, s.risk_score, s.risk_bucket
  FROM alerts a JOIN alert_scores s ON s.id = a.id AND s.model = 'published'
  WHERE s.risk_bucket IN ('Critical', 'High')
)
SELECT * FROM w ORDER BY ts DESC NULLS LAST, id DESC NULLS LAST
