-- Every alert with the published score, left join, normalised ts.
WITH alerts AS (
  SELECT _id AS id, rule_level, rule_description, srcip AS source_ip,
         COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS destination_ip,
         timestamp, srcip, COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS dstip
  FROM alert_events
)
SELECT a.id, a.rule_level, a.rule_description, a.srcip, a.dstip, a.timestamp,
       CASE WHEN regexp_matches(replace(substr(a.timestamp, 1, 19), 'T', ' '),
                                '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
                 AND try_strptime(substr(a.timestamp, 1, 10), '%Y-%m-%d') IS NOT NULL
            THEN replace(substr(a.timestamp, 1, 19), 'T', ' ') ELSE a.timestamp END AS ts,
       s.risk_score, s.risk_bucket, s.scored_at
FROM alerts a LEFT JOIN (SELECT * FROM alert_scores WHERE model = 'published') s ON s.id = a.id
