-- Alerts per hour, oldest first.
WITH alerts AS (
  SELECT _id AS id, rule_level, rule_description, srcip AS source_ip,
         COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS destination_ip,
         timestamp, srcip, COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS dstip
  FROM alert_events
)
SELECT CASE WHEN regexp_matches(replace(substr(timestamp, 1, 19), 'T', ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$')
              AND try_strptime(substr(timestamp, 1, 10), '%Y-%m-%d') IS NOT NULL
         THEN substr(replace(substr(timestamp, 1, 19), 'T', ' '), 1, 13) END AS t, count(*) AS n FROM alerts GROUP BY 1 ORDER BY t ASC NULLS FIRST
