-- Hourly trend of the published scores, newest 200 buckets.
WITH alerts AS (
  SELECT _id AS id, rule_level, rule_description, srcip AS source_ip,
         COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS destination_ip,
         timestamp, srcip, COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS dstip
  FROM alert_events
)
SELECT CASE WHEN regexp_matches(replace(substr(timestamp, 1, 19), 'T', ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$')
              AND try_strptime(substr(timestamp, 1, 10), '%Y-%m-%d') IS NOT NULL
         THEN substr(replace(substr(timestamp, 1, 19), 'T', ' '), 1, 13) END AS time_bucket,
       round(CAST(sum(CAST(s.risk_score AS DECIMAL(38,18))) / count(s.risk_score) AS DECIMAL(38,10)), 4) AS avg_score, round(CAST(max(s.risk_score) AS DECIMAL(38,18)), 4) AS max_score, count(*) AS count
FROM alerts a JOIN alert_scores s ON s.id = a.id AND s.model = 'published'
GROUP BY 1 ORDER BY time_bucket DESC NULLS LAST LIMIT 200
