-- Hourly rf and brf trends side by side.
WITH alerts AS (
  SELECT _id AS id, rule_level, rule_description, srcip AS source_ip,
         COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS destination_ip,
         timestamp, srcip, COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS dstip
  FROM alert_events
), tr AS (
  SELECT s.model, CASE WHEN regexp_matches(replace(substr(timestamp, 1, 19), 'T', ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$')
              AND try_strptime(substr(timestamp, 1, 10), '%Y-%m-%d') IS NOT NULL
         THEN substr(replace(substr(timestamp, 1, 19), 'T', ' '), 1, 13) END AS time_bucket, round(CAST(sum(CAST(s.risk_score AS DECIMAL(38,18))) / count(s.risk_score) AS DECIMAL(38,10)), 4) AS avg_score, count(*) AS cnt,
         row_number() OVER (PARTITION BY s.model ORDER BY CASE WHEN regexp_matches(replace(substr(timestamp, 1, 19), 'T', ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$')
              AND try_strptime(substr(timestamp, 1, 10), '%Y-%m-%d') IS NOT NULL
         THEN substr(replace(substr(timestamp, 1, 19), 'T', ' '), 1, 13) END DESC NULLS LAST) AS rn
  FROM alerts a JOIN alert_scores s ON s.id = a.id AND s.model IN ('rf', 'brf')
  GROUP BY s.model, 2
), r AS (SELECT * FROM tr WHERE model = 'rf' AND rn <= 200),
   b AS (SELECT * FROM tr WHERE model = 'brf' AND rn <= 200)
SELECT COALESCE(r.time_bucket, b.time_bucket) AS time_bucket, r.avg_score AS rf_avg, r.cnt AS rf_count,
       b.avg_score AS brf_avg, b.cnt AS brf_count
FROM r FULL OUTER JOIN b ON r.time_bucket IS NOT DISTINCT FROM b.time_bucket
ORDER BY time_bucket ASC NULLS FIRST
