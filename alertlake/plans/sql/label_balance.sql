-- Class balance of labelled alerts.
WITH alerts AS (
  SELECT _id AS id, rule_level, rule_description, srcip AS source_ip,
         COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS destination_ip,
         timestamp, srcip, COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS dstip
  FROM alert_events
), lab AS (
  SELECT a.id, a.rule_level, a.timestamp, l.is_important
  FROM alerts a JOIN alert_labels l ON CAST(l.id AS VARCHAR) = a.id
)
SELECT count(*) AS total, count(*) FILTER (WHERE is_important = 1) AS important,
       count(*) FILTER (WHERE is_important <> 1) AS not_important,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE round_even(CAST(count(*) FILTER (WHERE is_important = 1) AS DECIMAL(38, 0)) * 100 / count(*), 2) END AS pct_important
FROM lab
