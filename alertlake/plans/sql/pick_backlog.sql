-- 100 newest and 100 oldest unscored alerts (published model), overlap removed.
WITH alerts AS (
  SELECT _id AS id, timestamp, rule_level, rule_description, srcip AS source_ip,
         COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS destination_ip
  FROM alert_events
), u AS (
  SELECT * FROM alerts a WHERE a.id IS NULL OR a.id NOT IN (SELECT id FROM alert_scores WHERE model = 'published' AND id IS NOT NULL)
), r AS (
  SELECT * FROM u ORDER BY timestamp DESC NULLS LAST, id DESC NULLS LAST, rule_level DESC NULLS LAST,
           rule_description DESC NULLS LAST, source_ip DESC NULLS LAST, destination_ip DESC NULLS LAST LIMIT 100
), o AS (
  SELECT * FROM u ORDER BY timestamp ASC NULLS FIRST, id ASC NULLS FIRST, rule_level ASC NULLS FIRST,
           rule_description ASC NULLS FIRST, source_ip ASC NULLS FIRST, destination_ip ASC NULLS FIRST
  LIMIT (200 - (SELECT count(*) FROM r))
)
SELECT *, 'recent' AS part FROM r
UNION ALL
SELECT *, 'old' AS part FROM (SELECT * FROM o EXCEPT ALL SELECT * FROM r)
