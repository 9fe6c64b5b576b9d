-- Sources and source-description pairs seen more than once, top 10 each.
WITH alerts AS (
  SELECT _id AS id, rule_level, rule_description, srcip AS source_ip,
         COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS destination_ip,
         timestamp, srcip, COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS dstip
  FROM alert_events
), r AS (SELECT COALESCE(srcip, '(missing)') AS src, rule_description FROM alerts),
s AS (SELECT src, CAST(NULL AS VARCHAR) AS rule_description, count(*) AS n FROM r GROUP BY src HAVING count(*) > 1),
p AS (SELECT src, rule_description, count(*) AS n FROM r GROUP BY src, rule_description HAVING count(*) > 1)
SELECT 'src' AS grouping, CAST(row_number() OVER (ORDER BY n DESC, src ASC NULLS FIRST) AS INTEGER) AS rank,
       src, rule_description, n
FROM s QUALIFY rank <= 10
UNION ALL
SELECT 'src_rule', CAST(row_number() OVER (ORDER BY n DESC, src ASC NULLS FIRST, rule_description ASC NULLS FIRST) AS INTEGER),
       src, rule_description, n
FROM p QUALIFY row_number() OVER (ORDER BY n DESC, src ASC NULLS FIRST, rule_description ASC NULLS FIRST) <= 10
