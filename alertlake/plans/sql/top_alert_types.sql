-- Top 10 descriptions by count and by max brf score.
WITH alerts AS (
  SELECT _id AS id, rule_level, rule_description, srcip AS source_ip,
         COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS destination_ip,
         timestamp, srcip, COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS dstip
  FROM alert_events
), b AS (
  SELECT rule_description, count(*) AS n FROM alerts GROUP BY 1
), m AS (
  SELECT a.rule_description, max(s.risk_score) AS max_score, count(*) AS n
  FROM alerts a JOIN alert_scores s ON s.id = a.id AND s.model = 'brf' GROUP BY 1
)
SELECT 'baseline' AS list, CAST(row_number() OVER (ORDER BY n DESC, rule_description ASC NULLS FIRST) AS INTEGER) AS rank,
       rule_description AS name, n, CAST(NULL AS DOUBLE) AS max_score
FROM b QUALIFY rank <= 10
UNION ALL
SELECT 'ml', CAST(row_number() OVER (ORDER BY max_score DESC NULLS LAST, rule_description ASC NULLS FIRST) AS INTEGER),
       rule_description, n, max_score
FROM m QUALIFY row_number() OVER (ORDER BY max_score DESC NULLS LAST, rule_description ASC NULLS FIRST) <= 10
