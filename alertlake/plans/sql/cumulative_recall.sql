-- Recall in the top k for k = 0.01 .. 0.20.
WITH alerts AS (
  SELECT _id AS id, rule_level, rule_description, srcip AS source_ip,
         COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS destination_ip,
         timestamp, srcip, COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS dstip
  FROM alert_events
), lab AS (
  SELECT a.id, a.rule_level, a.timestamp, l.is_important
  FROM alerts a JOIN alert_labels l ON CAST(l.id AS VARCHAR) = a.id
), el AS (
  SELECT s.model, s.id, s.risk_score, l.is_important
  FROM alert_scores s JOIN alert_labels l ON CAST(l.id AS VARCHAR) = s.id
  WHERE s.model IN ('rf', 'brf') AND s.id IN (SELECT id FROM alerts)
), r AS (
  SELECT method, id, rank_key, y,
         row_number() OVER (PARTITION BY method ORDER BY rank_key DESC NULLS LAST, id DESC NULLS LAST) AS rank
  FROM (SELECT 'baseline' AS method, id, CAST(rule_level AS DOUBLE) AS rank_key, is_important AS y FROM lab
        UNION ALL SELECT model, id, risk_score, is_important FROM el)
), st AS (
  SELECT method, count(*) AS n, count(*) FILTER (WHERE y = 1) AS pos FROM r GROUP BY method
), g AS (
  SELECT st.*, i, i * CAST(0.01 AS DOUBLE) AS k FROM st, range(1, 21) t(i)
), c AS (
  SELECT *, least(greatest(1, CAST(round_even(n * k, 0) AS BIGINT)), n) AS cut FROM g
)
SELECT method, round_even(k, 4) AS k, cut,
       CASE WHEN pos = 0 THEN 0 ELSE round_even((SELECT count(*) FROM r WHERE r.method = c.method AND r.rank <= c.cut AND r.y = 1) / pos, 4) END AS recall
FROM c
