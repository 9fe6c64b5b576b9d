-- The top-k report: baseline, rf, brf in that order.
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
  SELECT m.method, m.o, count(r.id) AS n, count(*) FILTER (WHERE r.y = 1) AS pos
  FROM (VALUES ('baseline', 0), ('rf', 1), ('brf', 2)) m(method, o) LEFT JOIN r ON r.method = m.method
  GROUP BY m.method, m.o
), c AS (
  SELECT *, CASE WHEN n = 0 THEN 0 ELSE greatest(1, CAST(round_even(n * CAST(0.10 AS DOUBLE), 0) AS BIGINT)) END AS cut FROM st
), h AS (
  SELECT c.*, (SELECT count(*) FROM r WHERE r.method = c.method AND r.rank <= c.cut AND r.y = 1) AS hits FROM c
), tk AS (
  SELECT o, method, n AS total, pos AS important, cut AS topk_count, hits AS topk_important,
         round_even(CASE WHEN pos = 0 THEN 0 ELSE hits / pos END, 4) AS recall,
         round_even(CASE WHEN cut = 0 THEN 0 ELSE hits / cut END, 4) AS precision,
         CASE WHEN n = 0 OR pos = 0 THEN 0 ELSE round_even((hits / cut) / (pos / n), 2) END AS lift
  FROM h
)
SELECT method, total, important, topk_count, topk_important, recall, precision, lift FROM tk ORDER BY o
