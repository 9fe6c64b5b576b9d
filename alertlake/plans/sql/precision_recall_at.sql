-- rf at threshold 0.32.
WITH alerts AS (
  SELECT _id AS id, rule_level, rule_description, srcip AS source_ip,
         COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS destination_ip,
         timestamp, srcip, COALESCE(NULLIF(dstip, ''), NULLIF(agent_ip, ''), agent_name) AS dstip
  FROM alert_events
), lab AS (
  SELECT a.id, a.rule_level, a.timestamp, l.is_important
  FROM alerts a JOIN alert_labels l ON CAST(l.id AS VARCHAR) = a.id
), e AS (
  SELECT s.id, s.risk_score, l.is_important
  FROM alert_scores s JOIN alert_labels l ON CAST(l.id AS VARCHAR) = s.id
  WHERE s.model = 'rf' AND s.id IN (SELECT id FROM alerts)
), sp AS (
  SELECT id, min(timestamp) AS mn, max(timestamp) AS mx FROM alerts WHERE id IS NOT NULL GROUP BY id
), c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE risk_score >= 0.32 AND is_important = 1) AS tp,
         count(*) FILTER (WHERE risk_score >= 0.32 AND is_important = 0) AS fp,
         count(*) FILTER (WHERE risk_score < 0.32 AND is_important = 1) AS fn,
         min(mn) AS from_ts, max(mx) AS to_ts
  FROM e JOIN sp USING (id)
), p AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c
)
SELECT CAST(0.32 AS DOUBLE) AS thr, n, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1, from_ts, to_ts
FROM p
