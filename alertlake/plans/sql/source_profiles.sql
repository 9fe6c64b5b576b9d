-- One row per source address.
WITH e AS (
  SELECT *, CASE WHEN regexp_full_match(substr("timestamp", 1, 19), '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d)?')
                 THEN TRY_CAST(replace(substr("timestamp", 1, 19), 'T', ' ') AS TIMESTAMP) END AS t
  FROM alert_events WHERE srcip <> ''
), best AS (
  SELECT id, max(COALESCE(risk_score, score, pred_proba)) AS score FROM alert_scores WHERE model = 'brf' GROUP BY id
)
SELECT e.srcip, count(*) AS alerts, strftime(min(t), '%Y-%m-%d %H:%M:%S') AS first_seen,
       strftime(max(t), '%Y-%m-%d %H:%M:%S') AS last_seen, count(DISTINCT CAST(t AS DATE)) AS active_days,
       count(DISTINCT COALESCE(nullif(dstip, ''), nullif(agent_ip, ''), nullif(agent_name, ''))) AS destinations,
       count(DISTINCT nullif(dstport, '')) AS ports, max(rule_level) AS max_level,
       COALESCE(list_sort(list(DISTINCT m.tactic) FILTER (m.tactic <> '')), []) AS tactics,
       count(*) FILTER (l.is_important = 1) AS important, count(*) FILTER (l.is_important = 0) AS unimportant,
       max(best.score) AS max_score
FROM e LEFT JOIN alert_labels l ON l.id = e._id LEFT JOIN best ON best.id = e._id
       LEFT JOIN mitre_lookup m ON m.desc_key = lower(e.rule_description)
GROUP BY e.srcip
