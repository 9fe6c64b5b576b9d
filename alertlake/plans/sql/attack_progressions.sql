WITH timed AS (
    SELECT e.srcip, e.rule_level, m.tactic,
           TRY_CAST(replace(substr(e."timestamp", 1, 19), 'T', ' ') AS TIMESTAMP) AS t
    FROM alert_events e JOIN mitre_lookup m ON lower(e.rule_description) = m.desc_key
    WHERE e.srcip <> '' AND m.tactic <> ''
      AND regexp_full_match(substr(e."timestamp", 1, 19), '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d)?')
), marked AS (
    SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY srcip ORDER BY t) > INTERVAL 24 HOURS THEN 1 ELSE 0 END AS starts
    FROM timed WHERE t IS NOT NULL
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY srcip ORDER BY t) AS episode FROM marked
), tactics AS (
    SELECT srcip, episode, tactic, min(t) AS first_t, max(t) AS last_t, count(*) AS n, max(rule_level) AS level
    FROM numbered GROUP BY ALL
)
SELECT srcip, strftime(min(first_t), '%Y-%m-%d %H:%M:%S') AS started_at,
       strftime(max(last_t), '%Y-%m-%d %H:%M:%S') AS ended_at, CAST(sum(n) AS BIGINT) AS alerts,
       list(tactic ORDER BY first_t, tactic) AS tactics, max(level) AS max_level
FROM tactics GROUP BY srcip, episode HAVING count(*) >= 2
