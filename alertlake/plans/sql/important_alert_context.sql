-- Alerts of the same source at most an hour from each important alert.
WITH e AS (
  SELECT row_number() OVER () AS k, *, TRY_CAST(replace(substr("timestamp", 1, 19), 'T', ' ') AS TIMESTAMP) AS t
  FROM alert_events
  WHERE srcip <> '' AND regexp_full_match(substr("timestamp", 1, 19), '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d)?')
), own AS (
  SELECT * FROM e WHERE t IS NOT NULL AND _id IN (SELECT id FROM alert_labels WHERE is_important = 1)
)
SELECT any_value(o._id) AS id, any_value(o.srcip) AS srcip, strftime(any_value(o.t), '%Y-%m-%d %H:%M:%S') AS time,
       count(*) FILTER (c.t < o.t) AS alerts_before, count(*) FILTER (c.t >= o.t) AS alerts_after,
       count(DISTINCT nullif(c.rule_id, '')) AS rules, count(DISTINCT nullif(c.dstip, '')) AS destinations,
       max(c.rule_level) AS max_level
FROM own o LEFT JOIN e c ON c.srcip = o.srcip AND c.k <> o.k AND c.t BETWEEN o.t - INTERVAL 1 HOUR AND o.t + INTERVAL 1 HOUR
GROUP BY o.k
