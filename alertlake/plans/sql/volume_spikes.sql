-- Hours in which a rule fired more than three deviations above its mean of the 168 hours before.
WITH e AS (
  SELECT rule_id, date_trunc('hour', TRY_CAST(replace(substr("timestamp", 1, 19), 'T', ' ') AS TIMESTAMP)) AS h
  FROM alert_events
  WHERE rule_id IS NOT NULL AND regexp_full_match(substr("timestamp", 1, 19), '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d)?')
), counts AS (
  SELECT rule_id, h, count(*) AS n FROM e WHERE h IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT c.rule_id, c.h, c.n, COALESCE(p.n, 0) AS past
  FROM counts c CROSS JOIN range(1, 169) back(hours)
       LEFT JOIN counts p ON p.rule_id = c.rule_id AND p.h = c.h - to_hours(CAST(back.hours AS INTEGER))
  WHERE c.n >= 10 AND c.h >= (SELECT min(h) FROM counts) + INTERVAL 168 HOURS
)
SELECT rule_id, strftime(h, '%Y-%m-%d %H') AS hour, n AS alerts, avg(past) AS usual, stddev_pop(past) AS spread
FROM grid GROUP BY rule_id, h, n HAVING n > avg(past) + 3 * stddev_pop(past)
