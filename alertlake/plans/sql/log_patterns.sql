-- Log texts with every word that holds a digit written as "#".
WITH e AS (
  SELECT *, list_filter(string_split_regex(full_log, '[ \t\n\r]+'), lambda w: w <> '') AS words,
         CASE WHEN regexp_full_match(substr("timestamp", 1, 19), '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d)?')
              THEN TRY_CAST(replace(substr("timestamp", 1, 19), 'T', ' ') AS TIMESTAMP) END AS t
  FROM alert_events WHERE full_log IS NOT NULL
)
SELECT array_to_string(list_transform(words, lambda w: CASE WHEN regexp_matches(w, '[0-9]') THEN '#' ELSE w END), ' ') AS pattern,
       count(*) AS alerts, count(DISTINCT rule_id) AS rules, strftime(min(t), '%Y-%m-%d %H:%M:%S') AS first_seen,
       strftime(max(t), '%Y-%m-%d %H:%M:%S') AS last_seen, min(_id) AS example_id
FROM e WHERE len(words) > 0 GROUP BY pattern
