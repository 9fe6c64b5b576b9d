-- Non-10.x sources of important alerts.
SELECT srcip, count(*) AS cnt FROM alert_events
WHERE _id IN (SELECT CAST(id AS VARCHAR) FROM alert_labels WHERE is_important = 1)
  AND srcip IS NOT NULL AND NOT starts_with(srcip, '10.')
GROUP BY srcip ORDER BY cnt DESC, srcip ASC LIMIT 10
