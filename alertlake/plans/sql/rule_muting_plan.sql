-- Rules by their share of important alerts in the past, and what muting them does to later alerts.
WITH j AS (
  SELECT e.rule_id, l.is_important,
         rank() OVER (ORDER BY e."timestamp" NULLS LAST, e._id) AS place, count(*) OVER () AS total
  FROM alert_events e JOIN alert_labels l ON l.id = e._id
), r AS (
  SELECT rule_id, count(*) FILTER (place <= floor(total * 0.8)) AS past_alerts,
         count(*) FILTER (place <= floor(total * 0.8) AND is_important = 1) AS past_important,
         count(*) FILTER (place > floor(total * 0.8)) AS saved,
         count(*) FILTER (place > floor(total * 0.8) AND is_important = 1) AS missed
  FROM j GROUP BY rule_id
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY past_important / past_alerts, past_alerts DESC, rule_id NULLS LAST) AS rank
  FROM r WHERE past_alerts > 0
)
SELECT CAST(rank AS INTEGER) AS rank, rule_id, past_alerts, past_important,
       COALESCE(sum(saved) OVER (ORDER BY rank) / nullif((SELECT sum(saved) FROM r), 0), 0.0) AS saved_share,
       COALESCE(sum(missed) OVER (ORDER BY rank) / nullif((SELECT sum(missed) FROM r), 0), 0.0) AS missed_share
FROM ranked
