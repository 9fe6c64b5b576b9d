-- Earliest 80% of labelled alerts train, the rest test.
WITH lab AS (
  SELECT e._id AS id, e.timestamp, l.is_important FROM alert_events e JOIN alert_labels l ON CAST(l.id AS VARCHAR) = e._id
), r AS (
  SELECT *, row_number() OVER (ORDER BY timestamp ASC NULLS LAST, id ASC NULLS LAST) AS pos, count(*) OVER () AS n FROM lab
)
SELECT id, timestamp, is_important, CASE WHEN pos <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS split FROM r
