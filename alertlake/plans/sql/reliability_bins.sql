-- Ten-bin reliability table.
WITH ls AS (
  SELECT s.model, s.risk_score AS s, l.is_important AS y
  FROM alert_scores s JOIN alert_labels l ON CAST(l.id AS VARCHAR) = s.id
  WHERE s.risk_score IS NOT NULL
)
SELECT model, CAST(least(floor(s * 10), 9) AS INTEGER) AS bin, count(*) AS n, avg(s) AS mean_p, avg(CAST(y AS DOUBLE)) AS hit_rate,
       (least(floor(s * 10), 9) + 0.5) / 10 AS center
FROM ls GROUP BY ALL
