-- rf score table: one total row and one row per stored bucket.
SELECT true AS is_total, CAST(NULL AS VARCHAR) AS risk_bucket, count(*) AS n, round(CAST(sum(CAST(risk_score AS DECIMAL(38,18))) / count(risk_score) AS DECIMAL(38,10)), 4) AS avg_score,
       min(risk_score) AS min_score, max(risk_score) AS max_score
FROM alert_scores WHERE model = 'rf'
UNION ALL
SELECT false, risk_bucket, count(*), NULL, NULL, NULL FROM alert_scores WHERE model = 'rf' GROUP BY risk_bucket
