-- Row counts, time ranges and score statistics of the alert tables.
SELECT 'alert_events' AS table_name, count(*) AS row_count, min(timestamp) AS min_ts, max(timestamp) AS max_ts,
       CAST(NULL AS DOUBLE) AS avg_score, CAST(NULL AS DOUBLE) AS min_score, CAST(NULL AS DOUBLE) AS max_score,
       CAST(NULL AS BIGINT) AS scored_rows, CAST(NULL AS BIGINT) AS unscored_rows FROM alert_events
UNION ALL
SELECT 'alert_inbox', count(*), min(timestamp), max(timestamp), NULL, NULL, NULL, NULL, NULL FROM alert_inbox
UNION ALL
SELECT 'alert_staging', count(*), min(timestamp), max(timestamp),
       round(CAST(sum(CAST(risk_score AS DECIMAL(38,18))) / count(risk_score) AS DECIMAL(38,10)), 3),
       round(CAST(min(risk_score) AS DECIMAL(38,18)), 3), round(CAST(max(risk_score) AS DECIMAL(38,18)), 3),
       count(risk_score), count(*) - count(risk_score) FROM alert_staging
UNION ALL
SELECT 'alert_scores', count(*), NULL, NULL,
       round(CAST(sum(CAST(risk_score AS DECIMAL(38,18))) / count(risk_score) AS DECIMAL(38,10)), 3),
       round(CAST(min(risk_score) AS DECIMAL(38,18)), 3), round(CAST(max(risk_score) AS DECIMAL(38,18)), 3),
       count(risk_score), count(*) - count(risk_score) FROM alert_scores
