-- Bucket distribution and top-10 addresses of staging and inbox.
WITH v AS (
  SELECT 'alert_staging' AS table_name, 'risk_bucket' AS column_name, COALESCE(risk_bucket, 'UNBUCKETED') AS value, 0 AS lim FROM alert_staging
  UNION ALL SELECT 'alert_staging', 'source_ip', source_ip, 10 FROM alert_staging
  UNION ALL SELECT 'alert_staging', 'destination_ip', destination_ip, 10 FROM alert_staging
  UNION ALL SELECT 'alert_inbox', 'source_ip', source_ip, 10 FROM alert_inbox
  UNION ALL SELECT 'alert_inbox', 'destination_ip', destination_ip, 10 FROM alert_inbox
), c AS (
  SELECT table_name, column_name, value, max(lim) AS lim, count(*) AS n FROM v GROUP BY table_name, column_name, value
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value ASC NULLS FIRST) AS INTEGER) AS rank FROM c
)
SELECT table_name, column_name, value, n, rank FROM r WHERE lim = 0 OR rank <= lim
