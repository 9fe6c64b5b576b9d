-- Alerts per rule id, noisiest first.
SELECT rule_id, count(*) AS cnt FROM alert_events GROUP BY rule_id ORDER BY cnt DESC, rule_id ASC NULLS FIRST
