-- Five newest stored alerts with a 100-character log head.
SELECT _id, timestamp, rule_level, rule_description, srcip, dstip, substr(full_log, 1, 100) AS full_log_head
FROM alert_events ORDER BY timestamp DESC NULLS LAST, _id DESC NULLS LAST LIMIT 5
