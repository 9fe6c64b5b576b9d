-- Descriptions most often labelled unimportant.
SELECT rule_description, count(*) AS cnt FROM alert_events
WHERE _id IN (SELECT CAST(id AS VARCHAR) FROM alert_labels WHERE is_important = 0)
GROUP BY rule_description ORDER BY cnt DESC, rule_description ASC NULLS FIRST LIMIT 10
