-- Technique and tactic by lower-cased description.
SELECT e._id AS id, e.rule_description, m.technique_id AS mitre_id, m.tactic AS mitre_tactic, m.technique AS mitre_technique,
       m.subtechnique AS mitre_subtechnique, m.mitre_url
FROM alert_events e LEFT JOIN mitre_lookup m ON m.desc_key = lower(e.rule_description)
WHERE e._id IS NOT NULL
