-- Codes of agent, decoder and protocol learnt from labelled alerts.
WITH tr AS (
  SELECT * FROM alert_events WHERE _id IN (SELECT CAST(id AS VARCHAR) FROM alert_labels)
), va AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT agent_name AS v FROM tr WHERE agent_name IS NOT NULL)),
   vd AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT decoder_name AS v FROM tr WHERE decoder_name IS NOT NULL)),
   vp AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT proto AS v FROM tr WHERE proto IS NOT NULL))
SELECT e._id AS id, COALESCE(va.code, -1) AS agent_name_code, COALESCE(vd.code, -1) AS decoder_name_code,
       COALESCE(vp.code, -1) AS proto_value_code
FROM alert_events e LEFT JOIN va ON va.v = e.agent_name LEFT JOIN vd ON vd.v = e.decoder_name LEFT JOIN vp ON vp.v = e.proto
WHERE e._id IS NOT NULL
