-- Rows one load of the raw feed adds to the store under the fixed mapping.
WITH l AS (
  SELECT file_path, line_no, trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s FROM alert_lines
), o AS (
  SELECT * FROM l WHERE s <> '' AND json_valid(s) AND json_type(s) = 'OBJECT'
), m AS (
  SELECT file_path, line_no,
         json_extract_string(s, '$.id') AS _id, '' AS _index, 1 AS _version, json_extract_string(s, '$.timestamp') AS timestamp,
         json_extract_string(s, '$.agent.ip') AS agent_ip, json_extract_string(s, '$.agent.name') AS agent_name, json_extract_string(s, '$.agent.id') AS agent_id,
         json_extract_string(s, '$.manager.name') AS manager_name,
         COALESCE(NULLIF(json_extract_string(s, '$.data.srcip'), ''), NULLIF(json_extract_string(s, '$.srcip'), ''), NULLIF(json_extract_string(s, '$.source.ip'), ''), NULLIF(json_extract_string(s, '$.agent.ip'), '')) AS srcip,
         COALESCE(NULLIF(json_extract_string(s, '$.data.dstip'), ''), NULLIF(json_extract_string(s, '$.dstip'), ''), NULLIF(json_extract_string(s, '$.destination.ip'), '')) AS dstip,
         CAST(NULL AS VARCHAR) AS data_id,
         TRY_CAST(json_extract_string(s, '$.rule.firedtimes') AS INTEGER) AS rule_firedtimes,
         CASE json_type(s, '$.rule.mail') WHEN 'BOOLEAN' THEN CAST(json_extract_string(s, '$.rule.mail') = 'true' AS INTEGER)
              WHEN 'VARCHAR' THEN CAST(json_extract_string(s, '$.rule.mail') <> '' AS INTEGER)
              WHEN 'NULL' THEN 0 WHEN 'ARRAY' THEN CAST(json_array_length(s, '$.rule.mail') > 0 AS INTEGER)
              WHEN 'OBJECT' THEN CAST(json_extract_string(s, '$.rule.mail') <> '{}' AS INTEGER)
              WHEN 'BIGINT' THEN CAST(TRY_CAST(json_extract_string(s, '$.rule.mail') AS DOUBLE) <> 0 AS INTEGER)
              WHEN 'UBIGINT' THEN CAST(TRY_CAST(json_extract_string(s, '$.rule.mail') AS DOUBLE) <> 0 AS INTEGER)
              WHEN 'DOUBLE' THEN CAST(TRY_CAST(json_extract_string(s, '$.rule.mail') AS DOUBLE) <> 0 AS INTEGER)
              ELSE 0 END AS rule_mail,
         TRY_CAST(json_extract_string(s, '$.rule.level') AS INTEGER) AS rule_level, json_extract_string(s, '$.rule.description') AS rule_description,
         CAST(json_extract(s, '$.rule.groups') AS VARCHAR[]) AS rule_groups, json_extract_string(s, '$.rule.id') AS rule_id,
         json_extract_string(s, '$.location') AS location, json_extract_string(s, '$.decoder.parent') AS decoder_parent, json_extract_string(s, '$.decoder.name') AS decoder_name,
         json_extract_string(s, '$.id') AS alert_id,
         CASE WHEN json_exists(s, '$.full_log') THEN json_extract_string(s, '$.full_log') ELSE '' END AS full_log,
         json_extract_string(s, '$.timestamp') AS raw_timestamp, CAST(NULL AS BIGINT) AS sort,
         COALESCE(NULLIF(json_extract_string(s, '$.data.srcport'), ''), NULLIF(json_extract_string(s, '$.srcport'), ''), NULLIF(json_extract_string(s, '$.source.port'), '')) AS srcport,
         COALESCE(NULLIF(json_extract_string(s, '$.data.dstport'), ''), NULLIF(json_extract_string(s, '$.dstport'), ''), NULLIF(json_extract_string(s, '$.destination.port'), '')) AS dstport,
         COALESCE(NULLIF(json_extract_string(s, '$.data.proto'), ''), NULLIF(json_extract_string(s, '$.data.protocol'), ''), NULLIF(json_extract_string(s, '$.proto'), '')) AS proto
  FROM o
), firsts AS (
  SELECT * FROM m WHERE _id IS NOT NULL AND _id NOT IN (SELECT _id FROM alert_events WHERE _id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY file_path, line_no) = 1
)
SELECT * EXCLUDE (file_path, line_no) FROM firsts
UNION ALL
SELECT * EXCLUDE (file_path, line_no) FROM m WHERE _id IS NULL
