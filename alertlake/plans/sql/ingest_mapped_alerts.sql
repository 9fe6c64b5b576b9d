-- Distinct object lines by SHA-256 of the stripped text, flattened by the configured field map.
WITH l AS (
  SELECT file_path, line_no, trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s FROM alert_lines
), o AS (
  SELECT *, sha256(s) AS _hash FROM l WHERE s <> '' AND json_valid(s) AND json_type(s) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY sha256(s) ORDER BY file_path, line_no) = 1
)
SELECT _hash, json_extract_string(s, '$.id') AS _id, '' AS _index, 1 AS _version, json_extract_string(s, '$.timestamp') AS timestamp,
       json_extract_string(s, '$.agent.ip') AS agent_ip, json_extract_string(s, '$.agent.name') AS agent_name, json_extract_string(s, '$.agent.id') AS agent_id,
       json_extract_string(s, '$.manager.name') AS manager_name,
       COALESCE(json_extract_string(s, '$.data.src_ip'), json_extract_string(s, '$.data.srcip')) AS srcip,
       COALESCE(json_extract_string(s, '$.data.dest_ip'), json_extract_string(s, '$.data.dstip')) AS dstip,
       json_extract_string(s, '$.data.id') AS data_id,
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
       json_extract_string(s, '$.id') AS alert_id, json_extract_string(s, '$.full_log') AS full_log, json_extract_string(s, '$.predecoder.timestamp') AS raw_timestamp,
       CAST(NULL AS BIGINT) AS sort,
       COALESCE(json_extract_string(s, '$.data.src_port'), json_extract_string(s, '$.data.srcport')) AS srcport,
       COALESCE(json_extract_string(s, '$.data.dest_port'), json_extract_string(s, '$.data.dstport')) AS dstport,
       json_extract_string(s, '$.data.proto') AS proto
FROM o
