-- Inserted, skipped and bad counts of one load of the feed.
WITH l AS (
  SELECT file_path, line_no, line, trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s FROM alert_lines
), c AS (
  SELECT *, CASE WHEN s = '' THEN 'empty'
                 WHEN NOT json_valid(s) THEN 'invalid_json'
                 WHEN json_type(s) = 'OBJECT' THEN 'object'
                 ELSE 'not_object' END AS status
  FROM l
), o AS (
  SELECT json_extract_string(s, '$.id') AS id FROM c WHERE status = 'object'
), n AS (
  SELECT count(DISTINCT id) AS new_ids FROM o
  WHERE id IS NOT NULL AND id NOT IN (SELECT _id FROM alert_events WHERE _id IS NOT NULL)
)
SELECT CAST((SELECT new_ids FROM n) + (SELECT count(*) FROM o WHERE id IS NULL) AS BIGINT) AS inserted,
       CAST((SELECT count(*) FROM o) - (SELECT new_ids FROM n) - (SELECT count(*) FROM o WHERE id IS NULL) AS BIGINT) AS skipped,
       CAST((SELECT count(*) FROM c WHERE status IN ('invalid_json', 'not_object')) AS BIGINT) AS bad
