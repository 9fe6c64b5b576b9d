-- Base features of stored alerts that have no feature row.
WITH e AS (
  SELECT *, translate(rule_description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS d,
         regexp_extract(dstport, '^[0-9]+') AS digits
  FROM alert_events
  WHERE _id IS NOT NULL AND _id NOT IN (SELECT id FROM feature_rows WHERE id IS NOT NULL)
)
SELECT _id AS id, COALESCE(rule_level, 0) AS rule_level,
       CASE WHEN dstport IS NULL OR dstport = '' THEN NULL WHEN digits = '' THEN 0 ELSE TRY_CAST(digits AS INTEGER) END AS dst_port,
       CASE WHEN COALESCE(list_bool_or(list_transform(rule_groups, lambda g: contains(translate(g, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'suricata'))), false)
              OR COALESCE(contains(translate(location, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '/suricata/'), false) THEN 1 ELSE 0 END AS is_suricata,
       CASE WHEN COALESCE(contains(d, 'ssh') OR starts_with(d, 'pam:') OR dstport = '22', false) THEN 1 ELSE 0 END AS is_ssh,
       CASE WHEN COALESCE(contains(d, 'nmap'), false) THEN 1 ELSE 0 END AS is_nmap,
       CASE WHEN COALESCE(contains(d, 'malware'), false) THEN 1 ELSE 0 END AS kw_malware,
       CASE WHEN COALESCE(contains(d, 'exploit'), false) THEN 1 ELSE 0 END AS kw_exploit,
       CASE WHEN COALESCE(contains(d, 'brute'), false) THEN 1 ELSE 0 END AS kw_brute,
       CASE WHEN COALESCE(contains(d, 'ransom'), false) THEN 1 ELSE 0 END AS kw_ransom,
       CASE WHEN COALESCE(contains(d, 'shellcode'), false) THEN 1 ELSE 0 END AS kw_shellcode,
       CASE translate(proto, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            WHEN 'tcp' THEN 1 WHEN 'udp' THEN 2 WHEN 'icmp' THEN 3 WHEN 'http' THEN 4 ELSE 0 END AS proto_code,
       CASE WHEN regexp_matches(substr(timestamp, 12, 2), '^[0-9]{2}$') THEN CAST(substr(timestamp, 12, 2) AS INTEGER) END AS hour,
       CASE WHEN COALESCE(starts_with(srcip, '10.') OR starts_with(srcip, '192.168.') OR regexp_matches(srcip, '^172\.(1[6-9]|2[0-9]|3[01])\.'), false) THEN 1 ELSE 0 END AS src_private,
       CASE WHEN COALESCE(starts_with(dstip, '10.') OR starts_with(dstip, '192.168.') OR regexp_matches(dstip, '^172\.(1[6-9]|2[0-9]|3[01])\.'), false) THEN 1 ELSE 0 END AS dst_private
FROM e
