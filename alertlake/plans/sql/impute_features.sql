-- Nulls filled with the median learnt on the labelled feature rows.
WITH tr AS (SELECT f.* FROM feature_rows f JOIN alert_labels l ON CAST(l.id AS VARCHAR) = f.id), m AS (SELECT
  COALESCE(median(CAST(rule_level AS DOUBLE)), 0) AS rule_level,
  COALESCE(median(CAST(dst_port AS DOUBLE)), 0) AS dst_port,
  COALESCE(median(CAST(is_suricata AS DOUBLE)), 0) AS is_suricata,
  COALESCE(median(CAST(is_ssh AS DOUBLE)), 0) AS is_ssh,
  COALESCE(median(CAST(is_nmap AS DOUBLE)), 0) AS is_nmap,
  COALESCE(median(CAST(kw_malware AS DOUBLE)), 0) AS kw_malware,
  COALESCE(median(CAST(kw_exploit AS DOUBLE)), 0) AS kw_exploit,
  COALESCE(median(CAST(kw_brute AS DOUBLE)), 0) AS kw_brute,
  COALESCE(median(CAST(kw_ransom AS DOUBLE)), 0) AS kw_ransom,
  COALESCE(median(CAST(kw_shellcode AS DOUBLE)), 0) AS kw_shellcode,
  COALESCE(median(CAST(proto_code AS DOUBLE)), 0) AS proto_code,
  COALESCE(median(CAST(hour AS DOUBLE)), 0) AS hour,
  COALESCE(median(CAST(src_private AS DOUBLE)), 0) AS src_private,
  COALESCE(median(CAST(dst_private AS DOUBLE)), 0) AS dst_private,
  COALESCE(median(CAST(src_hourly_count AS DOUBLE)), 0) AS src_hourly_count,
  COALESCE(median(CAST(src_distinct_dstport_hour AS DOUBLE)), 0) AS src_distinct_dstport_hour,
  COALESCE(median(CAST(pair_hourly_count AS DOUBLE)), 0) AS pair_hourly_count
  FROM tr)
SELECT f.id,
       COALESCE(CAST(f.rule_level AS DOUBLE), m.rule_level) AS rule_level,
       COALESCE(CAST(f.dst_port AS DOUBLE), m.dst_port) AS dst_port,
       COALESCE(CAST(f.is_suricata AS DOUBLE), m.is_suricata) AS is_suricata,
       COALESCE(CAST(f.is_ssh AS DOUBLE), m.is_ssh) AS is_ssh,
       COALESCE(CAST(f.is_nmap AS DOUBLE), m.is_nmap) AS is_nmap,
       COALESCE(CAST(f.kw_malware AS DOUBLE), m.kw_malware) AS kw_malware,
       COALESCE(CAST(f.kw_exploit AS DOUBLE), m.kw_exploit) AS kw_exploit,
       COALESCE(CAST(f.kw_brute AS DOUBLE), m.kw_brute) AS kw_brute,
       COALESCE(CAST(f.kw_ransom AS DOUBLE), m.kw_ransom) AS kw_ransom,
       COALESCE(CAST(f.kw_shellcode AS DOUBLE), m.kw_shellcode) AS kw_shellcode,
       COALESCE(CAST(f.proto_code AS DOUBLE), m.proto_code) AS proto_code,
       COALESCE(CAST(f.hour AS DOUBLE), m.hour) AS hour,
       COALESCE(CAST(f.src_private AS DOUBLE), m.src_private) AS src_private,
       COALESCE(CAST(f.dst_private AS DOUBLE), m.dst_private) AS dst_private,
       COALESCE(CAST(f.src_hourly_count AS DOUBLE), m.src_hourly_count) AS src_hourly_count,
       COALESCE(CAST(f.src_distinct_dstport_hour AS DOUBLE), m.src_distinct_dstport_hour) AS src_distinct_dstport_hour,
       COALESCE(CAST(f.pair_hourly_count AS DOUBLE), m.pair_hourly_count) AS pair_hourly_count
FROM feature_rows f, m
