-- Feature rows joined to labels, leaky and id-like columns dropped.
SELECT f.id, f.rule_level, f.dst_port, f.is_suricata, f.is_ssh, f.kw_malware, f.kw_exploit, f.kw_brute, f.kw_ransom,
       f.kw_shellcode, f.proto_code, f.hour, f.src_hourly_count, f.src_distinct_dstport_hour, f.pair_hourly_count,
       l.is_important
FROM feature_rows f JOIN alert_labels l ON CAST(l.id AS VARCHAR) = f.id
