-- Stored features in the newest rf run's feature order; nulls and absent columns are 0.
WITH n AS (
  SELECT json_extract_string(features_json, '$[*]') AS names FROM model_metrics
  WHERE model = 'rf' ORDER BY trained_at DESC NULLS LAST LIMIT 1
)
SELECT f.id, list_transform(n.names, lambda x: COALESCE(CASE x WHEN 'rule_level' THEN CAST(f.rule_level AS DOUBLE) WHEN 'dst_port' THEN CAST(f.dst_port AS DOUBLE) WHEN 'is_suricata' THEN CAST(f.is_suricata AS DOUBLE) WHEN 'is_ssh' THEN CAST(f.is_ssh AS DOUBLE) WHEN 'is_nmap' THEN CAST(f.is_nmap AS DOUBLE) WHEN 'kw_malware' THEN CAST(f.kw_malware AS DOUBLE) WHEN 'kw_exploit' THEN CAST(f.kw_exploit AS DOUBLE) WHEN 'kw_brute' THEN CAST(f.kw_brute AS DOUBLE) WHEN 'kw_ransom' THEN CAST(f.kw_ransom AS DOUBLE) WHEN 'kw_shellcode' THEN CAST(f.kw_shellcode AS DOUBLE) WHEN 'proto_code' THEN CAST(f.proto_code AS DOUBLE) WHEN 'hour' THEN CAST(f.hour AS DOUBLE) WHEN 'src_private' THEN CAST(f.src_private AS DOUBLE) WHEN 'dst_private' THEN CAST(f.dst_private AS DOUBLE) WHEN 'src_hourly_count' THEN CAST(f.src_hourly_count AS DOUBLE) WHEN 'src_distinct_dstport_hour' THEN CAST(f.src_distinct_dstport_hour AS DOUBLE) WHEN 'pair_hourly_count' THEN CAST(f.pair_hourly_count AS DOUBLE) END, 0.0)) AS features
FROM feature_rows f, n
