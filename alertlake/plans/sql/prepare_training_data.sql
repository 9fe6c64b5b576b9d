-- Labelled alerts with gaps filled and categories coded by what the earliest 80% of them hold.
WITH joined AS (
  SELECT f.*, l.is_important, e.timestamp, e.agent_name, e.decoder_name, e.proto
  FROM feature_rows f JOIN alert_labels l ON l.id = f.id JOIN alert_events e ON e._id = f.id
), placed AS (
  SELECT *, row_number() OVER (ORDER BY timestamp NULLS LAST, id) AS place, rank() OVER (ORDER BY timestamp NULLS LAST, id) AS first_place,
         count(*) OVER () AS n
  FROM joined
), rows AS (
  SELECT *, CASE WHEN first_place <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS split FROM placed
), train AS (SELECT * FROM rows WHERE split = 'train'
), texts AS (
  SELECT unnest(['agent_name', 'decoder_name', 'proto']) AS feature, unnest([agent_name, decoder_name, proto]) AS value FROM train
), counts AS (SELECT feature, value, count(*) AS n FROM texts WHERE value IS NOT NULL GROUP BY ALL
), codes AS (
  SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS code,
         row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) AS frequency
  FROM counts
)
SELECT id, split, is_important,
       COALESCE(rule_level, (SELECT median(rule_level) FROM train), 0)::DOUBLE AS rule_level,
       COALESCE(dst_port, (SELECT median(dst_port) FROM train), 0)::DOUBLE AS dst_port,
       COALESCE(is_suricata, (SELECT median(is_suricata) FROM train), 0)::DOUBLE AS is_suricata,
       COALESCE(is_ssh, (SELECT median(is_ssh) FROM train), 0)::DOUBLE AS is_ssh,
       COALESCE(kw_malware, (SELECT median(kw_malware) FROM train), 0)::DOUBLE AS kw_malware,
       COALESCE(kw_exploit, (SELECT median(kw_exploit) FROM train), 0)::DOUBLE AS kw_exploit,
       COALESCE(kw_brute, (SELECT median(kw_brute) FROM train), 0)::DOUBLE AS kw_brute,
       COALESCE(kw_ransom, (SELECT median(kw_ransom) FROM train), 0)::DOUBLE AS kw_ransom,
       COALESCE(kw_shellcode, (SELECT median(kw_shellcode) FROM train), 0)::DOUBLE AS kw_shellcode,
       COALESCE(proto_code, (SELECT median(proto_code) FROM train), 0)::DOUBLE AS proto_code,
       COALESCE(hour, (SELECT median(hour) FROM train), 0)::DOUBLE AS hour,
       COALESCE(src_hourly_count, (SELECT median(src_hourly_count) FROM train), 0)::DOUBLE AS src_hourly_count,
       COALESCE(src_distinct_dstport_hour, (SELECT median(src_distinct_dstport_hour) FROM train), 0)::DOUBLE AS src_distinct_dstport_hour,
       COALESCE(pair_hourly_count, (SELECT median(pair_hourly_count) FROM train), 0)::DOUBLE AS pair_hourly_count,
       COALESCE((SELECT code FROM codes WHERE feature = 'agent_name' AND CASE WHEN rows.agent_name IS NULL THEN frequency = 1 ELSE value = rows.agent_name END), -1) AS agent_name_code,
       COALESCE((SELECT code FROM codes WHERE feature = 'decoder_name' AND CASE WHEN rows.decoder_name IS NULL THEN frequency = 1 ELSE value = rows.decoder_name END), -1) AS decoder_name_code,
       COALESCE((SELECT code FROM codes WHERE feature = 'proto' AND CASE WHEN rows.proto IS NULL THEN frequency = 1 ELSE value = rows.proto END), -1) AS proto_value_code
FROM rows
