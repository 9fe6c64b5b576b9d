-- Burst counts for every feature row.
WITH e AS (
  SELECT _id, srcip, dstip, substr(timestamp, 1, 13) AS hk,
         CASE WHEN regexp_matches(dstport, '^[+-]?[0-9]+$') THEN TRY_CAST(dstport AS INTEGER) END AS port,
         (srcip IS NOT NULL AND srcip <> '' AND timestamp IS NOT NULL) AS ok
  FROM alert_events
), s AS (
  SELECT srcip, hk, count(*) AS c, count(DISTINCT port) AS d FROM e WHERE ok GROUP BY srcip, hk
), p AS (
  SELECT srcip, dstip, hk, count(*) AS c FROM e WHERE ok AND dstip IS NOT NULL GROUP BY srcip, dstip, hk
), per AS (
  SELECT e._id,
         CASE WHEN e.ok AND e.dstip IS NOT NULL THEN s.c ELSE 0 END AS a,
         CASE WHEN e.ok AND e.dstip IS NOT NULL THEN s.d ELSE 0 END AS b,
         CASE WHEN e.ok AND e.dstip IS NOT NULL THEN p.c ELSE 0 END AS c
  FROM e LEFT JOIN s ON s.srcip = e.srcip AND s.hk = e.hk
         LEFT JOIN p ON p.srcip = e.srcip AND p.dstip = e.dstip AND p.hk = e.hk
), one AS (SELECT _id, max(a) AS a, max(b) AS b, max(c) AS c FROM per GROUP BY _id)
SELECT f.id, CAST(COALESCE(one.a, 0) AS BIGINT) AS src_hourly_count, CAST(COALESCE(one.b, 0) AS BIGINT) AS src_distinct_dstport_hour,
       CAST(COALESCE(one.c, 0) AS BIGINT) AS pair_hourly_count
FROM feature_rows f LEFT JOIN one ON one._id = f.id
