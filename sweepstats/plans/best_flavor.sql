-- The flavor with the highest max MB/s (ties to the smaller) and overall p50/p99.
WITH r AS (
WITH d AS (
  SELECT path,
         CASE WHEN regexp_matches(split_part(path, '/', -1), '^(.*)-results\.json$')
              THEN regexp_extract(split_part(path, '/', -1), '^(.*)-results\.json$', 1) END AS flavor,
         CAST(content AS JSON) AS doc
  FROM result_docs
  WHERE json_valid(content) AND json_type(CAST(content AS JSON)) = 'ARRAY'
), e AS (
  SELECT path, flavor, CAST(pos AS INTEGER) AS pos, json_extract(doc, '$[' || pos || ']') AS v
  FROM d, range(CAST(json_array_length(doc) AS BIGINT)) AS t(pos)
)
SELECT path, pos, flavor,
  CAST(json_extract(v, '$.test_id') AS BIGINT) AS test_id,
  CASE WHEN json_type(v, '$.num_producers') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(CAST(json_extract(v, '$.num_producers') AS DOUBLE) AS BIGINT) END AS num_producers,
  CASE WHEN json_type(v, '$.num_consumers') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(CAST(json_extract(v, '$.num_consumers') AS DOUBLE) AS BIGINT) END AS num_consumers,
  CASE WHEN json_type(v, '$.total_records_sent') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(CAST(json_extract(v, '$.total_records_sent') AS DOUBLE) AS BIGINT) END AS total_records_sent,
  CASE WHEN json_type(v, '$.avg_records_per_sec') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.avg_records_per_sec') AS DOUBLE) END AS avg_records_per_sec,
  CASE WHEN json_type(v, '$.total_mb_per_sec') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.total_mb_per_sec') AS DOUBLE) END AS total_mb_per_sec,
  CASE WHEN json_type(v, '$.avg_mb_per_sec') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.avg_mb_per_sec') AS DOUBLE) END AS avg_mb_per_sec,
  CASE WHEN json_type(v, '$.avg_latency_ms_p50') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.avg_latency_ms_p50') AS DOUBLE) END AS avg_latency_ms_p50,
  CASE WHEN json_type(v, '$.avg_latency_ms_p99') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.avg_latency_ms_p99') AS DOUBLE) END AS avg_latency_ms_p99,
  CASE WHEN json_type(v, '$.max_latency_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.max_latency_ms') AS DOUBLE) END AS max_latency_ms,
  CASE WHEN json_type(v, '$.producer_success_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.producer_success_rate') AS DOUBLE) END AS producer_success_rate,
  CASE WHEN json_type(v, '$.consumer_total_mb_per_sec') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.consumer_total_mb_per_sec') AS DOUBLE) END AS consumer_total_mb_per_sec,
  CASE WHEN json_type(v, '$.consumer_success_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.consumer_success_rate') AS DOUBLE) END AS consumer_success_rate
FROM e
WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.test_id') IN ('BIGINT', 'UBIGINT')
), j AS (
  SELECT r.*, k.flavor_rank FROM r JOIN (VALUES ('small', 0, 1, 3, 12, 1), ('medium', 1, 2, 6, 24, 2), ('large', 2, 4, 12, 48, 3), ('xlarge', 3, 8, 18, 72, 3)) AS k(flavor, flavor_rank, size_factor, producers, partitions, replication) ON r.flavor = k.flavor
), per AS (
  SELECT flavor, flavor_rank, max(total_mb_per_sec) AS m FROM j GROUP BY flavor, flavor_rank
), best AS (
  SELECT flavor FROM per WHERE m IS NOT NULL ORDER BY m DESC, flavor_rank ASC LIMIT 1
)
SELECT (SELECT flavor FROM best) AS best_flavor, max(total_mb_per_sec) AS best_max_mb,
       min(avg_latency_ms_p50) AS p50_min, max(avg_latency_ms_p50) AS p50_max,
       avg(avg_latency_ms_p50) AS typical_p50, avg(avg_latency_ms_p99) AS typical_p99
FROM j
HAVING count(*) > 0
