-- Consumer-group count of each local test by test id range (1-9: 0, 10-18: 1, 19-27: 2, else 0).
WITH s AS (
WITH p AS (
WITH l AS (
  SELECT DISTINCT run_dir, flavor, file_name, line_no, regexp_replace(message, '\r$', '') AS message
  FROM log_lines
  WHERE regexp_matches(file_name, '^test-\d+-producer-\d+\.log$')
), k AS (
  SELECT *,
    regexp_matches(message, '(\d+) records sent,\s*([\d.]+) records/sec \(([\d.]+) MB/sec\),\s*([\d.]+) ms avg latency,\s*([\d.]+) ms max latency') AS is_full,
    regexp_matches(message, '(\d+) records sent,\s*([\d.]+) records/sec \(([\d.]+) MB/sec\)') AS is_rates
  FROM l
), f AS (
  SELECT run_dir, flavor, file_name,
         arg_min(message, line_no) FILTER (WHERE is_full) AS full_line,
         arg_max(message, line_no) FILTER (WHERE is_rates AND NOT is_full) AS rate_line
  FROM k GROUP BY ALL
), c AS (
  SELECT *, coalesce(full_line, rate_line) AS line FROM f
  WHERE full_line IS NOT NULL OR rate_line IS NOT NULL
)
SELECT run_dir, flavor, file_name,
  CAST(regexp_extract(file_name, '^test-(\d+)-', 1) AS BIGINT) AS test_id,
  CAST(regexp_extract(file_name, '-producer-(\d+)\.log$', 1) AS BIGINT) AS producer_index,
  TRY_CAST(regexp_extract(line, '(\d+) records sent,\s*([\d.]+) records/sec \(([\d.]+) MB/sec\)', 1) AS BIGINT) AS records_sent,
  TRY_CAST(regexp_extract(line, '(\d+) records sent,\s*([\d.]+) records/sec \(([\d.]+) MB/sec\)', 2) AS DOUBLE) AS records_per_sec,
  TRY_CAST(regexp_extract(line, '(\d+) records sent,\s*([\d.]+) records/sec \(([\d.]+) MB/sec\)', 3) AS DOUBLE) AS mb_per_sec,
  CASE WHEN full_line IS NOT NULL THEN TRY_CAST(regexp_extract(line, '([\d.]+) ms avg latency', 1) AS DOUBLE) END AS avg_latency_ms,
  CASE WHEN full_line IS NOT NULL THEN TRY_CAST(regexp_extract(line, '([\d.]+) ms max latency', 1) AS DOUBLE) END AS max_latency_ms,
  CASE WHEN full_line IS NOT NULL AND regexp_matches(line, '([\d.]+) ?ms 50th') THEN TRY_CAST(regexp_extract(line, '([\d.]+) ?ms 50th', 1) AS DOUBLE) END AS latency_ms_p50,
  CASE WHEN full_line IS NOT NULL AND regexp_matches(line, '([\d.]+) ?ms 95th') THEN TRY_CAST(regexp_extract(line, '([\d.]+) ?ms 95th', 1) AS DOUBLE) END AS latency_ms_p95,
  CASE WHEN full_line IS NOT NULL AND regexp_matches(line, '([\d.]+) ?ms 99th') THEN TRY_CAST(regexp_extract(line, '([\d.]+) ?ms 99th', 1) AS DOUBLE) END AS latency_ms_p99,
  CASE WHEN full_line IS NOT NULL AND regexp_matches(line, '([\d.]+) ?ms 99\.9th') THEN TRY_CAST(regexp_extract(line, '([\d.]+) ?ms 99\.9th', 1) AS DOUBLE) END AS latency_ms_p999
FROM c
), c AS (
WITH l AS (
  SELECT DISTINCT run_dir, flavor, file_name, line_no, regexp_replace(message, '\r$', '') AS message
  FROM log_lines
  WHERE regexp_matches(file_name, '^test-\d+-consumer-\d+-\d+\.log$')
), f AS (
  SELECT run_dir, flavor, file_name,
    arg_min(message, line_no) FILTER (WHERE regexp_matches(message, '(\d+(?:\.\d+)?) records/sec \((\d+(?:\.\d+)?) MB/sec\)')) AS rate_line,
    arg_min(message, line_no) FILTER (WHERE regexp_matches(message, 'start\.ms=\d+') AND regexp_matches(message, 'end\.ms=\d+')) AS time_line
  FROM l GROUP BY ALL
)
SELECT run_dir, flavor, file_name,
  CAST(regexp_extract(file_name, '^test-(\d+)-', 1) AS BIGINT) AS test_id,
  CAST(regexp_extract(file_name, '-consumer-(\d+)-\d+\.log$', 1) AS BIGINT) AS consumer_group,
  CAST(regexp_extract(file_name, '-consumer-\d+-(\d+)\.log$', 1) AS BIGINT) AS consumer_index,
  CAST(regexp_extract(rate_line, '(\d+(?:\.\d+)?) records/sec \((\d+(?:\.\d+)?) MB/sec\)', 1) AS DOUBLE) AS records_per_sec,
  CAST(regexp_extract(rate_line, '(\d+(?:\.\d+)?) records/sec \((\d+(?:\.\d+)?) MB/sec\)', 2) AS DOUBLE) AS mb_per_sec,
  CAST(regexp_extract(time_line, 'end\.ms=(\d+)', 1) AS BIGINT)
    - CAST(regexp_extract(time_line, 'start\.ms=(\d+)', 1) AS BIGINT) AS duration_ms
FROM f
WHERE rate_line IS NOT NULL OR time_line IS NOT NULL
), pa AS (
  SELECT run_dir, test_id, any_value(flavor) AS flavor, count(*) AS num_producers,
         CAST(sum(records_sent) AS BIGINT) AS total_records_sent,
         avg(records_per_sec) AS avg_records_per_sec, sum(mb_per_sec) AS total_mb_per_sec,
         avg(mb_per_sec) AS avg_mb_per_sec,
         coalesce(avg(latency_ms_p50), 0) AS avg_latency_ms_p50,
         coalesce(avg(latency_ms_p95), 0) AS avg_latency_ms_p95,
         coalesce(avg(latency_ms_p99), 0) AS avg_latency_ms_p99,
         coalesce(avg(latency_ms_p999), 0) AS avg_latency_ms_p999,
         max(coalesce(max_latency_ms, 0)) AS max_latency_ms
  FROM p GROUP BY run_dir, test_id
), ca AS (
  SELECT run_dir, test_id, count(*) AS num_consumers,
         sum(coalesce(mb_per_sec, 0)) AS consumer_total_mb_per_sec,
         avg(coalesce(mb_per_sec, 0)) AS consumer_avg_mb_per_sec
  FROM c GROUP BY run_dir, test_id
)
SELECT pa.run_dir, flavor, pa.test_id, num_producers, coalesce(num_consumers, 0) AS num_consumers,
       total_records_sent, avg_records_per_sec, total_mb_per_sec, avg_mb_per_sec,
       avg_latency_ms_p50, avg_latency_ms_p95, avg_latency_ms_p99, avg_latency_ms_p999,
       max_latency_ms, consumer_total_mb_per_sec, consumer_avg_mb_per_sec
FROM pa LEFT JOIN ca ON pa.run_dir = ca.run_dir AND pa.test_id = ca.test_id
)
SELECT run_dir, test_id,
       CAST(CASE WHEN test_id BETWEEN 1 AND 9 THEN 0 WHEN test_id BETWEEN 10 AND 18 THEN 1
                 WHEN test_id BETWEEN 19 AND 27 THEN 2 ELSE 0 END AS BIGINT) AS consumer_groups
FROM s
