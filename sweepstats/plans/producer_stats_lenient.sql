-- Per producer log file: first line with the five basic fields (and its
-- percentiles), else the last line with only the three rate fields.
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
