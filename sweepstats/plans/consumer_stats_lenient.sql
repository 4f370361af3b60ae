-- Per consumer log file: first records/sec and MB/sec pair, first start/end duration.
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
