-- Per stream, the closing envelope's fields recomputed from raw lines.
WITH l AS (
  SELECT DISTINCT log_group, log_stream, line_no, message FROM log_events
), plain AS (
  SELECT * FROM l
  WHERE NOT CASE WHEN starts_with(message, '{') AND json_valid(message)
                 THEN json_type(message) = 'OBJECT' AND json_extract(message, '$.type') IS NOT NULL
                 ELSE false END
), s AS (
  SELECT log_group, log_stream,
         arg_min(message, line_no) AS first_line,
         arg_max(message, line_no) AS last_line,
         count(*) FILTER (WHERE contains(message, 'TimeoutException')) AS timeouts,
         count(*) FILTER (WHERE contains(message, 'error')) AS errors,
         count(*) FILTER (WHERE contains(message, 'WARNING: Exiting before consuming the expected number of messages')) AS early_exits
  FROM plain GROUP BY log_group, log_stream
), r AS (
  SELECT *, CASE WHEN contains(first_line, 'kafka-producer-perf-test.sh') THEN 'producer'
                 WHEN contains(first_line, 'kafka-consumer-perf-test.sh') THEN 'consumer' END AS role
  FROM s
)
SELECT log_group, log_stream, role,
       CASE WHEN role = 'producer' THEN last_line END AS last_line,
       CASE WHEN role = 'producer' THEN timeouts END AS timeout_count,
       CASE WHEN role = 'producer' THEN errors END AS error_count,
       CASE WHEN role = 'consumer' THEN early_exits END AS early_exit_count
FROM r WHERE role IS NOT NULL
