-- Every job stream with result lines that yields no producer or consumer result,
-- with the first reason that applies.
WITH runs AS (
  SELECT r.run_id, g.log_group, date_trunc('second', r.start_ts) AS lo, date_trunc('second', r.stop_ts) AS hi,
         r.spec_json
  FROM executions r
  JOIN (SELECT DISTINCT stack_name, output_value AS log_group FROM stack_outputs
        WHERE output_key = 'LogGroupName') g
    ON g.stack_name = split_part(string_split(r.execution_arn, ':')[-2], '-main', 1)
  WHERE r.execution_arn IS NOT NULL
), scan AS (
  SELECT DISTINCT r.run_id, l.log_group, l.log_stream, l.line_no, l.ts, l.message
  FROM log_events l JOIN runs r ON l.log_group = r.log_group
   AND r.lo <= l.ts AND (r.hi IS NULL OR l.ts <= r.hi)
), kept AS (
  SELECT * FROM (SELECT *, CASE WHEN contains(message, 'kafka-producer-perf-test.sh --topic') THEN 'producer_command'
              WHEN contains(message, 'kafka-consumer-perf-test.sh --topic') THEN 'consumer_command'
              WHEN regexp_matches(message, '(?s)^\d+ records sent.*99\.9th') THEN 'producer_summary'
              WHEN regexp_matches(message, 'consumer-fetch-manager-metrics:(records-consumed-total|records-consumed-rate|bytes-consumed-total|bytes-consumed-rate|records-lag-max):\{\S+\}')
              THEN 'consumer_metric' END AS line_kind FROM scan) WHERE line_kind IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, log_group, log_stream ORDER BY ts, line_no) AS rn
  FROM kept
), streams AS (
  SELECT run_id, log_group, log_stream,
    arg_min(line_kind, rn) AS first_kind, arg_min(message, rn) AS command, count(*) AS n,
    arg_max(message, rn) FILTER (WHERE line_kind = 'producer_summary') AS summary,
    count(DISTINCT regexp_extract(message, 'consumer-fetch-manager-metrics:(records-consumed-total|records-consumed-rate|bytes-consumed-total|bytes-consumed-rate|records-lag-max):\{', 1)) FILTER (WHERE line_kind = 'consumer_metric') AS n_metrics
  FROM ranked GROUP BY run_id, log_group, log_stream
), tests AS (
  SELECT *, regexp_extract(command, '--topic (\S+)', 1) AS topic,
         regexp_matches(regexp_extract(command, '--topic (\S+)', 1),
                        '^test-id-\d+--throughput-series-id-\d+(--.+-\d+)+$')
         AND NOT regexp_matches(regexp_extract(command, '--topic (\S+)', 1),
                                '^test-id-\d+--throughput-series-id-\d+--depletion$') AS is_test
  FROM streams
), parts AS (
  SELECT t.run_id, t.log_group, t.log_stream,
         regexp_extract(p, '^(.*)-\d+$', 1) AS key, CAST(regexp_extract(p, '-(\d+)$', 1) AS BIGINT) AS idx
  FROM tests t, unnest(string_split(regexp_extract(t.topic, '^test-id-\d+--throughput-series-id-\d+--(.*)$', 1), '--')) AS u(p)
  WHERE t.is_test
), params AS (
  SELECT run_id, json_extract(CAST(spec_json AS JSON), '$.test_specification.parameters') AS p
  FROM runs WHERE json_valid(spec_json)
), axes AS (
  SELECT run_id, axis, left(regexp_replace(axis, '[^A-Za-z0-9-]', '-', 'g'), 15) AS key,
         json_extract(p, '$."' || axis || '"') AS list
  FROM (SELECT run_id, p, unnest(json_keys(p)) AS axis FROM params)
), res AS (
  SELECT t.run_id, t.log_group, t.log_stream,
         bool_and(pa.idx IS NOT NULL AND json_extract(a.list, '$[' || pa.idx || ']') IS NOT NULL) AS all_resolved
  FROM tests t JOIN axes a ON a.run_id = t.run_id
  LEFT JOIN parts pa ON pa.run_id = t.run_id AND pa.log_group = t.log_group
   AND pa.log_stream = t.log_stream AND pa.key = a.key
  WHERE t.is_test
  GROUP BY t.run_id, t.log_group, t.log_stream
), r AS (
  SELECT t.*, coalesce(res.all_resolved, false) AS resolved,
    CASE WHEN t.first_kind NOT IN ('producer_command', 'consumer_command') THEN 'no_command_first'
         WHEN t.n < 2 THEN 'command_only'
         WHEN NOT t.is_test THEN 'not_a_test'
         WHEN NOT coalesce(res.all_resolved, false) THEN 'unresolved_params'
         WHEN t.first_kind = 'producer_command'
              AND NOT coalesce(regexp_matches(t.summary, '^(\d+) records sent, (\d+(?:\.\d+)?) records/sec \((\d+(?:\.\d+)?) MB/sec\), (\d+(?:\.\d+)?) ?ms avg latency, (\d+(?:\.\d+)?) ?ms max latency, (\d+(?:\.\d+)?) ?ms 50th, (\d+(?:\.\d+)?) ?ms 95th, (\d+(?:\.\d+)?) ?ms 99th, (\d+(?:\.\d+)?) ?ms 99\.9th'), false) THEN 'no_summary'
         WHEN t.first_kind = 'consumer_command' AND t.n_metrics < 5 THEN 'missing_metric' END AS reason
  FROM tests t LEFT JOIN res USING (run_id, log_group, log_stream)
)
SELECT run_id, log_group, log_stream, reason FROM r WHERE reason IS NOT NULL
