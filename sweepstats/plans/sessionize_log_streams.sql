-- One row per run and stream whose first result line is a command and that has more.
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
), sessions AS (
  SELECT f.run_id, f.log_group, f.log_stream,
         CASE f.line_kind WHEN 'producer_command' THEN 'producer' ELSE 'consumer' END AS role,
         f.message AS command, f.ts AS start_ts,
         max(k.ts) AS end_ts, count(*) + 1 AS num_lines
  FROM ranked f JOIN ranked k ON k.run_id = f.run_id AND k.log_group = f.log_group
   AND k.log_stream = f.log_stream AND k.rn > 1
  WHERE f.rn = 1 AND f.line_kind IN ('producer_command', 'consumer_command')
  GROUP BY f.run_id, f.log_group, f.log_stream, f.line_kind, f.message, f.ts
)
SELECT run_id, log_group, log_stream, role, command, start_ts, end_ts, num_lines FROM sessions
