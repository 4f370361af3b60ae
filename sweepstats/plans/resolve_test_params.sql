-- Parameter values of each test stream from its run's specification, with cluster properties.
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
), tests AS (
  SELECT s.*, regexp_extract(regexp_extract(s.command, '--topic (\S+)', 1),
                             '^test-id-\d+--throughput-series-id-\d+--(.*)$', 1) AS rest
  FROM sessions s
  WHERE regexp_matches(regexp_extract(s.command, '--topic (\S+)', 1),
                       '^test-id-\d+--throughput-series-id-\d+(--.+-\d+)+$')
), parts AS (
  SELECT t.run_id, t.log_group, t.log_stream,
         regexp_extract(p, '^(.*)-\d+$', 1) AS key, CAST(regexp_extract(p, '-(\d+)$', 1) AS BIGINT) AS idx
  FROM tests t, unnest(string_split(t.rest, '--')) AS u(p)
), params AS (
  SELECT run_id, json_extract(CAST(spec_json AS JSON), '$.test_specification.parameters') AS p
  FROM runs WHERE json_valid(spec_json)
), axes AS (
  SELECT run_id, axis, left(regexp_replace(axis, '[^A-Za-z0-9-]', '-', 'g'), 15) AS key,
         json_extract(p, '$."' || axis || '"') AS list
  FROM (SELECT run_id, p, unnest(json_keys(p)) AS axis FROM params)
), vals AS (
  SELECT t.run_id, t.log_group, t.log_stream, a.axis,
         json_extract(a.list, '$[' || pa.idx || ']') AS v
  FROM tests t JOIN axes a ON a.run_id = t.run_id
  LEFT JOIN parts pa ON pa.run_id = t.run_id AND pa.log_group = t.log_group
   AND pa.log_stream = t.log_stream AND pa.key = a.key
), piv AS (
  SELECT t.run_id, t.log_group, t.log_stream,
    TRY_CAST(regexp_extract(regexp_extract(any_value(t.command), '--topic (\S+)', 1), '^test-id-(\d+)--', 1) AS BIGINT) AS test_id,
    TRY_CAST(regexp_extract(regexp_extract(any_value(t.command), '--topic (\S+)', 1), '--throughput-series-id-(\d+)', 1) AS BIGINT) AS series_id,
    max(CASE WHEN axis = 'cluster_throughput_mb_per_sec' THEN TRY_CAST(CAST(v AS VARCHAR) AS BIGINT) END) AS throughput_mb,
    max(CASE WHEN axis = 'num_producers' THEN TRY_CAST(CAST(v AS VARCHAR) AS BIGINT) END) AS num_producers,
    max(CASE WHEN axis = 'consumer_groups' THEN TRY_CAST(json_extract_string(v, '$.num_groups') AS BIGINT) END) AS num_groups,
    max(CASE WHEN axis = 'consumer_groups' THEN TRY_CAST(json_extract_string(v, '$.size') AS BIGINT) END) AS group_size,
    max(CASE WHEN axis = 'client_props' THEN json_extract_string(v, '$.producer') END) AS producer_props,
    max(CASE WHEN axis = 'client_props' THEN json_extract_string(v, '$.consumer') END) AS consumer_props,
    max(CASE WHEN axis = 'num_partitions' THEN TRY_CAST(CAST(v AS VARCHAR) AS BIGINT) END) AS num_partitions,
    max(CASE WHEN axis = 'record_size_byte' THEN TRY_CAST(CAST(v AS VARCHAR) AS BIGINT) END) AS record_size_byte,
    max(CASE WHEN axis = 'replication_factor' THEN TRY_CAST(CAST(v AS VARCHAR) AS BIGINT) END) AS replication_factor,
    max(CASE WHEN axis = 'duration_sec' THEN TRY_CAST(CAST(v AS VARCHAR) AS BIGINT) END) AS duration_sec
  FROM tests t LEFT JOIN vals USING (run_id, log_group, log_stream)
  GROUP BY t.run_id, t.log_group, t.log_stream
), names AS (
  SELECT run_id, s,
         regexp_matches(s, '^(\S+)--(\d+)-([A-Za-z0-9]+)-(\d+)-([tf])-(\d+)(?:-(\d+))?.*$') AS ok
  FROM (SELECT run_id, split_part(string_split(execution_arn, ':')[-2], '-main', 1) AS s FROM executions)
)
SELECT p.*, CASE WHEN n.ok THEN n.s END AS cluster_name,
       CASE WHEN n.ok THEN regexp_extract(n.s, '^(\S+)--(\d+)-([A-Za-z0-9]+)-(\d+)-([tf])-(\d+)(?:-(\d+))?.*$', 3) END AS broker_type,
       CASE WHEN n.ok THEN CAST(regexp_extract(n.s, '^(\S+)--(\d+)-([A-Za-z0-9]+)-(\d+)-([tf])-(\d+)(?:-(\d+))?.*$', 2) AS BIGINT) END AS num_brokers
FROM piv p LEFT JOIN names n USING (run_id)
