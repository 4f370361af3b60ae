-- Per cluster and configuration: mean p50 and p99 producer latency against
-- requested throughput, and the slowest producer's rate over its share.
WITH runs AS (
  SELECT run_id, start_ts, stop_ts, spec_json,
         split_part(string_split(execution_arn, ':')[-2], '-main', 1) AS stack_name
  FROM executions WHERE execution_arn IS NOT NULL
), groups AS (
  SELECT DISTINCT stack_name, output_value AS log_group
  FROM stack_outputs WHERE output_key = 'LogGroupName'
), lines AS (
  SELECT DISTINCT log_group, log_stream, ts, line_no, message FROM log_events
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY log_group, log_stream ORDER BY ts, line_no) AS rn
  FROM lines
), firsts AS (
  SELECT log_group, log_stream, message AS command, ts AS start_ts
  FROM ranked
  WHERE rn = 1 AND contains(message, 'kafka-producer-perf-test.sh')
    AND regexp_matches(message, '--topic test-id-\d+--throughput-series-id-\d+--')
), summaries AS (
  SELECT log_group, log_stream, message,
         row_number() OVER (PARTITION BY log_group, log_stream ORDER BY ts DESC, line_no DESC) AS rn
  FROM lines
  WHERE regexp_matches(message, '^(\d+) records sent, (\d+(?:\.\d+)?) records/sec \((\d+(?:\.\d+)?) MB/sec\), (\d+(?:\.\d+)?) ?ms avg latency, (\d+(?:\.\d+)?) ?ms max latency, (\d+(?:\.\d+)?) ?ms 50th, (\d+(?:\.\d+)?) ?ms 95th, (\d+(?:\.\d+)?) ?ms 99th, (\d+(?:\.\d+)?) ?ms 99\.9th')
), streams AS (
  SELECT f.*, s.message AS summary
  FROM firsts f JOIN summaries s USING (log_group, log_stream)
  WHERE s.rn = 1
), matched AS (
  SELECT st.*, r.run_id, r.stack_name
  FROM streams st
  JOIN groups g ON st.log_group = g.log_group
  JOIN runs r ON r.stack_name = g.stack_name AND r.start_ts <= st.start_ts
             AND (r.stop_ts IS NULL OR st.start_ts <= r.stop_ts)
), tests AS (
  SELECT *, regexp_extract(regexp_extract(command, '--topic (\S+)', 1),
                           '^test-id-\d+--throughput-series-id-\d+--(.*)$', 1) AS rest
  FROM matched
  WHERE regexp_matches(regexp_extract(command, '--topic (\S+)', 1),
                       '^test-id-\d+--throughput-series-id-\d+(--.+-\d+)+$')
), parts AS (
  SELECT t.log_group, t.log_stream, t.run_id,
         regexp_extract(p, '^(.*)-\d+$', 1) AS key,
         CAST(regexp_extract(p, '-(\d+)$', 1) AS BIGINT) AS idx
  FROM tests t, unnest(string_split(t.rest, '--')) AS u(p)
), params AS (
  SELECT run_id, json_extract(CAST(spec_json AS JSON), '$.test_specification.parameters') AS p
  FROM runs WHERE json_valid(spec_json)
), axes AS (
  SELECT run_id, axis, left(regexp_replace(axis, '[^A-Za-z0-9-]', '-', 'g'), 15) AS key,
         json_extract(p, '$."' || axis || '"') AS list
  FROM (SELECT run_id, p, unnest(json_keys(p)) AS axis FROM params)
), vals AS (
  SELECT pa.log_group, pa.log_stream, pa.run_id, a.axis,
         json_extract(a.list, '$[' || pa.idx || ']') AS v
  FROM parts pa JOIN axes a ON a.run_id = pa.run_id AND a.key = pa.key
), per_stream AS (
  SELECT t.stack_name, t.summary,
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
  FROM tests t LEFT JOIN vals USING (log_group, log_stream, run_id)
  GROUP BY t.log_group, t.log_stream, t.run_id, t.stack_name, t.summary
), stats AS (
  SELECT *,
    CAST(regexp_extract(summary, '(\d+(?:\.\d+)?) ?ms 50th', 1) AS DOUBLE) AS p50,
    CAST(regexp_extract(summary, '(\d+(?:\.\d+)?) ?ms 99th', 1) AS DOUBLE) AS p99,
    CAST(regexp_extract(summary, '\((\d+(?:\.\d+)?) MB/sec\)', 1) AS DOUBLE) AS mb
  FROM per_stream
)
SELECT stack_name AS cluster_name, throughput_mb, num_producers, num_groups, group_size,
       producer_props, consumer_props, num_partitions, record_size_byte, replication_factor,
       duration_sec,
       avg(p50) AS latency_p50_mean, avg(p99) AS latency_p99_mean, min(mb) AS sent_mb_sec_min,
       min(mb) / (throughput_mb / num_producers) AS sent_div_requested,
       count(*) AS num_streams
FROM stats
GROUP BY stack_name, throughput_mb, num_producers, num_groups, group_size, producer_props,
         consumer_props, num_partitions, record_size_byte, replication_factor, duration_sec
