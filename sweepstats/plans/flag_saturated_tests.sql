-- Each run's stop rule (a less-than or greater-than node over the ratio and a
-- number) applied to total producer MB/s over requested throughput.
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
), stream_params AS (
  SELECT run_id, log_stream,
    max(CASE WHEN axis = 'num_producers' THEN TRY_CAST(CAST(v AS VARCHAR) AS BIGINT) END) AS num_producers,
    max(CASE WHEN axis = 'cluster_throughput_mb_per_sec' THEN TRY_CAST(CAST(v AS VARCHAR) AS BIGINT) END) AS throughput_mb
  FROM vals GROUP BY run_id, log_group, log_stream
), counts AS (
  SELECT j.run_id, j.test_id, max(sp.num_producers) AS num_producers, max(sp.throughput_mb) AS throughput_mb
  FROM jobs j JOIN stream_params sp ON sp.run_id = j.run_id AND sp.log_stream = j.log_stream
  WHERE j.job_kind = 'performance' AND j.log_stream IS NOT NULL
  GROUP BY j.run_id, j.test_id
  HAVING max(sp.num_producers) IS NOT NULL
), pj AS (
  SELECT DISTINCT j.run_id, j.test_id, j.array_index, r.log_group, j.log_stream
  FROM jobs j JOIN counts c ON c.run_id = j.run_id AND c.test_id = j.test_id
  JOIN runs r ON r.run_id = j.run_id
  WHERE j.job_kind = 'performance' AND j.attempt = 0 AND j.log_stream IS NOT NULL
    AND j.array_index < c.num_producers
), env_lines AS (
  SELECT DISTINCT log_group, log_stream, line_no, regexp_replace(message, '\s+$', '') AS txt
  FROM log_events WHERE contains(message, '"producer"')
), env AS (
  SELECT log_group, log_stream, line_no,
    CASE WHEN regexp_matches(json_extract_string(txt, '$.error_count'), '^-?\d+$')
         THEN CAST(json_extract_string(txt, '$.error_count') AS BIGINT) END AS error_count,
    TRY_CAST(regexp_extract(json_extract_string(txt, '$.test_summary'), '(\d+(?:\.\d+)?) MB/sec', 1) AS DOUBLE) AS mb
  FROM env_lines
  WHERE CASE WHEN starts_with(txt, '{') AND json_valid(txt)
             THEN json_type(txt) = 'OBJECT' AND json_extract_string(txt, '$.type') = 'producer'
                  AND json_extract_string(txt, '$.test_summary') IS NOT NULL
                  AND json_extract_string(txt, '$.error_count') IS NOT NULL
             ELSE false END
), per_test AS (
  SELECT pj.run_id, pj.test_id, count(*) AS num_envelopes, sum(env.error_count) AS error_count_sum,
         sum(env.mb) AS mb_sec_sum, min(env.mb) AS mb_sec_min
  FROM (SELECT DISTINCT pj.run_id, pj.test_id, env.* FROM env JOIN pj USING (log_group, log_stream)) env
  JOIN (SELECT DISTINCT run_id, test_id FROM pj) pj USING (run_id, test_id)
  GROUP BY pj.run_id, pj.test_id
), totals AS (
  SELECT c.run_id, c.test_id, c.throughput_mb, c.num_producers,
         coalesce(t.num_envelopes, 0) AS num_envelopes, CAST(t.error_count_sum AS BIGINT) AS error_count_sum,
         t.mb_sec_sum, t.mb_sec_min, coalesce(t.num_envelopes, 0) >= c.num_producers AS is_complete
  FROM counts c LEFT JOIN per_test t USING (run_id, test_id)
  WHERE EXISTS (SELECT 1 FROM pj WHERE pj.run_id = c.run_id AND pj.test_id = c.test_id)
), rules AS (
  SELECT run_id, json_extract(spec_json, '$.test_specification.skip_remaining_throughput') AS rule
  FROM executions
), r0 AS (
  SELECT t.*, CASE WHEN t.is_complete AND t.throughput_mb > 0 THEN t.mb_sec_sum / t.throughput_mb END AS ratio,
         rules.rule, json_keys(rules.rule)[1] AS op
  FROM totals t LEFT JOIN rules USING (run_id)
), r AS (
  SELECT *, json_extract_string(rule, '$."' || op || '"[0]') AS a,
            json_extract_string(rule, '$."' || op || '"[1]') AS b
  FROM r0
), v AS (
  SELECT *,
    CASE WHEN a = 'sent_div_requested_mb_per_sec' THEN ratio ELSE TRY_CAST(a AS DOUBLE) END AS av,
    CASE WHEN b = 'sent_div_requested_mb_per_sec' THEN ratio ELSE TRY_CAST(b AS DOUBLE) END AS bv
  FROM r
)
SELECT run_id, test_id, throughput_mb, ratio,
  CASE WHEN rule IS NULL THEN false
       WHEN ratio IS NULL THEN NULL
       WHEN op = 'less-than' THEN av < bv
       WHEN op = 'greater-than' THEN av > bv END AS tripped
FROM v
