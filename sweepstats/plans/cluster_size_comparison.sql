-- Per cluster: label and size rank, highest sustained and lowest tripping throughput.
WITH summary AS (
WITH cutoff AS (
WITH flags AS (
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
), strides AS (
  SELECT run_id, key, axis,
         CAST(coalesce(product(CASE WHEN json_type(list) = 'ARRAY' THEN json_array_length(list) END)
              OVER (PARTITION BY run_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS BIGINT) AS stride
  FROM (SELECT a.run_id, a.axis, a.key, a.list, list_position(json_keys(pr.p), a.axis) AS pos
        FROM axes a JOIN params pr ON pr.run_id = a.run_id)
), stream_seq AS (
  SELECT t.run_id, t.log_stream,
         CASE WHEN bool_and(pa.idx IS NOT NULL AND json_extract(a.list, '$[' || pa.idx || ']') IS NOT NULL)
              THEN sum(pa.idx * s.stride) END AS seq
  FROM tests t JOIN axes a ON a.run_id = t.run_id
  JOIN strides s ON s.run_id = a.run_id AND s.axis = a.axis
  LEFT JOIN parts pa ON pa.run_id = t.run_id AND pa.log_group = t.log_group
   AND pa.log_stream = t.log_stream AND pa.key = a.key
  GROUP BY t.run_id, t.log_group, t.log_stream
), stream_params AS (
  SELECT run_id, log_stream,
    max(CASE WHEN axis = 'num_producers' THEN TRY_CAST(CAST(v AS VARCHAR) AS BIGINT) END) AS num_producers,
    max(CASE WHEN axis = 'cluster_throughput_mb_per_sec' THEN TRY_CAST(CAST(v AS VARCHAR) AS BIGINT) END) AS throughput_mb
  FROM vals GROUP BY run_id, log_group, log_stream
), counts AS (
  SELECT j.run_id, j.test_id, max(sp.num_producers) AS num_producers, max(sp.throughput_mb) AS throughput_mb,
         max(ss.seq) AS seq
  FROM jobs j JOIN stream_params sp ON sp.run_id = j.run_id AND sp.log_stream = j.log_stream
  JOIN stream_seq ss ON ss.run_id = j.run_id AND ss.log_stream = j.log_stream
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
  SELECT c.run_id, c.test_id, c.throughput_mb, c.num_producers, c.seq,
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
SELECT run_id, test_id, throughput_mb, ratio, seq,
  CASE WHEN rule IS NULL THEN false
       WHEN ratio IS NULL THEN NULL
       WHEN op = 'less-than' THEN av < bv
       WHEN op = 'greater-than' THEN av > bv END AS tripped
FROM v
), plan AS (
WITH specs AS (
  SELECT run_id,
         json_extract(spec_json, '$.test_specification.parameters') AS p,
         json_extract(spec_json, '$.test_specification.skip_remaining_throughput') AS rule
  FROM executions WHERE json_valid(spec_json)
), ok AS (
  SELECT * FROM specs
  WHERE json_type(p) = 'OBJECT'
    AND list_has_all(json_keys(p), ['cluster_throughput_mb_per_sec', 'num_producers',
        'consumer_groups', 'client_props', 'num_partitions', 'record_size_byte',
        'replication_factor', 'duration_sec'])
    AND (rule IS NULL OR (len(json_keys(rule)) = 1
                          AND json_keys(rule)[1] IN ('less-than', 'greater-than')))
), axes AS (
  SELECT run_id, axis, pos, json_extract(p, '$."' || axis || '"') AS list
  FROM (SELECT run_id, p, unnest(json_keys(p)) AS axis,
               generate_subscripts(json_keys(p), 1) AS pos FROM ok)
), sized AS (
  SELECT *, CAST(CASE WHEN json_type(list) = 'ARRAY' THEN json_array_length(list) END AS BIGINT) AS size
  FROM axes
), strided AS (
  SELECT *, CAST(coalesce(product(size) OVER (PARTITION BY run_id ORDER BY pos
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS BIGINT) AS stride
  FROM sized
), runs AS (
  SELECT run_id, CAST(product(size) AS BIGINT) AS n,
         max(CASE WHEN axis = 'cluster_throughput_mb_per_sec' THEN stride * size END) AS block
  FROM strided GROUP BY run_id
  HAVING count(size) = count(*)
), points AS (
  SELECT run_id, block, unnest(range(n)) AS seq FROM runs WHERE n > 0
), vals AS (
  SELECT pt.run_id, pt.seq, pt.block, st.axis,
         json_extract(st.list, '$[' || ((pt.seq // st.stride) % st.size) || ']') AS v
  FROM points pt JOIN strided st ON st.run_id = pt.run_id
), piv AS (
  SELECT run_id, seq, any_value(block) AS block,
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
  FROM vals GROUP BY run_id, seq
), rates AS (
  SELECT *,
    CASE WHEN throughput_mb > 0 THEN (throughput_mb * 1048576) // nullif(num_producers, 0) ELSE -1 END AS producer_throughput,
    CASE WHEN throughput_mb > 0 THEN CASE WHEN group_size = 0 THEN 0
         ELSE (throughput_mb * 1048576) // group_size END ELSE -1 END AS consumer_rate
  FROM piv
)
SELECT run_id, seq, seq // block AS series, throughput_mb, num_producers, num_groups, group_size,
       producer_props, consumer_props, num_partitions, record_size_byte, replication_factor,
       duration_sec, producer_throughput,
       greatest(1, producer_throughput // nullif(record_size_byte, 0)) AS records_per_sec,
       CASE WHEN throughput_mb > 0 THEN producer_throughput * duration_sec // nullif(record_size_byte, 0)
            ELSE 2147483647 END AS num_records_producer,
       CASE WHEN throughput_mb > 0 THEN consumer_rate * duration_sec // nullif(record_size_byte, 0)
            ELSE 2147483647 END AS num_records_consumer,
       num_producers + num_groups * group_size AS num_jobs
FROM rates
), per_seq AS (
  SELECT run_id, seq, bool_or(tripped) AS tripped FROM flags WHERE seq IS NOT NULL GROUP BY ALL
), p AS (
  SELECT pl.run_id, pl.seq, pl.series, pl.throughput_mb, ps.tripped,
         NOT coalesce(bool_or(ps.tripped) OVER (PARTITION BY pl.run_id, pl.series ORDER BY pl.seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS executed
  FROM plan pl LEFT JOIN per_seq ps USING (run_id, seq)
), f AS (
  SELECT *, min(CASE WHEN tripped THEN seq END) OVER (PARTITION BY run_id, series) AS first_trip_seq FROM p
)
SELECT run_id, seq, series, throughput_mb, tripped, executed, first_trip_seq,
       max(CASE WHEN executed AND tripped = false AND (first_trip_seq IS NULL OR seq < first_trip_seq)
                THEN throughput_mb END) OVER (PARTITION BY run_id, series) AS last_good_mb
FROM f
), names AS (
  SELECT run_id, CASE WHEN regexp_matches(s, '^(\S+)--(\d+)-([A-Za-z0-9]+)-(\d+)-([tf])-(\d+)(?:-(\d+))?.*$') THEN s END AS cluster_name
  FROM (SELECT run_id, split_part(string_split(execution_arn, ':')[-2], '-main', 1) AS s FROM executions)
)
SELECT c.run_id, c.series, any_value(n.cluster_name) AS cluster_name, count(*) AS planned,
       count(*) FILTER (WHERE c.executed) AS executed,
       count(*) - count(*) FILTER (WHERE c.executed) AS skipped,
       max(CASE WHEN c.seq = c.first_trip_seq THEN c.throughput_mb END) AS trip_mb,
       max(c.last_good_mb) AS last_good_mb
FROM cutoff c LEFT JOIN names n USING (run_id)
GROUP BY c.run_id, c.series
), labels AS (
WITH s AS (
  SELECT run_id,
         CASE WHEN execution_arn IS NOT NULL
              THEN split_part(string_split(execution_arn, ':')[-2], '-main', 1) END AS stack_name
  FROM executions
), p AS (
  SELECT run_id,
         CASE WHEN regexp_matches(stack_name, '^(\S+)--(\d+)-([A-Za-z0-9]+)-(\d+)-([tf])-(\d+)(?:-(\d+))?.*$')
              THEN CAST(regexp_extract(stack_name, '^(\S+)--(\d+)-([A-Za-z0-9]+)-(\d+)-([tf])-(\d+)(?:-(\d+))?.*$', 2) AS BIGINT) END AS num_brokers,
         CASE WHEN regexp_matches(stack_name, '^(\S+)--(\d+)-([A-Za-z0-9]+)-(\d+)-([tf])-(\d+)(?:-(\d+))?.*$')
              THEN regexp_extract(stack_name, '^(\S+)--(\d+)-([A-Za-z0-9]+)-(\d+)-([tf])-(\d+)(?:-(\d+))?.*$', 3) END AS broker_type
  FROM s
)
SELECT run_id, broker_type,
       CASE WHEN num_brokers IS NOT NULL AND broker_type IS NOT NULL
            THEN CAST(num_brokers AS VARCHAR) || ' ' || broker_type END AS brokers,
       CASE WHEN broker_type = 'm5large' THEN 0
            WHEN broker_type = 'm5xlarge' THEN 1
            WHEN regexp_matches(broker_type, '^m5\d+xlarge$')
            THEN CAST(regexp_extract(broker_type, '^m5(\d+)xlarge$', 1) AS BIGINT) END AS size_rank
FROM p
)
SELECT s.cluster_name, max(l.brokers) AS brokers, max(l.size_rank) AS size_rank,
       max(s.last_good_mb) AS max_sustained_mb, min(s.trip_mb) AS min_trip_mb,
       count(DISTINCT s.run_id) AS num_runs, count(*) AS num_series
FROM summary s LEFT JOIN labels l USING (run_id)
WHERE s.cluster_name IS NOT NULL
GROUP BY s.cluster_name
