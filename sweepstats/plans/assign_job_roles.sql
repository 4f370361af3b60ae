-- One row per job of each planned test: producer or consumer, and its group.
WITH plan AS (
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
), jobs_of AS (
  SELECT run_id, seq, num_producers, group_size, unnest(range(num_jobs)) AS job_index FROM plan
)
SELECT run_id, seq, job_index,
       CASE WHEN job_index < num_producers THEN 'producer' ELSE 'consumer' END AS role,
       CASE WHEN job_index >= num_producers THEN (job_index - num_producers) // nullif(group_size, 0) END
         AS consumer_group
FROM jobs_of
