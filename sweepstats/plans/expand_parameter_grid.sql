-- Every specification's grid as axis index maps, first axis fastest, with its series.
WITH specs AS (
  SELECT run_id, json_extract(spec_json, '$.test_specification.parameters') AS p
  FROM executions WHERE json_valid(spec_json)
), ok AS (
  SELECT * FROM specs
  WHERE json_type(p) = 'OBJECT' AND list_contains(json_keys(p), 'cluster_throughput_mb_per_sec')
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
), idx AS (
  SELECT pt.run_id, pt.seq, pt.block, st.axis, st.pos,
         left(regexp_replace(st.axis, '[^A-Za-z0-9-]', '-', 'g'), 15) AS key,
         (pt.seq // st.stride) % st.size AS i
  FROM points pt JOIN strided st ON st.run_id = pt.run_id
)
SELECT run_id, seq, seq // any_value(block) AS series,
       map_from_entries(list({'key': axis, 'value': CAST(i AS INTEGER)} ORDER BY pos)) AS axis_indexes
FROM idx GROUP BY run_id, seq
