-- Specification documents as one row per axis value, axes in document order.
WITH specs AS (
  SELECT run_id, json_extract(spec_json, '$.test_specification.parameters') AS p
  FROM executions WHERE json_valid(spec_json)
), axes AS (
  SELECT run_id, axis, CAST(pos - 1 AS INTEGER) AS axis_pos, json_extract(p, '$."' || axis || '"') AS list
  FROM (SELECT run_id, p, unnest(json_keys(p)) AS axis, generate_subscripts(json_keys(p), 1) AS pos
        FROM specs WHERE json_type(p) = 'OBJECT')
)
SELECT run_id, axis, axis_pos, CAST(i AS INTEGER) AS value_index,
       CAST(json_extract(list, '$[' || i || ']') AS VARCHAR) AS value_json
FROM (SELECT *, unnest(range(CAST(json_array_length(list) AS BIGINT))) AS i FROM axes WHERE json_type(list) = 'ARRAY')
