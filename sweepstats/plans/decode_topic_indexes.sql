-- Test id, series id and axis indexes from each command line's topic.
WITH l AS (
  SELECT DISTINCT log_group, log_stream, line_no, message FROM log_events
  WHERE contains(message, 'kafka-producer-perf-test.sh --topic ')
     OR contains(message, 'kafka-consumer-perf-test.sh --topic ')
), t AS (
  SELECT *, regexp_extract(message, 'kafka-(?:producer|consumer)-perf-test\.sh --topic (\S+)', 1) AS topic
  FROM l
), k AS (
  SELECT *,
    CASE WHEN regexp_matches(topic, '^test-id-\d+--throughput-series-id-\d+--depletion$') THEN 'depletion'
         WHEN regexp_matches(topic, '^test-id-\d+--throughput-series-id-\d+(--.+-\d+)+$') THEN 'test'
         ELSE 'foreign' END AS kind
  FROM t
)
SELECT log_group, log_stream, line_no, topic, kind,
  CASE WHEN kind <> 'foreign' THEN TRY_CAST(regexp_extract(topic, '^test-id-(\d+)--', 1) AS BIGINT) END AS test_id,
  CASE WHEN kind <> 'foreign' THEN TRY_CAST(regexp_extract(topic, '--throughput-series-id-(\d+)', 1) AS BIGINT) END AS series_id,
  CASE WHEN kind = 'test' THEN map_from_entries(list_transform(
         string_split(regexp_extract(topic, '^test-id-\d+--throughput-series-id-\d+--(.*)$', 1), '--'),
         lambda p: {'key': regexp_extract(p, '^(.*)-\d+$', 1),
               'value': TRY_CAST(regexp_extract(p, '-(\d+)$', 1) AS BIGINT)})) END AS axis_indexes
FROM k
