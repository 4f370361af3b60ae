-- Result-bearing log lines labelled by kind; repeated lines once.
WITH k AS (
  SELECT log_group, log_stream, line_no, ts, message,
         CASE WHEN contains(message, 'kafka-producer-perf-test.sh --topic') THEN 'producer_command'
              WHEN contains(message, 'kafka-consumer-perf-test.sh --topic') THEN 'consumer_command'
              WHEN regexp_matches(message, '(?s)^\d+ records sent.*99\.9th') THEN 'producer_summary'
              WHEN regexp_matches(message, 'consumer-fetch-manager-metrics:(records-consumed-total|records-consumed-rate|bytes-consumed-total|bytes-consumed-rate|records-lag-max):\{\S+\}')
              THEN 'consumer_metric' END AS line_kind
  FROM log_events
)
SELECT DISTINCT log_group, log_stream, line_no, ts, message, line_kind
FROM k
WHERE line_kind IS NOT NULL
