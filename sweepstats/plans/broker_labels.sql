-- Label and size rank of each run's broker type.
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
