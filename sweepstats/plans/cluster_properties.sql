-- Cluster properties decoded from each run's stack name.
WITH s AS (
  SELECT run_id,
         CASE WHEN execution_arn IS NOT NULL
              THEN split_part(string_split(execution_arn, ':')[-2], '-main', 1) END AS stack_name
  FROM executions
), m AS (
  SELECT *, regexp_matches(stack_name, '^(\S+)--(\d+)-([A-Za-z0-9]+)-(\d+)-([tf])-(\d+)(?:-(\d+))?.*$') AS ok
  FROM s
)
SELECT run_id, stack_name,
       CASE WHEN ok THEN stack_name END AS cluster_name,
       CASE WHEN ok THEN regexp_extract(stack_name, '^(\S+)--(\d+)-([A-Za-z0-9]+)-(\d+)-([tf])-(\d+)(?:-(\d+))?.*$', 1) END AS cluster_id,
       CASE WHEN ok THEN CAST(regexp_extract(stack_name, '^(\S+)--(\d+)-([A-Za-z0-9]+)-(\d+)-([tf])-(\d+)(?:-(\d+))?.*$', 2) AS BIGINT) END AS num_brokers,
       CASE WHEN ok THEN regexp_extract(stack_name, '^(\S+)--(\d+)-([A-Za-z0-9]+)-(\d+)-([tf])-(\d+)(?:-(\d+))?.*$', 3) END AS broker_type,
       CASE WHEN ok THEN CAST(regexp_extract(stack_name, '^(\S+)--(\d+)-([A-Za-z0-9]+)-(\d+)-([tf])-(\d+)(?:-(\d+))?.*$', 4) AS BIGINT) END AS broker_storage,
       CASE WHEN ok THEN regexp_extract(stack_name, '^(\S+)--(\d+)-([A-Za-z0-9]+)-(\d+)-([tf])-(\d+)(?:-(\d+))?.*$', 5) END AS in_cluster_encryption,
       CASE WHEN ok THEN regexp_extract(stack_name, '^(\S+)--(\d+)-([A-Za-z0-9]+)-(\d+)-([tf])-(\d+)(?:-(\d+))?.*$', 6) END AS kafka_version,
       CASE WHEN ok THEN coalesce(CAST(nullif(regexp_extract(stack_name, '^(\S+)--(\d+)-([A-Za-z0-9]+)-(\d+)-([tf])-(\d+)(?:-(\d+))?.*$', 7), '') AS BIGINT), 0) END AS provisioned_throughput
FROM m
