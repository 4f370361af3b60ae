-- Per cluster and minute: throughput, skew and health over exact-deduplicated samples.
WITH s AS (
  SELECT DISTINCT cluster_name, broker_id, metric, ts, value, ingest_ts FROM broker_metrics
), b AS (
  SELECT cluster_name, broker_id, date_trunc('minute', ts) AS minute,
         min(CASE WHEN metric = 'BytesInPerSec' AND NOT isnan(value) THEN value END) AS in_min,
         avg(CASE WHEN metric = 'BytesOutPerSec' AND NOT isnan(value) THEN value END) AS out_avg,
         min(CASE WHEN metric = 'BytesOutPerSec' AND NOT isnan(value) THEN value END) AS out_min,
         min(CASE WHEN metric = 'CpuIdle' AND NOT isnan(value) THEN value END) AS idle_min,
         max(CASE WHEN metric = 'UnderReplicatedPartitions' AND NOT isnan(value) THEN value END) AS urp_max,
         max(CASE WHEN metric = 'UnderMinIsrPartitionCount' AND NOT isnan(value) THEN value END) AS umi_max,
         max(CASE WHEN metric = 'PartitionCount' AND NOT isnan(value) THEN value END) AS pc_max
  FROM s GROUP BY ALL
)
SELECT cluster_name, minute,
       sum(in_min) / 1048576 AS in_mb,
       sum(out_avg) / 1048576 AS out_mb,
       stddev_pop(in_min / 1048576) AS in_skew,
       stddev_pop(out_min / 1048576) AS out_skew,
       avg(idle_min) AS cpu_idle,
       sum(urp_max) AS urp, sum(umi_max) AS umi, sum(pc_max) AS partitions
FROM b GROUP BY cluster_name, minute
