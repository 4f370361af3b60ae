-- Per broker, metric and minute: the statistic each dashboard metric uses.
WITH c AS (
  SELECT cluster_name, broker_id, metric, ts, ingest_ts,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM broker_metrics
), r AS (
  SELECT *, row_number() OVER (PARTITION BY cluster_name, broker_id, metric, ts
                               ORDER BY ingest_ts DESC, v DESC NULLS LAST) AS rn
  FROM c
), m AS (
  SELECT cluster_name, broker_id, metric, date_trunc('minute', ts) AS minute,
         min(v) AS vmin, max(v) AS vmax, avg(v) AS vavg
  FROM r WHERE rn = 1
  GROUP BY ALL
)
SELECT cluster_name, broker_id, metric, 'min' AS stat, minute, vmin AS value FROM m
WHERE metric IN ('BytesInPerSec', 'CpuIdle', 'BurstBalance', 'CPUCreditBalance', 'BytesOutPerSec')
UNION ALL
SELECT cluster_name, broker_id, metric, 'max', minute, vmax FROM m
WHERE metric IN ('BwInAllowanceExceeded', 'BwOutAllowanceExceeded', 'PpsAllowanceExceeded',
                 'ConntrackAllowanceExceeded', 'PartitionCount', 'UnderReplicatedPartitions',
                 'UnderMinIsrPartitionCount')
UNION ALL
SELECT cluster_name, broker_id, metric, 'avg', minute, vavg FROM m
WHERE metric = 'BytesOutPerSec'
