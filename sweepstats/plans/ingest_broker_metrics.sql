-- One row per sample key: latest arrival wins, then the larger value; NaN as NULL.
WITH c AS (
  SELECT cluster_name, broker_id, metric, ts, ingest_ts,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM broker_metrics
), r AS (
  SELECT *, row_number() OVER (PARTITION BY cluster_name, broker_id, metric, ts
                               ORDER BY ingest_ts DESC, v DESC NULLS LAST) AS rn
  FROM c
)
SELECT cluster_name, broker_id, metric, ts, v AS value, ingest_ts,
       CAST(timezone('UTC', ts) AS DATE) AS sample_date
FROM r WHERE rn = 1
