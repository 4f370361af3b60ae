-- Outcome per depletion phase: above the upper threshold, then below the lower
-- one (when set), before any job ended; otherwise timed out at the last poll.
WITH phases AS (
  SELECT j.run_id, j.test_id, min(j.created_ts) AS c,
         CASE WHEN count(*) > count(j.ended_ts) THEN min(j.created_ts) + INTERVAL 6 HOUR
              ELSE max(j.ended_ts) END AS e
  FROM jobs j WHERE j.job_kind = 'depletion' GROUP BY j.run_id, j.test_id
), phase_runs AS (
  SELECT p.*, least(greatest(CAST(ceil((epoch_us(p.e) - epoch_us(p.c)) / 1e6 / 60) AS BIGINT), 1), 360) AS k_end,
         split_part(string_split(x.execution_arn, ':')[-2], '-main', 1) AS cluster_name
  FROM phases p JOIN executions x ON x.run_id = p.run_id
), polls AS (
  SELECT run_id, test_id, cluster_name, c, k,
         c + to_microseconds(k * 60000000) AS t,
         greatest(c + to_microseconds(k * 60000000 - 300000000), c) AS lo
  FROM (SELECT *, unnest(range(1, k_end + 1)) AS k FROM phase_runs)
), samples AS (
  SELECT cluster_name, broker_id, metric, ts, v FROM (
    SELECT cluster_name, broker_id, metric, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
           row_number() OVER (PARTITION BY cluster_name, broker_id, metric, ts
                              ORDER BY ingest_ts DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST) AS rn
    FROM broker_metrics WHERE metric = 'BytesInPerSec') WHERE rn = 1
), per_broker AS (
  SELECT p.run_id, p.test_id, p.k, s.broker_id, max(s.v) AS bmax
  FROM polls p JOIN samples s ON s.cluster_name = p.cluster_name AND s.ts >= p.lo AND s.ts < p.t
  GROUP BY ALL
), mb AS (
  SELECT run_id, test_id, k, sum(bmax) / 1048576 AS cluster_mb FROM per_broker GROUP BY ALL
), minute_min AS (
  SELECT cluster_name, broker_id, date_trunc('minute', ts) AS minute, min(v) AS vmin
  FROM samples GROUP BY ALL
), skew AS (
  SELECT cluster_name, minute, stddev_pop(vmin / 1048576) AS in_skew
  FROM minute_min GROUP BY ALL HAVING count(vmin) > 0
), sk AS (
  SELECT p.run_id, p.test_id, p.k, max(s.in_skew) AS max_skew
  FROM polls p JOIN skew s ON s.cluster_name = p.cluster_name AND s.minute >= p.lo AND s.minute < p.t
  GROUP BY ALL
), ended AS (
  SELECT p.run_id, p.test_id, p.k, count(j.ended_ts) AS n
  FROM polls p JOIN jobs j ON j.run_id = p.run_id AND j.test_id = p.test_id
   AND j.job_kind = 'depletion' AND j.ended_ts <= p.t
  GROUP BY ALL
), probe AS (
  SELECT p.run_id, p.test_id, p.k, p.c, p.t AS poll_ts, mb.cluster_mb,
         coalesce(sk.max_skew, 0.0) AS max_skew, coalesce(ended.n, 0) AS ended_jobs
  FROM polls p
  LEFT JOIN mb USING (run_id, test_id, k)
  LEFT JOIN sk USING (run_id, test_id, k)
  LEFT JOIN ended USING (run_id, test_id, k)
), settings AS (
  SELECT run_id,
    TRY_CAST(json_extract_string(spec_json, '$.test_specification.depletion_configuration.upper_threshold.mb_per_sec') AS DOUBLE) AS upper_mb,
    TRY_CAST(json_extract_string(spec_json, '$.test_specification.depletion_configuration.lower_threshold.mb_per_sec') AS DOUBLE) AS lower_mb
  FROM executions
), firsts AS (
  SELECT p.run_id, p.test_id, any_value(p.c) AS c, max(p.k) AS last_k,
         min(p.k) FILTER (WHERE p.ended_jobs > 0) AS fail_k,
         min(p.k) FILTER (WHERE p.cluster_mb > s.upper_mb) AS high_k,
         any_value(s.lower_mb) AS lower_mb
  FROM probe p LEFT JOIN settings s USING (run_id)
  GROUP BY p.run_id, p.test_id
), lows AS (
  SELECT f.run_id, f.test_id, min(p.k) AS low_k
  FROM firsts f JOIN probe p ON p.run_id = f.run_id AND p.test_id = f.test_id
  WHERE p.k > f.high_k AND p.cluster_mb < f.lower_mb
  GROUP BY ALL
), d AS (
  SELECT f.*, l.low_k,
         f.high_k IS NOT NULL AND (f.fail_k IS NULL OR f.high_k < f.fail_k) AS high_first,
         CASE WHEN f.lower_mb IS NULL THEN f.high_k ELSE l.low_k END AS success_k
  FROM firsts f LEFT JOIN lows l USING (run_id, test_id)
), o AS (
  SELECT *, high_first AND success_k IS NOT NULL AND (fail_k IS NULL OR success_k < fail_k) AS ok
  FROM d
)
SELECT run_id, test_id,
       CASE WHEN ok THEN 'SUCCEEDED' WHEN fail_k IS NOT NULL THEN 'FAILED' ELSE 'TIMED_OUT' END AS outcome,
       c + to_microseconds(60000000 * CASE WHEN ok THEN success_k
                                           WHEN fail_k IS NOT NULL THEN fail_k ELSE last_k END) AS decided_ts,
       CASE WHEN high_first THEN c + to_microseconds(60000000 * high_k) END AS high_ts
FROM o
