-- Each execution with its stack, log group and effective stop time; the stop time of
-- a still-running execution is the latest start or stop time in the table.
WITH latest AS (
  SELECT greatest(max(start_ts), max(stop_ts)) AS t FROM executions
), g AS (
  SELECT DISTINCT stack_name, output_value AS log_group FROM stack_outputs WHERE output_key = 'LogGroupName'
), e AS (
  SELECT *, CASE WHEN execution_arn IS NOT NULL
                 THEN split_part(string_split(execution_arn, ':')[-2], '-main', 1) END AS stack_name
  FROM executions
)
SELECT e.run_id, e.execution_arn, e.status, e.start_ts, coalesce(e.stop_ts, latest.t) AS effective_stop_ts,
       e.stack_name, g.log_group, e.status = 'RUNNING' AS is_running
FROM e CROSS JOIN latest LEFT JOIN g ON g.stack_name = e.stack_name
