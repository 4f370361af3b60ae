-- Number of executions in each status.
SELECT status, count(*) AS runs
FROM executions
GROUP BY status
