"""SQL (DuckDB dialect) stating the results of the restart status of the report job."""

LATEST_STEP_STATUS_SQL = """
WITH d AS (SELECT DISTINCT * FROM batch_history),
n AS (
  SELECT *, CASE upper(trim(batch_step_status)) WHEN 'STARTED' THEN 'Started' WHEN 'COMPLETED' THEN 'Completed'
                 WHEN 'FAILED' THEN 'Failed' END AS s
  FROM d
),
r AS (
  SELECT *, row_number() OVER (
      PARTITION BY batch_id, batch_step_id
      ORDER BY batch_step_time DESC NULLS LAST,
               CASE s WHEN 'Completed' THEN 3 WHEN 'Failed' THEN 2 WHEN 'Started' THEN 1 ELSE 0 END DESC) AS k
  FROM n
)
SELECT batch_id, batch_step_id,
       max(s) FILTER (WHERE k = 1) AS latest_status,
       count(*) FILTER (WHERE s = 'Started') AS attempts,
       max(batch_step_time) AS last_time,
       max(s) FILTER (WHERE k = 1) IS DISTINCT FROM 'Completed' AS needs_rerun
FROM r GROUP BY batch_id, batch_step_id
"""
