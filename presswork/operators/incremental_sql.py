"""SQL (DuckDB dialect) stating the results of the silver, change and gold tables of the estimates."""

UPSERT_ESTIMATES_SQL = """
SELECT date, stock_symbol, analyst, estimated_eps FROM (
  SELECT *, row_number() OVER (PARTITION BY date, stock_symbol, analyst ORDER BY batch_no DESC, entry_id DESC) AS rn
  FROM eps_estimates WHERE date IS NOT NULL AND stock_symbol IS NOT NULL AND analyst IS NOT NULL
) WHERE rn = 1
"""

CHANGE_ROWS_SQL = """
WITH w AS (
  SELECT date, stock_symbol, analyst, batch_no, estimated_eps FROM (
    SELECT *, row_number() OVER (PARTITION BY date, stock_symbol, analyst, batch_no ORDER BY entry_id DESC) AS rn
    FROM eps_estimates WHERE date IS NOT NULL AND stock_symbol IS NOT NULL AND analyst IS NOT NULL
  ) WHERE rn = 1
), h AS (
  SELECT *, lag(estimated_eps) OVER (PARTITION BY date, stock_symbol, analyst ORDER BY batch_no) AS prev,
         row_number() OVER (PARTITION BY date, stock_symbol, analyst ORDER BY batch_no) AS k
  FROM w
)
SELECT date, stock_symbol, analyst, estimated_eps, 'insert' AS _change_type, CAST(batch_no AS BIGINT) AS _commit_version
FROM h WHERE k = 1
UNION ALL
SELECT date, stock_symbol, analyst, prev, 'update_preimage', batch_no FROM h
WHERE k > 1 AND prev IS DISTINCT FROM estimated_eps
UNION ALL
SELECT date, stock_symbol, analyst, estimated_eps, 'update_postimage', batch_no FROM h
WHERE k > 1 AND prev IS DISTINCT FROM estimated_eps
"""

CHANGES_SINCE_SQL = f"SELECT * FROM ({CHANGE_ROWS_SQL}) WHERE _commit_version >= 2"

CHANGED_KEYS_SQL = f"SELECT DISTINCT date, stock_symbol FROM ({CHANGE_ROWS_SQL}) WHERE _commit_version = 2"

CONSENSUS_SQL = f"""
SELECT date, stock_symbol, avg(estimated_eps) AS consensus_eps FROM ({UPSERT_ESTIMATES_SQL})
GROUP BY date, stock_symbol
"""
