"""SQL (DuckDB dialect) stating the results of the validation and profiling aggregates."""

from presswork.operators.reshape_sql import CLEAN_NAME

TABLE_COUNTS_SQL = """
SELECT 'sensor_samples' AS table_name, count(*) AS row_count FROM sensor_samples
UNION ALL SELECT 'unit_inspections', count(*) FROM unit_inspections
UNION ALL SELECT 'field_replacements', count(*) FROM field_replacements
"""

DISTINCT_COUNTS_SQL = """
SELECT (SELECT count(DISTINCT Batch) FROM sensor_samples) AS runs,
       (SELECT count(DISTINCT Parameter_Name) FROM sensor_samples) AS parameters,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sensor_samples)) AS sample_rows,
       (SELECT count(DISTINCT upper(BLANKETS_ID)) FROM field_replacements) AS serials,
       (SELECT count(DISTINCT upper(BLANKETS_ID)) FROM field_replacements
         WHERE Is_Last_Replacement = 'YES-LAST REINSTALLED') AS reinstalled_serials
"""

GROUP_COUNTS_SQL = """
SELECT Product, Batch, count(*) AS samples,
       count(*) FILTER (WHERE SAMPLE_Mean IS NOT NULL AND NOT isnan(SAMPLE_Mean)) AS valued,
       count(DISTINCT Parameter_Name) AS parameters
FROM sensor_samples GROUP BY Product, Batch
"""

LOAD_FRESHNESS_SQL = """
SELECT 'machine' AS scope, Machine, min(ETL_DATE) AS first_load, max(ETL_DATE) AS last_load, count(*) AS rows
FROM sensor_samples GROUP BY Machine
UNION ALL
SELECT 'all', NULL, min(ETL_DATE), max(ETL_DATE), count(*) FROM sensor_samples
"""

PERIOD_AND_DURATION_SQL = """
SELECT Batch, Parameter_Name, SAMPLE_Date, ETL_DATE,
       CAST(year(SAMPLE_Date) * 100 + month(SAMPLE_Date) AS INTEGER) AS period,
       CAST(floor(date_diff('microsecond', SAMPLE_Date, ETL_DATE) / 3600000000.0) AS BIGINT) AS delay_hours
FROM sensor_samples
"""

_MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

MONTHLY_TEMPERATURE_PIVOT_SQL = (
    "WITH t AS (SELECT year(SAMPLE_Date) AS year, month(SAMPLE_Date) AS m, "
    "CASE WHEN isnan(SAMPLE_Maximum) THEN NULL ELSE CAST(SAMPLE_Maximum AS DOUBLE) END AS hi, "
    "CASE WHEN isnan(SAMPLE_Minimum) THEN NULL ELSE CAST(SAMPLE_Minimum AS DOUBLE) END AS lo "
    f"FROM sensor_samples WHERE contains(upper({CLEAN_NAME}), 'TEMP')) "
    "SELECT CAST(year AS INTEGER) AS year, "
    + ", ".join(
        f"TRY_CAST(avg(hi) FILTER (WHERE m = {i + 1}) AS DECIMAL(4,1)) AS {m}_high, "
        f"TRY_CAST(avg(lo) FILTER (WHERE m = {i + 1}) AS DECIMAL(4,1)) AS {m}_low"
        for i, m in enumerate(_MONTHS)
    )
    + " FROM t GROUP BY year"
)

LAND_MANUFACTURING_SQL = """
SELECT 'sensor_samples' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM sensor_samples
UNION ALL SELECT 'unit_inspections', count(*), count(*) FROM unit_inspections
UNION ALL SELECT 'field_replacements', count(*), count(*) FROM field_replacements
"""

INGEST_TEXT_SQL = """
SELECT 'unit_inspections' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM unit_inspections
"""

INGEST_MANIFEST_SQL = """
SELECT 'taxi_zones' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM taxi_zones
UNION ALL SELECT 'rate_codes', count(*), count(*) FROM rate_codes
UNION ALL SELECT 'payment_types', count(*), count(*) FROM payment_types
UNION ALL SELECT 'trip_types', count(*), count(*) FROM trip_types
UNION ALL SELECT 'taxi_vendors', count(*), count(*) FROM taxi_vendors
"""

INGEST_INCREMENT_SQL = """
SELECT CAST(ETL_DATE AS DATE) AS load_date, count(*) AS rows FROM sensor_samples GROUP BY 1 ORDER BY 1
"""
