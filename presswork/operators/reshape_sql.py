"""SQL (DuckDB dialect) stating the results of the long feature rows built from sensor samples."""

CLEAN_NAME = (
    "replace(replace(replace(replace(replace(Parameter_Name, '(name_edited)', ''), ' ', '_'), "
    "'_Median', ''), 'Median', ''), chr(10), '')"
)

NORMALIZE_PARAMETER_NAMES_SQL = f"SELECT *, {CLEAN_NAME} AS Parameter_Name_fix FROM sensor_samples"

PARAMETER_NAME_AUDIT_SQL = f"SELECT DISTINCT Parameter_Name, {CLEAN_NAME} AS Parameter_Name_fix FROM sensor_samples"

MELT_STATISTICS_SQL = f"""
WITH c AS (
  SELECT Product, Batch, {CLEAN_NAME} AS n, SAMPLE_Mean, SAMPLE_stdev, SAMPLE_Median FROM sensor_samples
)
SELECT DISTINCT * FROM (
  SELECT Product, Batch, n || '_Mean' AS Parameter, CAST(SAMPLE_Mean AS DOUBLE) AS Value FROM c WHERE n IS NOT NULL
  UNION ALL
  SELECT Product, Batch, n || '_stdev', CAST(SAMPLE_stdev AS DOUBLE) FROM c WHERE n IS NOT NULL
  UNION ALL
  SELECT Product, Batch, n || '_Median', CAST(SAMPLE_Median AS DOUBLE) FROM c WHERE n IS NOT NULL
) WHERE Value IS NOT NULL AND NOT isnan(Value)
"""

MELT_CONDITIONAL_SQL = f"""
WITH c AS (
  SELECT Product, Batch, {CLEAN_NAME} AS n, SAMPLE_Mean, SAMPLE_Median FROM sensor_samples
)
SELECT DISTINCT * FROM (
  SELECT Product, Batch, n || '_Mean' AS Parameter, CAST(SAMPLE_Mean AS DOUBLE) AS Value FROM c WHERE n IS NOT NULL
  UNION ALL
  SELECT Product, Batch, n || '_Median', CAST(SAMPLE_Median AS DOUBLE) FROM c
  WHERE n IS NOT NULL AND upper(n) LIKE '%_TEMP%'
) WHERE Value IS NOT NULL AND NOT isnan(Value)
"""
