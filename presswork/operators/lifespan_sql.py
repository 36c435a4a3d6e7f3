"""SQL (DuckDB dialect) stating what the lifespan jobs return.

Each constant reads the raw extracts as tables of the same names. Tests compare the
Spark jobs with these statements over the same files.
"""

PROJECT_REPLACEMENTS_SQL = """
SELECT left(BLANKETS_ID, 7) AS Run_Number, left(BLANKETS_ID, 10) AS Blanket_Serial_Number,
       Impact_RowID AS Blanket_RowID, Press_Serial_Number, Replacement_DateTime, ROR,
       Consumable_Type, Optimized_Lifespan, Is_Last_Replacement, Consumable_Maturity, DOA_Count,
       DOP_Count, Changed_Date_Time, Replacement_Monthly_Date_Id, ETL_Date, Click_Charge,
       Ownership, Product_Number, Description, Product_Group, Press_Group, Family_type, Series,
       Press_Segment, Current_SW_Version_ID, Site_Region
FROM field_replacements
"""

VALID_REPLACEMENTS_SQL = f"""
SELECT * FROM ({PROJECT_REPLACEMENTS_SQL.replace("FROM field_replacements", "FROM field_replacements WHERE length(BLANKETS_ID) = 13 AND Is_Lifespan_Official = 'YES' AND Product_Group IS NOT NULL")})
"""

EXCLUDE_EARLY_FAILURES_SQL = f"""
SELECT * FROM ({PROJECT_REPLACEMENTS_SQL})
WHERE (DOA_Count IS NULL OR DOA_Count <= 0) AND (DOP_Count IS NULL OR DOP_Count <= 0)
"""

RUN_LIFESPAN_STATS_SQL = """
SELECT left(BLANKETS_ID, 7) AS Run_Number,
       CAST(sum(Optimized_Lifespan) AS BIGINT) AS Total_Imperssion_Per_Run,
       count(BLANKETS_ID) AS Count_Blankets_Per_Run,
       CAST(trunc(avg(Optimized_Lifespan)) AS INTEGER) AS Avg_Lifespan_Per_Run,
       CAST(quantile_disc(Optimized_Lifespan, 0.5) AS INTEGER) AS Median_Lifespan_Per_Run,
       CAST(trunc(stddev_samp(Optimized_Lifespan)) AS INTEGER) AS Lifespan_Stdev
FROM field_replacements
GROUP BY 1
"""

ATTACH_RUN_STATS_SQL = f"""
SELECT p.*, s.Total_Imperssion_Per_Run, s.Count_Blankets_Per_Run, s.Avg_Lifespan_Per_Run,
       s.Median_Lifespan_Per_Run, s.Lifespan_Stdev
FROM ({PROJECT_REPLACEMENTS_SQL}) p
LEFT JOIN ({RUN_LIFESPAN_STATS_SQL}) s ON p.Run_Number = s.Run_Number
"""

SEGMENT_LIFESPAN_STATS_SQL = """
SELECT left(BLANKETS_ID, 7) AS Run_Number, Product_Group, Press_Group, Family_type, Series,
       Press_Segment, Product_Number, Click_Charge, Lifespan_Guidelines,
       CAST(sum(Optimized_Lifespan) AS BIGINT) AS Total_Imperssion_Per_Run,
       count(BLANKETS_ID) AS Count_Blankets_Per_Run,
       CAST(trunc(avg(Optimized_Lifespan)) AS INTEGER) AS Avg_Lifespan_Per_Run,
       CAST(quantile_disc(Optimized_Lifespan, 0.5) AS INTEGER) AS Median_Lifespan_Per_Run,
       CAST(trunc(stddev_samp(Optimized_Lifespan)) AS INTEGER) AS Stdev
FROM field_replacements
WHERE length(BLANKETS_ID) = 13 AND Product_Group IS NOT NULL
GROUP BY ALL
"""

RUN_STDEV_WINDOW_SQL = """
SELECT Impact_RowID, left(BLANKETS_ID, 7) AS Run_Number, Optimized_Lifespan,
       stddev_samp(Optimized_Lifespan) OVER (PARTITION BY left(BLANKETS_ID, 7)) AS run_stdev
FROM field_replacements
WHERE length(BLANKETS_ID) = 13
"""

INSTALL_LIFESPAN_SQL = """
WITH k AS (
  SELECT CAST(Press_Serial_Number AS VARCHAR) || upper(BLANKETS_ID) AS SN_Key, ROR, Optimized_Lifespan
  FROM field_replacements
), r AS (
  SELECT SN_Key, ROR, max(Optimized_Lifespan) AS m, count(DISTINCT ROR) AS c FROM k GROUP BY SN_Key, ROR
)
SELECT SN_Key, CAST(sum(m) AS BIGINT) AS lifespan, CAST(sum(c) AS BIGINT) AS ROR_PER_SN
FROM r GROUP BY SN_Key HAVING sum(m) < 1000000
"""

SERIAL_USAGE_SQL = """
SELECT upper(BLANKETS_ID) AS Consumable_SN, count(*) AS counter,
       CAST(sum(Optimized_Lifespan) AS BIGINT) AS impression
FROM field_replacements GROUP BY 1 ORDER BY counter DESC, Consumable_SN
"""

REPEATED_SERIALS_SQL = f"""
SELECT counter, Consumable_SN, impression FROM ({SERIAL_USAGE_SQL}) WHERE counter = 2
ORDER BY impression DESC NULLS LAST, Consumable_SN
"""

REUSE_HISTOGRAM_SQL = f"""
SELECT counter, count(*) AS serials, avg(impression) AS avg_impression
FROM ({SERIAL_USAGE_SQL}) GROUP BY counter ORDER BY counter DESC
"""

SERIAL_HISTORY_SQL = f"""
SELECT * FROM field_replacements
WHERE upper(BLANKETS_ID) IN (SELECT Consumable_SN FROM ({SERIAL_USAGE_SQL}) WHERE counter >= 2)
ORDER BY upper(BLANKETS_ID), Replacement_DateTime DESC
"""

TRACE_REPLACEMENTS_SQL = """
SELECT e.Impact_RowID, e.BLANKETS_ID, u.Blanket_Serial_Number, u.Run_Number,
       u.BLK_Quality_Status_Flag, e.Optimized_Lifespan
FROM field_replacements e
JOIN (SELECT DISTINCT Run_Number, Blanket_Serial_Number, BLK_Quality_Status_Flag FROM unit_inspections) u
  ON u.Blanket_Serial_Number = left(e.BLANKETS_ID, 10)
WHERE length(e.BLANKETS_ID) = 13
"""

PARSE_CHANGE_TIMES_SQL = """
SELECT Impact_RowID, Changed_Date_Time,
       coalesce(try_strptime(Changed_Date_Time, '%Y-%m-%d %H:%M:%S'),
                try_strptime(Changed_Date_Time, '%d/%m/%Y %H:%M'),
                try_strptime(Changed_Date_Time, '%Y-%m-%dT%H:%M:%S.%gZ')) AS changed_ts,
       coalesce(try_strptime(ETL_Date, '%Y-%m-%d %H:%M:%S'),
                try_strptime(ETL_Date, '%d/%m/%Y %H:%M'),
                try_strptime(ETL_Date, '%Y-%m-%dT%H:%M:%S.%gZ')) AS etl_ts
FROM field_replacements
"""

SCALAR_STRINGS_SQL = """
SELECT Impact_RowID, BLANKETS_ID, left(BLANKETS_ID, 7) AS run_prefix,
       CAST(length(BLANKETS_ID) AS INTEGER) AS id_length, upper(BLANKETS_ID) AS id_upper,
       regexp_replace(BLANKETS_ID, '^\\s+|\\s+$', '', 'g') AS id_stripped,
       CAST(Press_Serial_Number AS VARCHAR) || '|' || upper(BLANKETS_ID) AS install_key,
       replace(Product_Group, '_GRP', '') AS group_name,
       CASE WHEN length(BLANKETS_ID) = 13 THEN 'valid' ELSE 'invalid' END AS id_state
FROM field_replacements
"""

SCALAR_DATES_SQL = """
SELECT Impact_RowID, Replacement_DateTime,
       CAST(year(Replacement_DateTime) AS INTEGER) AS year, CAST(month(Replacement_DateTime) AS INTEGER) AS month,
       CAST(day(Replacement_DateTime) AS INTEGER) AS day, CAST(hour(Replacement_DateTime) AS INTEGER) AS hour,
       CAST(minute(Replacement_DateTime) AS INTEGER) AS minute, CAST(second(Replacement_DateTime) AS INTEGER) AS second,
       lpad(CAST(month(Replacement_DateTime) AS VARCHAR), 2, '0') AS month_key,
       CAST(Replacement_DateTime AS DATE) AS replacement_day,
       CAST(Replacement_DateTime AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2029-12-31' AS in_2020s
FROM field_replacements
"""

SCALAR_MATH_SQL = """
SELECT Impact_RowID, Optimized_Lifespan, Lifespan_Guidelines,
       CASE WHEN Lifespan_Guidelines = 0 THEN NULL ELSE round(Optimized_Lifespan / Lifespan_Guidelines, 2) END AS guideline_ratio,
       CAST(trunc(Optimized_Lifespan / 1000) AS INTEGER) AS thousands,
       CAST(Optimized_Lifespan AS BIGINT) - coalesce(DOA_Count, 0) - coalesce(DOP_Count, 0) AS adjusted_lifespan
FROM field_replacements
"""
