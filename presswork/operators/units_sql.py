"""SQL (DuckDB dialect) stating what the unit grading jobs return."""

GOOD_UNITS_SQL = """
SELECT Run_Number, Blanket_Serial_Number, Blanket_Legacy_Part_Nr, Product_Engineering_Name
FROM unit_inspections WHERE BLK_Quality_Status_Flag = '1' AND Run_Number IS NOT NULL
"""

GRADED_UNITS_SQL = """
SELECT Run_Number, Blanket_Serial_Number, Blanket_Legacy_Part_Nr, Product_Engineering_Name,
       BLK_Quality_Status_Flag
FROM unit_inspections
WHERE Run_Number IS NOT NULL AND BLK_Quality_Status_Flag IS NOT NULL
  AND BLK_Quality_Status_Flag NOT IN ('2', '99999')
"""

RUN_YIELD_SQL = """
SELECT Run_Number,
       CAST(CASE WHEN count(Blanket_SEQ_NR) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE BLK_Quality_Status_Flag = '1') / count(Blanket_SEQ_NR) END AS FLOAT) AS Yield
FROM unit_inspections WHERE BLK_Quality_Status_Flag IN ('0', '1')
GROUP BY Run_Number
"""

RUN_YIELD_VARIANTS_SQL = """
WITH a AS (
  SELECT Run_Number, sum(TRY_CAST(BLK_Quality_Status_Flag AS INTEGER)) AS s, count(Blanket_SEQ_NR) AS c
  FROM unit_inspections GROUP BY Run_Number
), r AS (
  SELECT Run_Number, s, c, CASE WHEN c = 0 OR s IS NULL THEN NULL ELSE s / c END AS q FROM a
)
SELECT Run_Number,
       TRY_CAST(q AS DECIMAL(5,2)) AS yield_decimal,
       CAST(q AS FLOAT) AS yield_float,
       CAST(q AS DOUBLE) AS yield_double,
       CASE WHEN s = 0 OR s IS NULL THEN NULL ELSE c / s END AS yield_inverse
FROM r
"""

YIELD_WITH_UNITS_SQL = f"""
SELECT y.Yield, g.Run_Number, g.Blanket_Serial_Number, g.Blanket_Legacy_Part_Nr, g.Product_Engineering_Name
FROM ({RUN_YIELD_SQL}) y LEFT JOIN ({GOOD_UNITS_SQL}) g ON y.Run_Number = g.Run_Number
"""

UNITS_WITH_YIELD_SQL = f"""
SELECT g.Run_Number, g.Blanket_Serial_Number, g.Blanket_Legacy_Part_Nr, g.Product_Engineering_Name, y.Yield
FROM ({GOOD_UNITS_SQL}) g LEFT JOIN ({RUN_YIELD_SQL}) y ON y.Run_Number = g.Run_Number
"""

PRODUCT_FAMILY_DIM_SQL = """
SELECT * FROM (
  SELECT Product_Engineering_Name,
         CASE WHEN contains(Product_Engineering_Name, 'Opal') THEN 'OPAL3'
              WHEN contains(Product_Engineering_Name, 'Cedar') THEN 'CEDAR 2'
              WHEN contains(Product_Engineering_Name, 'Lumen') THEN 'LUMEN PLUS_SP'
              WHEN contains(Product_Engineering_Name, 'Tern') THEN 'TERN_SP' END AS product
  FROM (SELECT DISTINCT Product_Engineering_Name FROM unit_inspections WHERE Product_Engineering_Name IS NOT NULL)
) WHERE product IS NOT NULL
"""

UNITS_WITH_FAMILY_SQL = f"""
SELECT g.*, d.product FROM ({GRADED_UNITS_SQL}) g
JOIN ({PRODUCT_FAMILY_DIM_SQL}) d ON g.Product_Engineering_Name = d.Product_Engineering_Name
"""

UNITS_PER_RUN_TOP_SQL = """
SELECT Run_Number, count(*) AS unit_rows, count(DISTINCT Blanket_Serial_Number) AS units
FROM unit_inspections WHERE Run_Number IS NOT NULL
GROUP BY Run_Number ORDER BY unit_rows DESC, Run_Number LIMIT 20
"""

QUALITY_LABEL_DISTRIBUTION_SQL = """
WITH c AS (
  SELECT Product, Batch,
         replace(replace(replace(replace(replace(Parameter_Name, '(name_edited)', ''), ' ', '_'),
                 '_Median', ''), 'Median', ''), chr(10), '') AS n,
         SAMPLE_Mean, SAMPLE_Median
  FROM sensor_samples
), runs AS (
  SELECT DISTINCT Product, Batch FROM c
  WHERE n IS NOT NULL AND ((SAMPLE_Mean IS NOT NULL AND NOT isnan(SAMPLE_Mean))
        OR (upper(n) LIKE '%_TEMP%' AND SAMPLE_Median IS NOT NULL AND NOT isnan(SAMPLE_Median)))
), u AS (
  SELECT BLK_Quality_Status_Flag, Run_Number FROM unit_inspections
  WHERE Run_Number IS NOT NULL AND BLK_Quality_Status_Flag IS NOT NULL
    AND BLK_Quality_Status_Flag NOT IN ('2', '99999')
    AND (contains(Product_Engineering_Name, 'Opal') OR contains(Product_Engineering_Name, 'Cedar')
         OR contains(Product_Engineering_Name, 'Lumen') OR contains(Product_Engineering_Name, 'Tern'))
)
SELECT BLK_Quality_Status_Flag, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM u JOIN runs ON runs.Batch = u.Run_Number GROUP BY 1
"""
