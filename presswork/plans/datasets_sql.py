"""SQL (DuckDB dialect) stating the results of the fixed columns of the certified data sets.

The feature columns depend on the data; these statements state every other column,
row for row, and the tests check the feature values against a brute-force pivot.
"""

from presswork.operators.lifespan_sql import ATTACH_RUN_STATS_SQL
from presswork.operators.reshape_sql import MELT_CONDITIONAL_SQL
from presswork.operators.units_sql import GOOD_UNITS_SQL, RUN_YIELD_SQL, UNITS_WITH_FAMILY_SQL

_EVENT = (
    "Press_Serial_Number, Replacement_DateTime, ROR, Consumable_Type, Optimized_Lifespan, "
    "Is_Last_Replacement, Consumable_Maturity, DOA_Count, DOP_Count, Changed_Date_Time, "
    "Replacement_Monthly_Date_Id, ETL_Date, Click_Charge, Ownership, Product_Number, Description, "
    "Product_Group, Press_Group, Family_type, Series, Press_Segment, Current_SW_Version_ID, Site_Region, "
    "Total_Imperssion_Per_Run, Count_Blankets_Per_Run, Avg_Lifespan_Per_Run, Median_Lifespan_Per_Run, "
    "Lifespan_Stdev"
)

LIFESPAN_DATASET_FIXED_SQL = f"""
WITH ev AS ({ATTACH_RUN_STATS_SQL}),
u AS (SELECT g.*, y.Yield FROM ({GOOD_UNITS_SQL}) g LEFT JOIN ({RUN_YIELD_SQL}) y ON g.Run_Number = y.Run_Number),
runs AS (SELECT DISTINCT Product, Batch FROM ({MELT_CONDITIONAL_SQL}))
SELECT u.Run_Number, u.Blanket_Serial_Number, u.Blanket_Legacy_Part_Nr, u.Product_Engineering_Name, u.Yield,
       {", ".join("ev." + c.strip() for c in _EVENT.split(","))}, runs.Product, runs.Batch
FROM u JOIN ev ON ev.Blanket_Serial_Number = u.Blanket_Serial_Number
JOIN runs ON runs.Batch = u.Run_Number
"""

QUALITY_DATASET_FIXED_SQL = f"""
WITH runs AS (SELECT DISTINCT Product, Batch FROM ({MELT_CONDITIONAL_SQL}))
SELECT u.Run_Number, u.Blanket_Serial_Number, u.Blanket_Legacy_Part_Nr, u.Product_Engineering_Name,
       u.BLK_Quality_Status_Flag, runs.Product, runs.Batch
FROM ({UNITS_WITH_FAMILY_SQL}) u JOIN runs ON runs.Batch = u.Run_Number
"""
