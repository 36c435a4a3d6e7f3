"""Declared schemas of the raw extracts, as Spark DDL strings.

Timestamps are zone-free wall-clock values (``timestamp_ntz``). Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SENSOR_SAMPLES = (
    "Product string, Machine string, FOLDER_PATH string, Product_category string, "
    "Product_eng_name string, Series string, Product_name_win string, Size_Flag string, "
    "Parameter_Name string, Batch string, SAMPLE_ID float, SAMPLE_Date timestamp_ntz, "
    "SK_Sample_Date int, Parameter_Critical_Flag string, Is_Sample_Deleted_Flg string, "
    "SAMPLE_Mean float, SAMPLE_stdev float, SAMPLE_Minimum float, SAMPLE_Maximum float, "
    "SAMPLE_Median float, Spec_target float, SAMPLE_Size float, LSL float, USL float, "
    "SL_enabled string, CH_ID float, ETL_DATE timestamp_ntz"
)

UNIT_INSPECTIONS = (
    "Run_Number string, Blanket_Serial_Number string, Blanket_SEQ_NR string, Plant_Id int, "
    "Quality_Status_Id int, Body_ID int, CSL_ID int, BLK_Quality_Status_Name string, "
    "BLK_Quality_Status_Flag string, Blanket_Legacy_Part_Nr string, "
    "Product_Engineering_Name string, Source_System_Modified_DateTime timestamp_ntz"
)

FIELD_REPLACEMENTS = (
    "Impact_RowID bigint, Press_Serial_Number int, BLANKETS_ID string, "
    "Replacement_DateTime timestamp_ntz, End_User_Code string, Domain string, ROR string, "
    "Consumable_Type string, Optimized_Lifespan int, Is_Last_Replacement string, "
    "Is_Lifespan_Official string, Consumable_Maturity string, DOA_Count int, DOP_Count int, "
    "RowID int, Changed_Date_Time string, Replacement_Monthly_Date_Id int, ETL_Date string, "
    "Press_Classification string, Lifespan_Guidelines double, Click_Charge string, "
    "Ownership string, Product_Number string, Description string, Product_Group string, "
    "Press_Group string, Family_type string, Series string, Press_Segment string, "
    "Current_SW_Version_ID string, Customer_Name string, Site_Region string, "
    "Site_Sub_Region string, Site_Country string"
)

YELLOW_TRIPS = (
    "vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, rate_code_id int, pickup_location_id int, "
    "dropoff_location_id int, pickup_longitude double, pickup_latitude double, "
    "dropoff_longitude double, dropoff_latitude double, passenger_count int, "
    "trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, payment_type int"
)

GREEN_TRIPS = YELLOW_TRIPS + ", ehail_fee double, trip_type int"

TAXI_ZONES = "location_id int, borough string, zone string, service_zone string"
RATE_CODES = "rate_code_id int, description string"
PAYMENT_TYPES = "payment_type int, abbreviation string, description string"
TRIP_TYPES = "trip_type int, description string"
TAXI_VENDORS = "vendor_id int, abbreviation string, description string"

EPS_ESTIMATES = (
    "entry_id bigint, batch_no int, date string, stock_symbol string, analyst int, "
    "estimated_eps double"
)

BATCH_HISTORY = (
    "batch_id bigint, batch_step_id int, batch_step_description string, "
    "batch_step_status string, batch_step_time timestamp_ntz"
)

DECLARED: dict[str, str] = {
    "sensor_samples": SENSOR_SAMPLES,
    "unit_inspections": UNIT_INSPECTIONS,
    "field_replacements": FIELD_REPLACEMENTS,
    "yellow_trips": YELLOW_TRIPS,
    "green_trips": GREEN_TRIPS,
    "taxi_zones": TAXI_ZONES,
    "rate_codes": RATE_CODES,
    "payment_types": PAYMENT_TYPES,
    "trip_types": TRIP_TYPES,
    "taxi_vendors": TAXI_VENDORS,
    "eps_estimates": EPS_ESTIMATES,
    "batch_history": BATCH_HISTORY,
}

# Short descriptions used as column comments when landing the manufacturing extracts.
COLUMN_COMMENTS: dict[str, dict[str, str]] = {
    "sensor_samples": {
        "Product": "product code",
        "Parameter_Name": "raw process parameter name",
        "Batch": "production run (7 characters)",
        "SAMPLE_Date": "time the sample was taken",
        "SAMPLE_Mean": "mean reading of the sample",
        "SAMPLE_Median": "median reading of the sample",
        "ETL_DATE": "time the row was loaded",
    },
    "unit_inspections": {
        "Run_Number": "production run (7 characters)",
        "Blanket_Serial_Number": "unit serial: run + 3 digits",
        "Blanket_SEQ_NR": "sequence number of the unit in its run",
        "BLK_Quality_Status_Flag": "1 pass, 0 fail, 2 and 99999 not graded",
    },
    "field_replacements": {
        "Impact_RowID": "source row id",
        "BLANKETS_ID": "unit serial (10) + 3 characters",
        "Optimized_Lifespan": "impressions printed before replacement",
        "ROR": "reason of replacement",
    },
}


def schema(name: str) -> StructType:
    """Declared schema of an extract as a ``StructType``."""
    return StructType.fromDDL(DECLARED[name])
