"""SQL (DuckDB dialect) stating the results of the unified trips table and its reports."""

_MONTHS_SHORT = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"
_MONTHS_FULL = (
    "['January','February','March','April','May','June','July','August','September',"
    "'October','November','December']"
)
_FEED = (
    "vendor_id, pickup_datetime, dropoff_datetime, store_and_fwd_flag, rate_code_id, "
    "pickup_location_id, dropoff_location_id, pickup_longitude, pickup_latitude, dropoff_longitude, "
    "dropoff_latitude, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, payment_type"
)

UNION_FEEDS_SQL = f"""
SELECT 'yellow' AS taxi_type, {_FEED}, CAST(0.0 AS DOUBLE) AS ehail_fee, CAST(0 AS INTEGER) AS trip_type
FROM (SELECT DISTINCT * FROM yellow_trips)
UNION ALL
SELECT 'green', {_FEED}, ehail_fee, trip_type FROM (SELECT DISTINCT * FROM green_trips)
"""

ENRICH_TRIPS_SQL = f"""
SELECT u.*, v.abbreviation AS vendor_abbreviation, v.description AS vendor_description,
       r.description AS rate_code_description, p.description AS payment_type_description,
       CASE WHEN u.taxi_type = 'yellow' THEN '' ELSE tt.description END AS trip_type_description,
       {_MONTHS_SHORT}[month(u.pickup_datetime)] AS month_name_short,
       {_MONTHS_FULL}[month(u.pickup_datetime)] AS month_name_full,
       pz.borough AS pickup_borough, pz.zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone
FROM ({UNION_FEEDS_SQL}) u
LEFT JOIN taxi_vendors v ON u.vendor_id = v.vendor_id
LEFT JOIN rate_codes r ON u.rate_code_id = r.rate_code_id
LEFT JOIN payment_types p ON u.payment_type = p.payment_type
LEFT JOIN trip_types tt ON u.trip_type = tt.trip_type
LEFT JOIN taxi_zones pz ON u.pickup_location_id = pz.location_id
LEFT JOIN taxi_zones dz ON u.dropoff_location_id = dz.location_id
"""

TRIPS_SQL = f"""
SELECT e.*,
       CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(day(pickup_datetime) AS INTEGER) AS pickup_day, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(minute(pickup_datetime) AS INTEGER) AS pickup_minute, CAST(second(pickup_datetime) AS INTEGER) AS pickup_second,
       CAST(year(dropoff_datetime) AS INTEGER) AS dropoff_year, CAST(month(dropoff_datetime) AS INTEGER) AS dropoff_month,
       CAST(day(dropoff_datetime) AS INTEGER) AS dropoff_day, CAST(hour(dropoff_datetime) AS INTEGER) AS dropoff_hour,
       CAST(minute(dropoff_datetime) AS INTEGER) AS dropoff_minute, CAST(second(dropoff_datetime) AS INTEGER) AS dropoff_second,
       CAST(year(pickup_datetime) AS INTEGER) AS trip_year, CAST(month(pickup_datetime) AS INTEGER) AS trip_month
FROM ({ENRICH_TRIPS_SQL}) e
"""

TRIPS_BY_TYPE_SQL = f"SELECT taxi_type, count(*) AS trip_count FROM ({TRIPS_SQL}) GROUP BY taxi_type"

REVENUE_BY_TYPE_SQL = f"SELECT taxi_type, sum(total_amount) AS revenue FROM ({TRIPS_SQL}) GROUP BY taxi_type"

REVENUE_SHARE_SQL = f"SELECT taxi_type, revenue, revenue / sum(revenue) OVER () AS share FROM ({REVENUE_BY_TYPE_SQL})"

TRIP_TREND_SQL = f"""
SELECT taxi_type, trip_year, count(*) AS trip_count FROM ({TRIPS_SQL})
WHERE trip_year BETWEEN 2014 AND 2017 GROUP BY taxi_type, trip_year ORDER BY taxi_type, trip_year
"""

MONTHLY_TRIPS_SQL = f"""
SELECT taxi_type, trip_month, count(*) AS trip_count FROM ({TRIPS_SQL})
WHERE trip_year = 2016 GROUP BY taxi_type, trip_month ORDER BY taxi_type, trip_month
"""

AVG_DISTANCE_SQL = f"SELECT taxi_type, round(avg(trip_distance), 2) AS trip_distance_miles FROM ({TRIPS_SQL}) GROUP BY taxi_type"

AVG_AMOUNT_SQL = f"SELECT taxi_type, round(avg(total_amount), 2) AS avg_total_amount FROM ({TRIPS_SQL}) GROUP BY taxi_type"

TIPLESS_TRIPS_SQL = f"SELECT taxi_type, count(*) AS tipless_count FROM ({TRIPS_SQL}) WHERE tip_amount = 0 GROUP BY taxi_type"

NO_CHARGE_TRIPS_SQL = f"""
SELECT taxi_type, count(*) AS transactions FROM ({TRIPS_SQL})
WHERE payment_type_description = 'No charge' AND total_amount = 0 GROUP BY taxi_type
"""

TRIPS_BY_PAYMENT_SQL = f"SELECT payment_type_description, count(*) AS trip_count FROM ({TRIPS_SQL}) GROUP BY 1"

TRIPS_BY_YEAR_SQL = f"SELECT taxi_type, trip_year, count(*) AS trip_count FROM ({TRIPS_SQL}) GROUP BY 1, 2"

TRIPS_BY_HOUR_SQL = f"SELECT taxi_type, trip_year, pickup_hour, count(*) AS trip_count FROM ({TRIPS_SQL}) GROUP BY 1, 2, 3"

TOP_ROUTES_SQL = """
SELECT pz.zone AS pickup_zone, dz.zone AS dropoff_zone, count(*) AS trip_count
FROM yellow_trips y
LEFT JOIN taxi_zones pz ON y.pickup_location_id = pz.location_id
LEFT JOIN taxi_zones dz ON y.dropoff_location_id = dz.location_id
WHERE year(y.pickup_datetime) = 2016 AND pz.zone IS NOT NULL AND dz.zone IS NOT NULL
  AND pz.zone <> 'NV' AND dz.zone <> 'NV'
GROUP BY 1, 2 ORDER BY trip_count DESC, pickup_zone, dropoff_zone LIMIT 3
"""

HOURLY_TRIPS_SQL = """
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trip_count
FROM yellow_trips WHERE year(pickup_datetime) = 2016 GROUP BY 1 ORDER BY 1
"""
