"""Taxi trips: aligned feeds, labelled trips with calendar columns, and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswork.operators.lookups import label_join

# Columns every feed carries, in the unified layout's order.
FEED_COLUMNS: tuple[str, ...] = (
    "vendor_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "rate_code_id",
    "pickup_location_id", "dropoff_location_id", "pickup_longitude", "pickup_latitude",
    "dropoff_longitude", "dropoff_latitude", "passenger_count", "trip_distance", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "payment_type",
)

# Constants for the columns the yellow feed lacks (not NULL).
YELLOW_DEFAULTS: dict[str, tuple[object, str]] = {"ehail_fee": (0.0, "double"), "trip_type": (0, "int")}

# What makes a trip of the unified layout the same one when it is delivered again.
TRIP_COLUMNS: tuple[str, ...] = ("taxi_type", *FEED_COLUMNS, "ehail_fee", "trip_type")

MONTH_SHORT = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
MONTH_FULL = (
    "January", "February", "March", "April", "May", "June", "July", "August", "September",
    "October", "November", "December",
)

CALENDAR_PARTS = (("year", F.year), ("month", F.month), ("day", F.dayofmonth), ("hour", F.hour),
                  ("minute", F.minute), ("second", F.second))

PARTITION_COLUMNS = ("taxi_type", "trip_year", "trip_month")


def add_default_columns(df: DataFrame, defaults: dict[str, tuple[object, str]]) -> DataFrame:
    """Add typed constant columns for fields a feed lacks."""
    return df.withColumns({c: F.lit(v).cast(t) for c, (v, t) in defaults.items()})


def align_feed(feed: DataFrame, taxi_type: str, defaults: dict[str, tuple[object, str]] | None = None) -> DataFrame:
    """Distinct whole rows of one feed in the unified layout, tagged with its taxi type."""
    rows = feed.distinct()
    if defaults:
        rows = add_default_columns(rows, {c: d for c, d in defaults.items() if c not in feed.columns})
    return rows.select(F.lit(taxi_type).alias("taxi_type"), *FEED_COLUMNS, "ehail_fee", "trip_type")


def union_feeds(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Both feeds, each de-duplicated on its own, concatenated (no cross-feed de-duplication)."""
    return align_feed(yellow, "yellow", YELLOW_DEFAULTS).unionByName(align_feed(green, "green"))


def enrich_trips(
    trips: DataFrame,
    zones: DataFrame,
    rate_codes: DataFrame,
    payment_types: DataFrame,
    trip_types: DataFrame,
    vendors: DataFrame,
) -> DataFrame:
    """Vendor, rate, payment, trip type, month and zone labels looked up by code.

    Every lookup is a left join to a small, broadcast table, so the trips are never
    shuffled for labelling. Yellow trips get an empty trip type description.
    """
    t = label_join(trips, vendors, F.col("vendor_id"), "vendor_id",
                   {"abbreviation": "vendor_abbreviation", "description": "vendor_description"}, "v")
    t = label_join(t, rate_codes, F.col("rate_code_id"), "rate_code_id",
                   {"description": "rate_code_description"}, "r")
    t = label_join(t, payment_types, F.col("payment_type"), "payment_type",
                   {"description": "payment_type_description"}, "p")
    t = label_join(t, trip_types, F.col("trip_type"), "trip_type", {"description": "_trip_type_desc"}, "tt")
    for side in ("pickup", "dropoff"):
        t = label_join(t, zones, F.col(f"{side}_location_id"), "location_id",
                       {"borough": f"{side}_borough", "zone": f"{side}_zone", "service_zone": f"{side}_service_zone"},
                       f"z{side}")
    month = F.month("pickup_datetime")
    return t.select(
        *trips.columns,
        "vendor_abbreviation", "vendor_description", "rate_code_description", "payment_type_description",
        F.when(F.col("taxi_type") == "yellow", F.lit("")).otherwise(F.col("_trip_type_desc")).alias("trip_type_description"),
        F.element_at(F.array(*[F.lit(m) for m in MONTH_SHORT]), month).alias("month_name_short"),
        F.element_at(F.array(*[F.lit(m) for m in MONTH_FULL]), month).alias("month_name_full"),
        "pickup_borough", "pickup_zone", "pickup_service_zone",
        "dropoff_borough", "dropoff_zone", "dropoff_service_zone",
    )


def add_calendar_columns(trips: DataFrame) -> DataFrame:
    """Pickup and drop-off year..second plus ``trip_year`` and ``trip_month`` (wall clock)."""
    cols = {}
    for side in ("pickup", "dropoff"):
        for part, fn in CALENDAR_PARTS:
            cols[f"{side}_{part}"] = fn(f"{side}_datetime").cast("int")
    cols["trip_year"] = F.year("pickup_datetime").cast("int")
    cols["trip_month"] = F.month("pickup_datetime").cast("int")
    return trips.withColumns(cols)


def gather_partitions(trips: DataFrame) -> DataFrame:
    """Bring the trips of each partition of the trips table together.

    Meant for trips without labels and calendar columns, which more than double a row. Those are
    then added where the trips lie, and a write by partition needs no further shuffle.
    """
    keys = {"_year": F.year("pickup_datetime"), "_month": F.month("pickup_datetime")}
    return trips.withColumns(keys).hint("rebalance", "taxi_type", *keys).drop(*keys)


def unified_trips(
    yellow: DataFrame,
    green: DataFrame,
    zones: DataFrame,
    rate_codes: DataFrame,
    payment_types: DataFrame,
    trip_types: DataFrame,
    vendors: DataFrame,
    gathered: bool = False,
) -> DataFrame:
    """The trips table the reports read: union, labels and calendar columns.

    ``gathered`` trips lie together by partition, ready to be written.
    """
    trips = union_feeds(yellow, green)
    if gathered:
        trips = gather_partitions(trips)
    return add_calendar_columns(enrich_trips(trips, zones, rate_codes, payment_types, trip_types, vendors))


# ---------------------------------------------------------------- reports over the trips table


def trips_by_type(trips: DataFrame) -> DataFrame:
    return trips.groupBy("taxi_type").agg(F.count(F.lit(1)).alias("trip_count"))


def revenue_by_type(trips: DataFrame) -> DataFrame:
    """Sum of ``total_amount`` (tips included, disputes negative) per taxi type."""
    return trips.groupBy("taxi_type").agg(F.sum("total_amount").alias("revenue"))


def revenue_share(trips: DataFrame) -> DataFrame:
    """Revenue per type and its share of all revenue (window over the aggregated rows only)."""
    rev = revenue_by_type(trips)
    return rev.withColumn("share", F.col("revenue") / F.sum("revenue").over(Window.partitionBy()))


def in_years(first: int, last: int):
    """Trips of these years: the partition column prunes folders, the pickup range row groups."""
    return F.col("trip_year").between(first, last) & pickup_in_years(first, last)


def trip_trend(trips: DataFrame, first: int = 2014, last: int = 2017) -> DataFrame:
    return (
        trips.where(in_years(first, last))
        .groupBy("taxi_type", "trip_year")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("taxi_type", "trip_year")
    )


def monthly_trips(trips: DataFrame, year: int = 2016) -> DataFrame:
    return (
        trips.where(in_years(year, year))
        .groupBy("taxi_type", "trip_month")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("taxi_type", "trip_month")
    )


def avg_distance(trips: DataFrame) -> DataFrame:
    return trips.groupBy("taxi_type").agg(F.round(F.avg("trip_distance"), 2).alias("trip_distance_miles"))


def avg_amount(trips: DataFrame) -> DataFrame:
    return trips.groupBy("taxi_type").agg(F.round(F.avg("total_amount"), 2).alias("avg_total_amount"))


def tipless_trips(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("tip_amount") == 0).groupBy("taxi_type").agg(F.count(F.lit(1)).alias("tipless_count"))


def no_charge_trips(trips: DataFrame) -> DataFrame:
    return (
        trips.where((F.col("payment_type_description") == "No charge") & (F.col("total_amount") == 0))
        .groupBy("taxi_type")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )


def trips_by_payment(trips: DataFrame) -> DataFrame:
    return trips.groupBy("payment_type_description").agg(F.count(F.lit(1)).alias("trip_count"))


def trips_by_year(trips: DataFrame) -> DataFrame:
    return trips.groupBy("taxi_type", "trip_year").agg(F.count(F.lit(1)).alias("trip_count"))


def trips_by_hour(trips: DataFrame) -> DataFrame:
    return trips.groupBy("taxi_type", "trip_year", "pickup_hour").agg(F.count(F.lit(1)).alias("trip_count"))


def pickup_in_years(first: int, last: int):
    """Pickups from one calendar year to another, both included, as a range on the raw timestamp.

    Unlike a comparison of ``year(pickup_datetime)`` the range reaches the Parquet scan as pushed
    filters, so row groups of other years are skipped.
    """
    ts = F.col("pickup_datetime")
    lo = F.make_timestamp_ntz(F.lit(first), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(F.lit(last + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return (ts >= lo) & (ts < hi)


def top_routes(yellow: DataFrame, zones: DataFrame, year: int = 2016, k: int = 3) -> DataFrame:
    """The ``k`` busiest (pickup zone, drop-off zone) pairs of one year in the raw yellow feed.

    Repeated rows count. Zones named ``NV`` or unnamed are left out. The year filter is
    pushed to the scan and the top-k is a single ordered take.
    """
    rows = yellow.where(pickup_in_years(year, year)).select("pickup_location_id", "dropoff_location_id")
    rows = label_join(rows, zones, F.col("pickup_location_id"), "location_id", {"zone": "pickup_zone"}, "pz")
    rows = label_join(rows, zones, F.col("dropoff_location_id"), "location_id", {"zone": "dropoff_zone"}, "dz")
    named = F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull()
    named = named & (F.col("pickup_zone") != "NV") & (F.col("dropoff_zone") != "NV")
    return (
        rows.where(named)
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy(F.desc("trip_count"), "pickup_zone", "dropoff_zone")
        .limit(k)
    )


def hourly_trips(yellow: DataFrame, year: int = 2016) -> DataFrame:
    """Trips per pickup hour of one year in the raw yellow feed (repeats count)."""
    return (
        yellow.where(pickup_in_years(year, year))
        .groupBy(F.hour("pickup_datetime").cast("int").alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("pickup_hour")
    )
