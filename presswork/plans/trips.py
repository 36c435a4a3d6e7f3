"""Trips table and trip reports.

``materialize_trips`` rebuilds the unified, labelled trips table partitioned by taxi
type, year and month. The report jobs read the same rows; given a published table,
a year filter prunes partitions at the scan.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import trips as ops
from presswork.plans.zones import publish
from presswork.session import cut_lineage, scoped_conf, working_copies
from presswork.sources.catalog import table_location
from presswork.sources.extracts import read_declared
from presswork.sources.stores import overwrite_parts

LOOKUPS = ("taxi_zones", "rate_codes", "payment_types", "trip_types", "taxi_vendors")


def trips(spark: SparkSession, source_dir: str, gathered: bool = False) -> DataFrame:
    """The unified, labelled trips with calendar columns, built lazily from the feeds."""
    feeds = [read_declared(spark, source_dir, n) for n in ("yellow_trips", "green_trips", *LOOKUPS)]
    return ops.unified_trips(*feeds, gathered=gathered)


def trips_input(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """The trips the reports read: a published trips table when named, else built from the feeds.

    Reading the published table lets year and month filters prune its partitions and
    skips re-running the de-duplication and labelling.
    """
    return spark.table(table) if table else trips(spark, source_dir)


def union_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.union_feeds(read_declared(spark, source_dir, "yellow_trips"), read_declared(spark, source_dir, "green_trips"))


def enrich_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = union_feeds(spark, source_dir)
    return ops.enrich_trips(feeds, *[read_declared(spark, source_dir, n) for n in LOOKUPS])


def publish_gathered(trips: DataFrame, name: str) -> DataFrame:
    """Publish ``reports.<name>`` from trips that were gathered by partition before they were labelled.

    Labels and calendar columns make a trip up to three times as large, so a task is given a third
    of the usual bytes before them and holds no more than usual when it writes.
    """
    spark, size = trips.sparkSession, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    usual = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(size))
    with scoped_conf(spark, {size: str(usual // 3)}):
        return publish(trips, "reports", name, partition_by=ops.PARTITION_COLUMNS, gathered=True)


def materialize_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild ``reports.trips`` in full, partitioned by taxi type, year and month; return it.

    The returned table keeps the unified column order (a partitioned table lists its
    partition columns last).
    """
    t = trips(spark, source_dir, gathered=True)
    return publish_gathered(t, "trips").select(*t.columns)


def add_trips(table: str, delivery: DataFrame) -> DataFrame:
    """Bring later trips into a published trips table; return its partitions that ``delivery`` holds a trip for.

    A trip equal in all feed columns to one already there is not added again, whatever its
    labels were then. Only the partitions of the delivery are read and written; the files of
    all others stay as they are. A delivery without a new trip writes nothing.
    """
    spark = delivery.sparkSession
    with working_copies(spark):
        delivery = cut_lineage(delivery, "delivery")
        partitions = delivery.select(*ops.PARTITION_COLUMNS).distinct().collect()
        touched = reduce(Column.__or__, (
            reduce(Column.__and__, (F.col(c) == p[c] for c in ops.PARTITION_COLUMNS)) for p in partitions
        ), F.lit(False))
        present = spark.table(table).where(touched)
        same = reduce(Column.__and__, (delivery[c].eqNullSafe(present[c]) for c in ops.TRIP_COLUMNS))
        added = cut_lineage(delivery.join(present, same, "left_anti"), "new_trips")
        if not added.isEmpty():
            overwrite_parts(present.unionByName(added), table_location(spark, table), ops.PARTITION_COLUMNS)
            spark.catalog.refreshTable(table)
        return spark.createDataFrame(partitions, delivery.select(*ops.PARTITION_COLUMNS).schema)


def refresh_trips_partitions(
    spark: SparkSession, source_dir: str, first_until: datetime.date = datetime.date(2017, 1, 1),
    second_from: datetime.date = datetime.date(2016, 12, 1), name: str = "trips_by_delivery",
) -> DataFrame:
    """Publish the trips picked up before ``first_until``, then bring in those from ``second_from`` on.

    Trips between the two dates come twice. Returns the trips of every partition of the table
    and whether the second delivery held one for it.
    """
    feeds = [read_declared(spark, source_dir, n) for n in ("yellow_trips", "green_trips")]
    lookups = [read_declared(spark, source_dir, n) for n in LOOKUPS]
    day = lambda d: F.lit(d).cast("timestamp_ntz")
    deliver = lambda when, gathered=False: ops.unified_trips(*(feed.where(when) for feed in feeds), *lookups, gathered=gathered)
    publish_gathered(deliver(F.col("pickup_datetime") < day(first_until), gathered=True), name)
    table = f"reports.{name}"
    rewritten = add_trips(table, deliver(F.col("pickup_datetime") >= day(second_from))).withColumn("rewritten", F.lit(True))
    counts = spark.table(table).groupBy(*ops.PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("trip_count"))
    return counts.join(rewritten, list(ops.PARTITION_COLUMNS), "left").fillna(False, "rewritten")


def trips_by_type(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    return ops.trips_by_type(trips_input(spark, source_dir, table))


def revenue_by_type(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    return ops.revenue_by_type(trips_input(spark, source_dir, table))


def revenue_share(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    return ops.revenue_share(trips_input(spark, source_dir, table))


def trip_trend(spark: SparkSession, source_dir: str, first: int = 2014, last: int = 2017,
               table: str | None = None) -> DataFrame:
    return ops.trip_trend(trips_input(spark, source_dir, table), first, last)


def monthly_trips(spark: SparkSession, source_dir: str, year: int = 2016, table: str | None = None) -> DataFrame:
    return ops.monthly_trips(trips_input(spark, source_dir, table), year)


def avg_distance(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    return ops.avg_distance(trips_input(spark, source_dir, table))


def avg_amount(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    return ops.avg_amount(trips_input(spark, source_dir, table))


def tipless_trips(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    return ops.tipless_trips(trips_input(spark, source_dir, table))


def no_charge_trips(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    return ops.no_charge_trips(trips_input(spark, source_dir, table))


def trips_by_payment(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    return ops.trips_by_payment(trips_input(spark, source_dir, table))


def top_routes(spark: SparkSession, source_dir: str, year: int = 2016, k: int = 3) -> DataFrame:
    return ops.top_routes(read_declared(spark, source_dir, "yellow_trips"),
                          read_declared(spark, source_dir, "taxi_zones"), year, k)


def hourly_trips(spark: SparkSession, source_dir: str, year: int = 2016) -> DataFrame:
    return ops.hourly_trips(read_declared(spark, source_dir, "yellow_trips"), year)


REPORTS = (
    ops.trips_by_type, ops.revenue_by_type, ops.revenue_share, ops.trip_trend, ops.monthly_trips,
    ops.avg_distance, ops.avg_amount, ops.tipless_trips, ops.no_charge_trips, ops.trips_by_payment,
)


def trips_report(spark: SparkSession, table: str = "reports.trips") -> DataFrame:
    """All reports over the published trips table, as rows of report, item, period and value.

    ``period`` is the year or month of the reports that have one. Each report reads only its
    columns, and those of certain years only their partitions.
    """
    trips_table = spark.table(table)
    parts = []
    for report in REPORTS:
        rows = report(trips_table)
        period = next((F.col(c) for c in ("trip_year", "trip_month") if c in rows.columns), F.lit(None))
        parts.append(rows.select(
            F.lit(report.__name__).alias("report"), F.col(rows.columns[0]).alias("item"),
            period.cast("int").alias("period"), F.col(rows.columns[-1]).cast("double").alias("value"),
        ))
    return reduce(DataFrame.unionByName, parts)
