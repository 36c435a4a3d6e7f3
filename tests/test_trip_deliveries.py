"""Trips brought in later give the table that a full rebuild gives, and leave other partitions alone."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from presswork.plans import trips
from presswork.sources.catalog import table_location


def _files(spark, table):
    """Data files by partition folder."""
    root = table_location(spark, table).removeprefix("file:")
    found = {}
    for folder, _, names in os.walk(root):
        if own := {n for n in names if n.endswith(".parquet")}:
            found[os.path.relpath(folder, root)] = own
    return found


def _rows(df):
    return sorted(r[0] for r in df.select(F.xxhash64(*df.columns)).collect())


def test_table_equals_a_full_rebuild(spark, sf):
    found = trips.refresh_trips_partitions(spark, sf, name="delivered").collect()
    whole = trips.trips(spark, sf)
    table = spark.table("reports.delivered").select(*whole.columns)
    assert _rows(table) == _rows(whole)
    counts = {tuple(r[:3]): r["count"] for r in whole.groupBy("taxi_type", "trip_year", "trip_month").count().collect()}
    assert {tuple(r[:3]): r["trip_count"] for r in found} == counts
    assert all(r["rewritten"] == ((r["trip_year"], r["trip_month"]) >= (2016, 12)) for r in found)


@pytest.fixture
def table(spark, sf):
    trips.refresh_trips_partitions(spark, sf, name="delivered_again")
    return "reports.delivered_again"


def test_only_partitions_of_the_delivery_are_written(spark, sf, table):
    before = _files(spark, table)
    one = spark.table(table).where("trip_year = 2015 and trip_month = 3").limit(1)
    later = one.withColumn("fare_amount", F.lit(-12345.5)).unionByName(one.withColumn("vendor_description", F.lit("renamed")))
    partitions = trips.add_trips(table, later).collect()
    after = _files(spark, table)
    changed = {p for p in after if after[p] != before.get(p)}
    assert len(partitions) == 1 and changed == {"taxi_type={}/trip_year=2015/trip_month=3".format(partitions[0][0])}
    assert spark.table(table).where("fare_amount = -12345.5").count() == 1
    assert spark.table(table).where("vendor_description = 'renamed'").isEmpty()


def test_a_repeated_or_empty_delivery_writes_nothing(spark, sf, table):
    before = _files(spark, table)
    known = spark.table(table).where(F.col("pickup_datetime") >= F.lit(datetime.date(2016, 12, 1)))
    assert trips.add_trips(table, known).count() > 0 and trips.add_trips(table, known.limit(0)).isEmpty()
    assert _files(spark, table) == before


def test_a_new_partition_is_readable(spark, sf, table):
    new = spark.table(table).limit(1).withColumn("trip_year", F.lit(2031)).withColumn("pickup_datetime", F.expr("timestamp_ntz'2031-01-01 00:00:00'"))
    trips.add_trips(table, new)
    assert spark.table(table).where("trip_year = 2031").count() == 1


def test_first_delivery_is_gathered_before_it_is_labelled(spark, sf, monkeypatch):
    """Only the few partitions written again are shuffled with their labels."""
    labelled = []
    hint = type(spark.range(1)).hint
    monkeypatch.setattr(type(spark.range(1)), "hint", lambda df, name, *by: labelled.append("pickup_zone" in df.columns) or hint(df, name, *by))
    trips.refresh_trips_partitions(spark, sf, name="delivered_gathered")
    assert labelled == [False, True]
