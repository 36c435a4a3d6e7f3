"""Where replacements meet units, and the combined trips report."""

from pyspark.sql import functions as F

from presswork.operators import lifespan as ops
from presswork.plans import datasets, lifespan, trips


def test_ids_match_whatever_their_case_and_padding(spark):
    events = spark.createDataFrame(
        [(1, "AB12345678001", 5), (2, "\u00a0 ab12345678001\n", 6), (3, "zz", 7), (4, None, 8), (5, "  ", 9)],
        "Impact_RowID long, BLANKETS_ID string, Optimized_Lifespan int",
    )
    units = spark.createDataFrame(
        [("R1", "AB12345678", "P"), ("R1", "AB12345678", "P"), ("R1", "AB12345678", "F"), ("R2", " ", "P"), ("R3", None, "P")],
        "Run_Number string, Blanket_Serial_Number string, BLK_Quality_Status_Flag string",
    )
    got = ops.trace_normalized_serials(events, units).select("Impact_RowID", "BLK_Quality_Status_Flag", "match").collect()
    assert sorted(map(tuple, got), key=str) == [
        (1, "F", "exact"), (1, "P", "exact"), (2, "F", "normalised"), (2, "P", "normalised"),
        (3, None, "none"), (4, None, "none"), (5, None, "none")]


def test_untraced_replacements_are_published(spark, tiny):
    traced = lifespan.trace_normalized_serials(spark, tiny)
    assert spark.table("loading.untraced_replacements").count() == traced.where("match = 'none'").count()


def test_losses_add_up_to_the_certified_rows(spark, sf):
    losses = datasets.certified_losses(spark, sf)
    total, events = losses.agg(F.sum("certified_rows"), F.count("*")).first()
    assert total == datasets.lifespan_dataset(spark, sf).count() > 0
    assert events == spark.read.parquet(f"{sf}/field_replacements.parquet").count()
    assert losses.where("(outcome = 'certified') != (certified_rows > 0)").isEmpty()


def test_report_reads_the_published_table(spark, tiny):
    trips.materialize_trips(spark, tiny)
    report = trips.trips_report(spark)
    rows = {(r["item"], r["period"]): r["value"] for r in report.where("report = 'monthly_trips'").collect()}
    want = {(r["taxi_type"], r["trip_month"]): r["trip_count"] for r in trips.monthly_trips(spark, tiny).collect()}
    assert rows == want and report.select("report").distinct().count() == len(trips.REPORTS)
