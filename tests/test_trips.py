import pytest
from pyspark.sql import functions as F

from presswork.operators import trips as ops
from presswork.operators import trips_sql as sql
from presswork.plans import trips as jobs
from tests.oracle import assert_same

CASES = [
    ("union_feeds", sql.UNION_FEEDS_SQL, False),
    ("enrich_trips", sql.ENRICH_TRIPS_SQL, False),
    ("trips", sql.TRIPS_SQL, False),
    ("trips_by_type", sql.TRIPS_BY_TYPE_SQL, False),
    ("revenue_by_type", sql.REVENUE_BY_TYPE_SQL, False),
    ("revenue_share", sql.REVENUE_SHARE_SQL, False),
    ("trip_trend", sql.TRIP_TREND_SQL, True),
    ("monthly_trips", sql.MONTHLY_TRIPS_SQL, True),
    ("avg_distance", sql.AVG_DISTANCE_SQL, False),
    ("avg_amount", sql.AVG_AMOUNT_SQL, False),
    ("tipless_trips", sql.TIPLESS_TRIPS_SQL, False),
    ("no_charge_trips", sql.NO_CHARGE_TRIPS_SQL, False),
    ("trips_by_payment", sql.TRIPS_BY_PAYMENT_SQL, False),
    ("top_routes", sql.TOP_ROUTES_SQL, True),
    ("hourly_trips", sql.HOURLY_TRIPS_SQL, True),
]


@pytest.mark.parametrize("name,statement,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, statement, ordered):
    assert_same(getattr(jobs, name)(spark, sf), statement, sf, ordered=ordered)


def test_materialized_table_prunes_years(spark, sf):
    table = jobs.materialize_trips(spark, sf)
    assert_same(table.select(*jobs.trips(spark, sf).columns), sql.TRIPS_SQL, sf)
    plan = table.where(F.col("trip_year") == 2016)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trip_year" in plan and "= 2016)" in plan


def test_repeat_in_one_feed_kept_across_feeds(spark):
    cols = ", ".join(f"{c} {t}" for c, t in [
        ("vendor_id", "int"), ("pickup_datetime", "timestamp_ntz"), ("dropoff_datetime", "timestamp_ntz"),
        ("store_and_fwd_flag", "string"), ("rate_code_id", "int"), ("pickup_location_id", "int"),
        ("dropoff_location_id", "int"), ("pickup_longitude", "double"), ("pickup_latitude", "double"),
        ("dropoff_longitude", "double"), ("dropoff_latitude", "double"), ("passenger_count", "int"),
        ("trip_distance", "double"), ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
        ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
        ("total_amount", "double"), ("payment_type", "int")])
    import datetime
    t = datetime.datetime(2016, 1, 1, 1, 2, 3)
    row = (1, t, t, None, 1, 5, 6, None, None, None, None, 1, 1.0, 2.0, 0.0, 0.5, 0.0, 0.0, 0.3, 2.8, 1)
    yellow = spark.createDataFrame([row, row], cols)
    green = spark.createDataFrame([(*row, None, 1)], cols + ", ehail_fee double, trip_type int")
    out = ops.union_feeds(yellow, green).collect()
    assert sorted(r["taxi_type"] for r in out) == ["green", "yellow"]
    y = [r for r in out if r["taxi_type"] == "yellow"][0]
    assert y["ehail_fee"] == 0.0 and y["trip_type"] == 0


def test_reports_from_published_table(spark, sf):
    jobs.materialize_trips(spark, sf)
    got = jobs.monthly_trips(spark, sf, table="reports.trips")
    assert_same(got, sql.MONTHLY_TRIPS_SQL, sf, ordered=True)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trip_year" in plan
    assert_same(jobs.trips_by_payment(spark, sf, table="reports.trips"), sql.TRIPS_BY_PAYMENT_SQL, sf)


def test_trips_are_gathered_before_they_are_labelled(spark, sf):
    """The shuffle by partition carries no label, and neither rows nor columns change."""
    gathered, plain = jobs.trips(spark, sf, gathered=True), jobs.trips(spark, sf)
    plan = gathered._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RebalancePartitions") == 1
    assert "_zone" not in plan[plan.index("RebalancePartitions"):].split("Aggregate")[0]
    assert gathered.columns == plain.columns
    rows = lambda df: sorted(r[0] for r in df.select(F.xxhash64(*df.columns)).collect())
    assert rows(gathered) == rows(plain)


def test_publishing_shuffles_by_partition_only_once(spark, sf, monkeypatch):
    """What is written is the gathered trips as they are, and the session's settings come back."""
    hints = []
    hint = type(spark.range(1)).hint
    monkeypatch.setattr(type(spark.range(1)), "hint", lambda df, name, *by: hints.append((name, "pickup_zone" in df.columns)) or hint(df, name, *by))
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    jobs.materialize_trips(spark, sf)
    assert hints == [("rebalance", False)]
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == size
