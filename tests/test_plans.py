"""Physical plan properties: single scans, pushed filters, broadcast lookups, no Python in the hot path."""

import pytest

from presswork.plans import cleansing, datasets, features, profiling, trips, units


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_melt_scans_samples_once(spark, tiny):
    plan = plan_of(features.melt_statistics(spark, tiny))
    assert plan.count("FileScan parquet") == 1


def test_year_filter_reaches_scan(spark, tiny):
    plan = plan_of(trips.hourly_trips(spark, tiny))
    assert "PushedFilters: [IsNotNull(pickup_datetime), GreaterThanOrEqual(pickup_datetime,2016-01-01T00:00)" in plan


def test_lookups_are_broadcast(spark, tiny):
    plan = plan_of(trips.enrich_trips(spark, tiny))
    assert plan.count("BroadcastHashJoin") >= 6


def test_projection_is_pruned(spark, tiny):
    plan = plan_of(units.run_yield(spark, tiny))
    assert "ReadSchema: struct<Run_Number:string,Blanket_SEQ_NR:string,BLK_Quality_Status_Flag:string>" in plan


def test_hot_run_is_split_and_exact(spark):
    """One run holds a third of the events: the stats join is split, the median stays exact."""
    from pyspark.sql import functions as F

    from presswork.operators import lifespan as ops
    from presswork.session import scoped_conf

    n = 60000
    base = spark.range(n).select(
        F.col("id").alias("Impact_RowID"),
        F.when(F.col("id") % 3 == 0, F.lit("HOTRUN0")).otherwise(
            F.format_string("R%06d", (F.col("id") % 2000).cast("int"))).alias("_run"),
        (F.col("id") % 997).cast("int").alias("Optimized_Lifespan"),
    )
    events = base.select(
        "Impact_RowID",
        F.concat("_run", F.lpad((F.col("Impact_RowID") % 1000).cast("string"), 6, "0")).alias("BLANKETS_ID"),
        "Optimized_Lifespan",
        *[F.lit(None).cast("string").alias(c) for c in ops.EVENT_COLUMNS if c != "Optimized_Lifespan"],
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with scoped_conf(spark, settings):
        out = ops.attach_run_stats(events)
        rows = out.where(F.col("Run_Number") == "HOTRUN0").select("Median_Lifespan_Per_Run", "Count_Blankets_Per_Run").distinct().collect()
        out.collect()
        assert "SortMergeJoin(skew=true)" in plan_of(out)
    hot = sorted(i % 997 for i in range(0, n, 3))
    assert [(r[0], r[1]) for r in rows] == [(hot[(len(hot) + 1) // 2 - 1], len(hot))]


@pytest.mark.parametrize("job", [trips.trip_trend, trips.monthly_trips])
def test_report_years_reach_both_feeds(spark, tiny, job):
    plan = plan_of(job(spark, tiny))
    assert plan.count("GreaterThanOrEqual(pickup_datetime,201") == 2


def test_temperature_pivot_scans_once(spark, tiny):
    assert plan_of(profiling.monthly_temperature_pivot(spark, tiny)).count("FileScan parquet") == 1


def test_reports_leave_certified_tables_alone(spark, tiny, monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("published")

    monkeypatch.setattr(datasets, "publish", refuse)
    assert cleansing.null_report(spark, tiny).count() and cleansing.label_distribution(spark, tiny).count()
