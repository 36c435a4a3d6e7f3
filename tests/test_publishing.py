import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from presswork.operators import profiling, protect
from presswork.operators.ranks import exact_median
from presswork.plans import features
from presswork.plans.zones import publish, zone_path
from presswork.session import scoped_conf
from presswork.sources import ingest
from presswork.sources.catalog import set_column_comments


@pytest.mark.parametrize("by", [(), ("k",)])
def test_a_failed_publish_leaves_the_old_rows(spark, by):
    name = f"kept_{len(by)}"
    rows = spark.range(10).select("id", (F.col("id") % 2).alias("k"))
    publish(rows, "reports", name, by)
    set_column_comments(spark, f"reports.{name}", {"id": "a number"})
    broken = rows.withColumn("id", F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")))
    with pytest.raises(Exception, match="stop"):
        publish(broken, "reports", name, by)
    assert spark.table(f"reports.{name}").count() == 10
    publish(rows.limit(4), "reports", name, by)
    assert spark.table(f"reports.{name}").count() == 4


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_medians_do_not_depend_on_exchange_reuse(spark, reuse):
    rows = spark.range(20000).select((F.col("id") % 3).alias("g"), F.pmod(F.xxhash64("id"), F.lit(977)).alias("v"))
    with scoped_conf(spark, {"spark.sql.exchange.reuse": reuse}):
        got = {r["g"]: r["median"] for r in exact_median(rows, ["g"], "v").collect()}
    want = {r["g"]: r["m"] for r in rows.groupBy("g").agg(F.expr("percentile_disc(0.5) within group (order by v)").alias("m")).collect()}
    assert got == want


def test_the_key_is_in_no_plan(spark):
    key = bytes(range(100, 132))  # made up for the test
    df = spark.createDataFrame([("Ann",), (None,)], "name string")
    hidden = protect.encrypt_columns(df, ["name"], key)
    plan = hidden._jdf.queryExecution().toString().lower()
    assert key.hex() not in plan and str(list(key))[1:20] not in plan
    assert {r["name"] for r in protect.decrypt_columns(hidden, ["name"], key).collect()} == {"Ann", None}


def test_a_sample_does_not_depend_on_files(spark, sf):
    rows = spark.read.parquet(f"{sf}/sensor_samples.parquet").select("Batch", "Parameter_Name", "SAMPLE_Mean")
    path = tempfile.mkdtemp(prefix="presswork-sample-") + "/rows"
    rows.repartition(5).write.parquet(path)
    draw = lambda df: sorted(map(str, profiling.sample_rows(df, 0.01, 3).collect()))
    assert draw(rows) == draw(spark.read.parquet(path)) != []


def test_an_increment_reports_its_own_dates_only(spark):
    dest = tempfile.mkdtemp(prefix="presswork-dates-") + "/t"
    day = lambda d: datetime.datetime(2020, 1, d)
    schema = "x int, ETL_DATE timestamp_ntz"
    ingest.ingest_increment(spark.createDataFrame([(1, day(2))], schema), dest)
    got = ingest.ingest_increment(spark.createDataFrame([(2, day(1)), (3, day(3)), (4, day(3))], schema), dest)
    assert [(r["load_date"].day, r["rows"]) for r in got.orderBy("load_date").collect()] == [(1, 1), (3, 2)]
    with pytest.raises(ValueError, match="without a load date"):
        ingest.ingest_increment(spark.createDataFrame([(5, None), (6, day(1))], schema), dest)
    assert spark.read.parquet(dest).count() == 4


def test_name_pairs_are_written_as_text(spark, tiny):
    pairs = features.parameter_name_audit(spark, tiny)
    text = spark.read.option("sep", "\t").option("header", True).option("multiLine", True).csv(zone_path(spark, "loading", "parameter_names"))
    assert text.columns == ["Parameter_Name", "Parameter_Name_fix"] and text.count() == pairs.count()
