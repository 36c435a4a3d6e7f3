"""Run features kept current load by load equal a pivot of all samples."""

import pytest
from pyspark.sql import functions as F

from presswork.plans import features
from presswork.plans.run_features import RunFeatureStore, refresh_run_features
from presswork.session import fresh_dir
from tests.oracle import rows_of

SAMPLES = "Product string, Batch string, Parameter_Name string, SAMPLE_Mean double, SAMPLE_Median double"


def _rows(df, columns):
    return sorted(rows_of(df.select(*(F.col(f"`{c}`") for c in columns)).toPandas()))


def test_equals_the_pivot_of_all_samples(spark, sf):
    found, whole = refresh_run_features(spark, sf), features.pivot_features(spark, sf)
    assert set(found.columns) == {*whole.columns, "last_load", "loads"}
    assert _rows(found, whole.columns) == _rows(whole, whole.columns)
    years = features.samples(spark, sf).groupBy("Batch").agg(
        F.max(F.year("ETL_DATE")).alias("last_load"), F.count_distinct(F.year("ETL_DATE")).alias("loads"))
    assert found.select("Batch", "last_load", "loads").exceptAll(found.select("Batch").join(years, "Batch")).isEmpty()


@pytest.fixture
def store(spark):
    return RunFeatureStore(spark, fresh_dir(spark, "run_feature_test"), parts=4)


def test_a_load_changes_only_its_runs(spark, store):
    frame = lambda rows: spark.createDataFrame(rows, SAMPLES)
    first = frame([("p", "b1", "Speed", 1.0, None), ("p", "b2", "Speed", 2.0, None), ("q", "b2", "speed", 4.0, None)])
    again = frame([("p", "b2", "Speed", 2.0, None), ("p", "b2", "Speed", 5.0, None), ("p", "b2", "A Temp", 7.0, 8.0), ("p", "b3", None, 1.0, 1.0),
                   (None, "b4", "SPEED", 9.0, float("nan"))])
    assert store.apply(first, 2019) and store.apply(again, 2021)
    found = {(r["Product"], r["Batch"]): r for r in store.table().collect()}
    read = lambda key: (found[key]["SPEED_Mean"], found[key]["A_Temp_Median"], found[key]["last_load"], found[key]["loads"])
    assert read(("p", "b1")) == (1.0, None, 2019, 1)
    assert read(("p", "b2")) == (3.5, 8.0, 2021, 2) and read(("q", "b2")) == (4.0, None, 2021, 2)
    assert set(found) == {("p", "b1"), ("p", "b2"), ("q", "b2"), (None, "b4")}
    written = spark.read.parquet(f"{store.root}/wide/load=2021").select("Batch").distinct().collect()
    assert {r["Batch"] for r in written} == {"b2", "b4"}


def test_repeated_old_and_empty_loads(spark, store):
    rows = spark.createDataFrame([("p", "b1", "Speed", 1.0, None)], SAMPLES)
    assert store.table().isEmpty()
    assert store.apply(rows.limit(0), 1) and store.table().isEmpty()
    assert store.apply(rows, 2) and not store.apply(rows, 2) and not store.apply(rows, 1)
    assert [r["Speed_Mean"] for r in store.table().collect()] == [1.0]


def test_an_interrupted_load_is_applied_again(spark, store):
    rows = spark.createDataFrame([("p", "b1", "Speed", 1.0, None), ("p", "b1", "Speed", 3.0, None)], SAMPLES)
    store.apply(rows.limit(1), 1)
    spark.createDataFrame([("p", "b1", 9.0)], "Product string, Batch string, Speed_Mean double").write.parquet(f"{store.root}/wide/load=2")
    assert [r["Speed_Mean"] for r in store.table().collect()] == [1.0]
    store.apply(rows, 2)
    assert [r["Speed_Mean"] for r in store.table().collect()] == [2.0]
