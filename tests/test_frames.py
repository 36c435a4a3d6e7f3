import os
import tempfile

import pytest

from presswork.functions.text import composite_key, normalize_serial
from presswork.operators import frames
from presswork.sources import catalog
from presswork.sources.writers import append_table, save_table


def test_sanitize_columns(spark):
    df = spark.createDataFrame([(1, 2)], "`A B(name_edited)` int, `IR2 Median` int")
    assert frames.sanitize_columns(df).columns == ["A_B", "IR2"]
    clash = spark.createDataFrame([(1, 2)], "`A B` int, `A_B` int")
    with pytest.raises(ValueError):
        frames.sanitize_columns(clash)


def test_unions(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    assert sorted(r["x"] for r in frames.union_distinct([a, b]).collect()) == [1, 2, 3]
    tagged = frames.union_tagged({"high": a, "low": b}, "kind").collect()
    assert sorted((r["kind"], r["x"]) for r in tagged) == [("high", 1), ("high", 1), ("high", 2), ("low", 2), ("low", 3)]


def test_serial_and_keys(spark):
    df = spark.createDataFrame([(" \tabc0001001000\n", 7), (None, 1)], "s string, p int")
    out = df.select(normalize_serial("s").alias("n"), composite_key("p", "s", sep="|").alias("k")).collect()
    assert out[0]["n"] == "ABC0001001" and out[1]["n"] is None and out[1]["k"] is None


def test_table_helpers(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="presswork-tbl-"), "t")
    catalog.ensure_database(spark, "scratch")
    df = spark.createDataFrame([(1, "a", 2024), (2, "b", 2025)], "id int, v string, year int")
    save_table(df, "scratch.t", path, partition_by=("year",))
    assert catalog.read_table(spark, "scratch.t", "year = 2025").count() == 1
    append_table(spark.createDataFrame([("c", 2025, 3)], "v string, year int, id int"), "scratch.t")
    assert spark.table("scratch.t").count() == 3
    frames.publish_view(spark.table("scratch.t"), "t_view")
    assert spark.sql("SELECT count(*) AS n FROM t_view").first()["n"] == 3


def test_republish_keeps_earlier_readers(spark):
    from presswork.plans.zones import publish

    first = publish(spark.createDataFrame([(1,)], "x int"), "scratch", "versions")
    second = publish(spark.createDataFrame([(2,), (3,)], "x int"), "scratch", "versions")
    assert [r["x"] for r in first.collect()] == [1]
    assert sorted(r["x"] for r in second.collect()) == [2, 3]
    assert sorted(r["x"] for r in spark.table("scratch.versions").collect()) == [2, 3]


def test_sizing_and_scoped_settings(spark):
    from presswork.session import scoped_conf, sizing

    big = sizing(100 * 2**40, cores=8000)
    assert big["spark.sql.shuffle.partitions"] == "100000"
    small = sizing(10 * 2**20, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with scoped_conf(spark, {"spark.sql.shuffle.partitions": small["spark.sql.shuffle.partitions"]}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "16"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
