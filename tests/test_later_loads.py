"""Later loads, inferred types and frozen layouts. Small tables are made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from presswork.operators.frames import plain_names
from presswork.plans import features, ingestion
from presswork.session import fresh_dir
from presswork.sources import ingest
from presswork.sources.inference import infer_types, read_text_columns
from tests.oracle import rows_of


def test_the_increment_is_added_once(spark, sf):
    for _ in range(2):
        history, later = ingestion.append_load_increment(spark, sf, name="loads_twice").collect()
    samples = features.samples(spark, sf)
    cutoff = datetime.datetime(2021, 1, 1)
    assert history["last_load"] < cutoff <= later["first_load"]
    assert history["rows_after"] == history["rows_added"] == samples.where(F.col("ETL_DATE") < F.lit(cutoff)).count()
    assert later["rows_after"] == history["rows_added"] + later["rows_added"] == samples.count()
    increment = spark.sql("select * from loads_twice_increment")
    assert increment.count() == later["rows_added"]
    assert ingest.append_increment(increment, "landing.loads_twice") == 0
    digest = lambda df: sorted(r[0] for r in df.select(F.xxhash64(*samples.columns)).collect())
    assert digest(spark.table("landing.loads_twice")) == digest(samples)


@pytest.mark.parametrize("cutoff,stage", [(datetime.date(1990, 1, 1), 0), (datetime.date(2090, 1, 1), 1)])
def test_a_stage_without_rows(spark, tiny, cutoff, stage):
    row = ingestion.append_load_increment(spark, tiny, cutoff, "loads_empty").collect()[stage]
    assert (row["first_load"], row["last_load"], row["rows_added"]) == (None, None, 0)


CASES = {
    "int": ["1", "-2147483648", "", None, "+7"], "bigint": ["1", "2147483648"], "double": ["1", "2.5", "1.0E10", "NaN", "-Infinity"],
    "timestamp_ntz": ["2020-02-29 23:59:59", None], "string": ["1", "2", "x"], "string ": [" 1", "2"], "string  ": [None, ""],
    "string   ": ["2021-02-29 00:00:00"], "double ": ["99999999999999999999"], "string    ": ["1\n"], "string     ": ["2020-01-01"],
}


def test_types_need_every_field(spark):
    width = max(map(len, CASES.values()))
    columns = [[*v, *[None] * (width - len(v))] for v in CASES.values()]
    text = spark.createDataFrame(list(zip(*columns)), ", ".join(f"`c{i}` string" for i in range(len(columns))))
    assert list(infer_types(text).values()) == [kind.strip() for kind in CASES]
    many = spark.range(5000).select(F.when(F.col("id") == 4999, "word").otherwise(F.col("id").cast("string")).alias("a b"))
    assert infer_types(many) == {"a b": "string"} and infer_types(many.limit(0)) == {"a b": "string"}


def test_extracts_land_under_inferred_types(spark):
    rows = [("007 ", 'say "x", \\n', 1.5, None), ("8", " line\nbreak", float("nan"), datetime.datetime(2020, 1, 2, 3, 4, 5))]
    table = spark.createDataFrame(rows, "code string, note string, size double, at timestamp_ntz")
    path = fresh_dir(spark, "typed")
    table.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                        timestampNTZFormat="yyyy-MM-dd HH:mm:ss").csv(path)
    assert sorted(r["note"] for r in read_text_columns(spark, path, multi_line=True).collect()) == sorted(r[1] for r in rows)
    extract = ingest.TextExtract("typed", path, "code string, note string, size double, at string", ",")
    found = {r["column_name"]: (r["inferred_type"], r["differs"]) for r in ingestion.check_text_types(spark, [extract], True).collect()}
    assert found == {"code": ("string", False), "note": ("string", False), "size": ("double", False), "at": ("timestamp_ntz", True)}
    assert sorted(rows_of(spark.table("landing.typed_inferred").toPandas())) == sorted(rows_of(table.toPandas()))


def test_plain_names_never_merge():
    assert plain_names(["a b", "a-b", "A_B", "a_b_2", "é", "x"]) == ["a_b", "a_b_2", "A_B_3", "a_b_2_2", "_", "x"]


def test_new_runs_take_the_saved_layout(spark, sf):
    found = features.scale_new_runs(spark, sf).toPandas().set_index(["Product", "Batch"])
    wide = features.pivot_features(spark, sf).toPandas().set_index(["Product", "Batch"])
    start = features.samples(spark, sf).groupBy("Batch").agg(F.min("SAMPLE_Date").alias("d")).toPandas().set_index("Batch")["d"]
    is_old = wide.index.get_level_values("Batch").map(start) < datetime.datetime(2021, 1, 1)
    old, new = wide[is_old], wide[~is_old]
    layout = [c for c in old.columns if old[c].nunique() > 1]
    assert len(found) == len(new) > 0 and len(found.columns) == len(layout)
    saved = {r["feature"].lower(): r["name"] for r in spark.table("loading.feature_layout").collect()}
    for c in layout:
        want = (new[c] - old[c].min()) / (old[c].max() - old[c].min())
        assert (found[saved[c.lower()]].reindex(new.index) - want).abs().max() < 1e-9 or want.isna().all()
        assert found[saved[c.lower()]].isna().sum() == want.isna().sum()


def test_new_samples_leave_the_layout(spark):
    old = spark.createDataFrame([("p", "a", 1.0, 5.0, 3.0), ("p", "b", 3.0, 5.0, None)], "Product string, Batch string, `x y` double, same double, one double")
    layout = features.fit_layout(old)
    new = spark.createDataFrame([("p", "n", 7.0, 9.0), ("q", "n", float("nan"), 1.0)], "Product string, Batch string, `X Y` double, extra double")
    assert [tuple(r) for r in features.apply_layout(new, layout).collect()] == [("p", "n", 3.0), ("q", "n", None)]
    assert features.apply_layout(new.drop("X Y"), layout).columns == ["Product", "Batch", "x_y"]
