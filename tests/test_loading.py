import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from presswork.operators import profiling
from presswork.operators import protect
from presswork.plans import ingestion
from presswork.sources import calendar, ingest, schemas
from presswork.sources.extracts import conform
from presswork.sources.writers import count_data_files, sized_file_count, write_sized


def _new_dir(name):
    return os.path.join(tempfile.mkdtemp(prefix="presswork-test-"), name)


def test_text_load_round_trip(spark, tiny):
    src = spark.read.parquet(f"{tiny}/unit_inspections.parquet")
    text = _new_dir("text")
    fmt = "yyyy-MM-dd HH:mm:ss"
    src.write.option("sep", "\t").option("header", True).option("timestampNTZFormat", fmt).csv(text)
    spec = ingest.TextExtract("unit_inspections", text, schemas.UNIT_INSPECTIONS, "\t", timestamp_format=fmt)
    [row] = ingest.ingest_text(spark, spec, _new_dir("landing"), "landing.units_text_test").collect()
    assert row["rows_read"] == row["rows_written"] == src.count()
    loaded = spark.table("landing.units_text_test")
    # Empty strings may come back as NULL: compare with them folded.
    fold = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
            for c, t in src.dtypes]
    assert sorted(map(tuple, src.select(fold).collect()), key=str) == sorted(map(tuple, loaded.select(fold).collect()), key=str)


def test_unparsable_fields_become_null(spark):
    text = _new_dir("bad")
    os.makedirs(text)
    with open(os.path.join(text, "part.txt"), "w") as fh:
        fh.write("a|b\n1|x\nnot-a-number|y\n")
    spec = ingest.TextExtract("codes", text, "rate_code_id int, description string", "|")
    [row] = ingest.ingest_text(spark, spec, _new_dir("out"), "landing.codes_test").collect()
    assert row["rows_read"] == 2
    got = sorted(map(tuple, spark.table("landing.codes_test").collect()), key=str)
    assert got == sorted([(1, "x"), (None, "y")], key=str)


def test_rerun_replaces_output(spark, tiny):
    df = spark.read.parquet(f"{tiny}/rate_codes.parquet")
    dest = _new_dir("codes")
    ingest.land(df, "landing.rates_test", dest)
    ingest.land(df, "landing.rates_test", dest)
    assert spark.table("landing.rates_test").count() == df.count()


def test_increment_replaces_only_its_dates(spark):
    schema = "v int, ETL_DATE timestamp_ntz"
    d1, d2 = datetime.datetime(2024, 1, 1, 5), datetime.datetime(2024, 1, 2, 5)
    dest = _new_dir("inc")
    ingest.ingest_increment(spark.createDataFrame([(1, d1), (2, d2)], schema), dest)
    again = spark.createDataFrame([(3, d2), (3, d2)], schema)
    out = {r["load_date"]: r["rows"] for r in ingest.ingest_increment(again, dest).collect()}
    assert out == {datetime.date(2024, 1, 2): 2}
    once = sorted(map(tuple, spark.read.parquet(dest).collect()), key=str)
    ingest.ingest_increment(again, dest)
    assert sorted(map(tuple, spark.read.parquet(dest).collect()), key=str) == once
    assert sorted(r["v"] for r in spark.read.parquet(dest).collect()) == [1, 3, 3]


def test_conform_casts_and_fills(spark):
    df = spark.createDataFrame([("7", "x")], "analyst string, extra string")
    out = conform(df, "analyst int, date string")
    assert out.dtypes == [("analyst", "int"), ("date", "string")]
    assert out.first()["analyst"] == 7 and out.first()["date"] is None


def test_sized_write_file_count(spark, tiny):
    assert sized_file_count(10 * 2**20) == 1
    assert sized_file_count(2000 * 2**20, target_mb=128) == 2
    df = spark.read.parquet(f"{tiny}/sensor_samples.parquet")
    out = _new_dir("sized")
    write_sized(df, out, 3)
    assert count_data_files(spark, out) == 3 and spark.read.parquet(out).count() == df.count()


def test_land_manufacturing_and_inventory(spark, tiny):
    counts = {r["table_name"]: (r["rows_read"], r["rows_written"]) for r in ingestion.land_manufacturing(spark, tiny).collect()}
    for t in ("sensor_samples", "unit_inspections", "field_replacements"):
        n = spark.read.parquet(f"{tiny}/{t}.parquet").count()
        assert counts[t] == (n, n)
    inv = ingestion.table_inventory(spark, tiny).collect()
    types = {(r["table_name"], r["column_name"]): r["data_type"] for r in inv}
    assert types[("landing.sensor_samples", "SAMPLE_Date")] == "timestamp_ntz"
    assert types[("landing.field_replacements", "Impact_RowID")] == "bigint"
    assert len(inv) == 27 + 12 + 34


def test_encryption_round_trip(spark, tiny):
    df = spark.read.parquet(f"{tiny}/field_replacements.parquet").select("Impact_RowID", "Customer_Name", "End_User_Code")
    key = bytes(range(32))  # a made-up key for the test
    enc = protect.encrypt_columns(df, protect.CUSTOMER_COLUMNS, key)
    assert dict(enc.dtypes)["Customer_Name"] == "binary"
    back = protect.decrypt_columns(enc, protect.CUSTOMER_COLUMNS, key)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    with pytest.raises(Exception):
        protect.decrypt_columns(enc.where(F.col("Customer_Name").isNotNull()), protect.CUSTOMER_COLUMNS,
                                bytes(32)).collect()


def test_legacy_calendar_keeps_early_days(spark):
    days = [datetime.date(1200, 3, 1), datetime.date(1582, 10, 4), datetime.date(2020, 5, 17)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    src, dest = _new_dir("legacy"), _new_dir("fixed")
    calendar.write_legacy_calendar(df, src)
    out = calendar.migrate_legacy_calendar(spark, src, dest)
    assert sorted(r["d"] for r in out.collect()) == days


def test_sample_is_repeatable_and_a_sub_multiset(spark, sf):
    df = spark.read.parquet(f"{sf}/sensor_samples.parquet")
    a = profiling.sample_rows(df, 0.05, 42)
    b = profiling.sample_rows(df.repartition(13), 0.05, 42)
    rows_a = sorted(str(tuple(r)) for r in a.collect())
    assert rows_a == sorted(str(tuple(r)) for r in b.collect())
    n = df.count()
    assert abs(len(rows_a) - 0.05 * n) <= 5 * (n * 0.05 * 0.95) ** 0.5
    counts = {}
    for r in df.collect():
        counts[str(tuple(r))] = counts.get(str(tuple(r)), 0) + 1
    for r in rows_a:
        counts[r] -= 1
        assert counts[r] >= 0


def test_file_row_sample_ignores_task_split(spark, sf):
    from presswork.plans import profiling as jobs

    a = jobs.sample_rows(spark, sf, 0.05, 7)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        b = jobs.sample_rows(spark, sf, 0.05, 7)
        rows_b = sorted(str(tuple(r)) for r in b.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows_a = sorted(str(tuple(r)) for r in a.collect())
    assert rows_a == rows_b
    n = spark.read.parquet(f"{sf}/sensor_samples.parquet").count()
    assert abs(len(rows_a) - 0.05 * n) <= 5 * (n * 0.05 * 0.95) ** 0.5
    assert a.columns == spark.read.parquet(f"{sf}/sensor_samples.parquet").columns


def test_inferred_text_and_delimited_export(spark):
    from presswork.sources.extracts import read_delimited
    from presswork.sources.writers import write_delimited

    df = spark.createDataFrame([(1, "a|b", 2.5), (2, None, None)], "id int, s string, x double")
    out = _new_dir("pipe")
    write_delimited(df, out, sep="|")
    back = read_delimited(spark, out, schema=None, sep="|")
    assert dict(back.dtypes) == {"id": "int", "s": "string", "x": "double"}
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_reload_table_keeps_definition(spark, tiny):
    from presswork.sources.catalog import reload_table

    df = spark.read.parquet(f"{tiny}/trip_types.parquet")
    ingest.land(df, "landing.trip_types_reload", _new_dir("tt"))
    reload_table(df.limit(1), "landing.trip_types_reload")
    assert spark.table("landing.trip_types_reload").count() == 1
    assert spark.table("landing.trip_types_reload").columns == df.columns
