import pytest
from pyspark.sql import Row

from presswork.operators import lifespan as ops
from presswork.operators import lifespan_sql as sql
from presswork.plans import lifespan as jobs
from tests.oracle import assert_same

CASES = [
    ("project_replacements", sql.PROJECT_REPLACEMENTS_SQL, False),
    ("valid_replacements", sql.VALID_REPLACEMENTS_SQL, False),
    ("exclude_early_failures", sql.EXCLUDE_EARLY_FAILURES_SQL, False),
    ("run_lifespan_stats", sql.RUN_LIFESPAN_STATS_SQL, False),
    ("attach_run_stats", sql.ATTACH_RUN_STATS_SQL, False),
    ("segment_lifespan_stats", sql.SEGMENT_LIFESPAN_STATS_SQL, False),
    ("run_stdev_window", sql.RUN_STDEV_WINDOW_SQL, False),
    ("install_lifespan", sql.INSTALL_LIFESPAN_SQL, False),
    ("serial_usage", sql.SERIAL_USAGE_SQL, True),
    ("repeated_serials", sql.REPEATED_SERIALS_SQL, True),
    ("reuse_histogram", sql.REUSE_HISTOGRAM_SQL, True),
    ("trace_replacements", sql.TRACE_REPLACEMENTS_SQL, False),
    ("parse_change_times", sql.PARSE_CHANGE_TIMES_SQL, False),
    ("scalar_strings", sql.SCALAR_STRINGS_SQL, False),
    ("scalar_dates", sql.SCALAR_DATES_SQL, False),
    ("scalar_math", sql.SCALAR_MATH_SQL, False),
]


@pytest.mark.parametrize("name,statement,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, statement, ordered):
    assert_same(getattr(jobs, name)(spark, sf), statement, sf, ordered=ordered)


def test_serial_history_order(spark, sf):
    df = jobs.serial_history(spark, sf)
    assert_same(df, sql.SERIAL_HISTORY_SQL, sf, ordered=False)
    keys = [(r["BLANKETS_ID"].upper(), r["Replacement_DateTime"]) for r in df.collect()]
    for (a, ta), (b, tb) in zip(keys, keys[1:]):
        assert a < b or (a == b and ta >= tb)


def _events(spark, rows):
    schema = "Impact_RowID bigint, BLANKETS_ID string, Optimized_Lifespan int, Press_Serial_Number int, ROR string"
    return spark.createDataFrame(rows, schema)


def test_run_statistics_worked_example(spark):
    rows = [(i, "RUN0001" + f"{i:03d}000", v, 1, "x") for i, v in enumerate([1, 2, 3, 10])]
    rows.append((9, "RUN0002001000", 7, 1, "x"))
    rows.append((10, None, 5, 1, "x"))
    df = _events(spark, rows).select(
        "Impact_RowID", "BLANKETS_ID", "Optimized_Lifespan", "Press_Serial_Number", "ROR",
        *[__import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("string").alias(c)
          for c in ("Replacement_DateTime",)]
    )
    out = {r["Run_Number"]: r for r in ops.run_lifespan_stats(df).collect()}
    r = out["RUN0001"]
    assert (r[1], r[2], r[3], r[4], r[5]) == (16, 4, 4, 2, 4)
    assert out["RUN0002"]["Lifespan_Stdev"] is None
    assert out[None]["Count_Blankets_Per_Run"] == 0
    assert out[None]["Median_Lifespan_Per_Run"] == 5


def test_exact_median_spread_over_partitions(spark):
    # One run holds most rows; the rank search must still find the exact lower median.
    from pyspark.sql import functions as F
    from presswork.operators.ranks import exact_median

    big = spark.range(0, 20001).select(F.lit("HOT").alias("g"), ((F.col("id") * 7919) % 20001).alias("v"))
    small = spark.createDataFrame([("A", 5), ("A", 1), ("A", 3), ("A", 3)], "g string, v long")
    df = big.unionByName(small)
    med = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v").collect()}
    assert med == {"HOT": 10000, "A": 3}


def test_install_lifespan_example(spark):
    rows = [(1, "AB", 5, 7, "x"), (2, "ab", 9, 7, "x"), (3, "AB", 4, 7, "y"), (4, "AB", 2, 7, None)]
    out = ops.install_lifespan(_events(spark, rows)).collect()
    assert [(r["SN_Key"], r["lifespan"], r["ROR_PER_SN"]) for r in out] == [("7AB", 15, 2)]


def test_median_approx_is_close(spark, sf):
    exact = {r["Run_Number"]: r["Median_Lifespan_Per_Run"] for r in jobs.run_lifespan_stats(spark, sf).collect()}
    approx = {r["Run_Number"]: r["Median_Lifespan_Per_Run"] for r in jobs.run_lifespan_median_approx(spark, sf).collect()}
    assert approx.keys() == exact.keys()
    # Small runs: the sketch keeps every value, so it is exact.
    assert approx == exact


def test_valid_ids_only(spark):
    rows = [Row(BLANKETS_ID=" RUN000100100", Is_Lifespan_Official="YES", Product_Group="G")]
    df = spark.createDataFrame(rows)
    assert df.where(ops.well_formed()).count() == 1
