import numpy as np
import pandas as pd
import pytest

from presswork.operators import cleansing, profiling
from presswork.plans import datasets
from presswork.plans import datasets_sql as sql
from presswork.plans import features
from tests.oracle import assert_same
from tests.test_features import brute_force_pivot

FIXED_LIFESPAN = [
    "Run_Number", "Blanket_Serial_Number", "Blanket_Legacy_Part_Nr", "Product_Engineering_Name", "Yield",
    "Press_Serial_Number", "Replacement_DateTime", "ROR", "Consumable_Type", "Optimized_Lifespan",
    "Is_Last_Replacement", "Consumable_Maturity", "DOA_Count", "DOP_Count", "Changed_Date_Time",
    "Replacement_Monthly_Date_Id", "ETL_Date", "Click_Charge", "Ownership", "Product_Number", "Description",
    "Product_Group", "Press_Group", "Family_type", "Series", "Press_Segment", "Current_SW_Version_ID",
    "Site_Region", "Total_Imperssion_Per_Run", "Count_Blankets_Per_Run", "Avg_Lifespan_Per_Run",
    "Median_Lifespan_Per_Run", "Lifespan_Stdev", "Product", "Batch",
]
FIXED_QUALITY = ["Run_Number", "Blanket_Serial_Number", "Blanket_Legacy_Part_Nr", "Product_Engineering_Name",
                 "BLK_Quality_Status_Flag", "Product", "Batch"]


def _features_match(df, source_dir):
    pdf = df.toPandas()
    wide = brute_force_pivot(source_dir)
    varying = [c for c in wide.columns if wide[c].dropna().nunique() > 1]
    feats = [c for c in pdf.columns if c in set(varying)]
    assert sorted(feats) == sorted(varying)
    idx = pd.MultiIndex.from_arrays([pdf["Product"].astype(object), pdf["Batch"]])
    want = wide.reindex(idx)
    for c in feats:
        np.testing.assert_allclose(pdf[c].to_numpy(float), want[c].to_numpy(float), rtol=1e-9, equal_nan=True)


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_lifespan_dataset(spark, data_root, source):
    src = f"{data_root}/{source}"
    df = datasets.lifespan_dataset(spark, src)
    assert df.columns[: len(FIXED_LIFESPAN)] == FIXED_LIFESPAN
    assert_same(df, sql.LIFESPAN_DATASET_FIXED_SQL, src, columns=FIXED_LIFESPAN)
    _features_match(df, src)


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_quality_dataset(spark, data_root, source):
    src = f"{data_root}/{source}"
    df = datasets.quality_dataset(spark, src)
    assert df.columns[: len(FIXED_QUALITY)] == FIXED_QUALITY
    assert_same(df, sql.QUALITY_DATASET_FIXED_SQL, src, columns=FIXED_QUALITY)
    _features_match(df, src)


def test_wide_table_cleansing_matches_pandas(spark, sf):
    wide = features.pivot_features(spark, sf)
    pdf = wide.toPandas()
    feats = [c for c in pdf.columns if c not in ("Product", "Batch")]
    imputed = cleansing.impute_mean(wide).toPandas()
    for c in feats:
        want = pdf[c].fillna(pdf[c].mean())
        np.testing.assert_allclose(imputed[c].to_numpy(float), want.to_numpy(float), rtol=1e-9, equal_nan=True)
    card = {r["column_name"]: r["distinct_values"] for r in cleansing.column_cardinality(wide).collect()}
    for c in feats:
        assert card[c] == pdf[c].nunique()
    assert card["Batch"] == pdf["Batch"].nunique()
    rows = cleansing.drop_sparse_rows(wide).count()
    thresh = cleansing.row_threshold(0.4, len(feats))
    assert rows == int((pdf[feats].notna().sum(axis=1) >= thresh).sum())


def test_null_report_counts(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "b")], "x double, s string")
    got = {r["column_name"]: (r["null_count"], r["rows"], r["null_share"]) for r in profiling.null_report(df).collect()}
    assert got == {"x": (2, 3, pytest.approx(2 / 3)), "s": (1, 3, pytest.approx(1 / 3))}
    empty = profiling.null_report(df.limit(0)).collect()
    assert all(r["null_share"] == 0 for r in empty)


def test_run_under_two_products_doubles_events(spark):
    from presswork.operators import lifespan as lifespan_ops
    from presswork.sources import schemas
    from presswork.sources.extracts import conform

    samples = conform(spark.createDataFrame(
        [("P1", "RUN0001", "OVEN_TEMP", 1.0), ("P2", "RUN0001", "OVEN_TEMP", 3.0), ("P1", "RUN0002", "OVEN_TEMP", 5.0)],
        "Product string, Batch string, Parameter_Name string, SAMPLE_Mean float"), schemas.SENSOR_SAMPLES)
    units = conform(spark.createDataFrame(
        [("RUN0001", "RUN0001001", "1", "1")], "Run_Number string, Blanket_Serial_Number string, Blanket_SEQ_NR string, "
        "BLK_Quality_Status_Flag string"), schemas.UNIT_INSPECTIONS)
    events = conform(spark.createDataFrame(
        [(7, "RUN0001001000", 100)], "Impact_RowID bigint, BLANKETS_ID string, Optimized_Lifespan int"),
        schemas.FIELD_REPLACEMENTS)
    out = datasets.build_lifespan_dataset(samples, units, events).collect()
    assert sorted((r["Product"], r["OVEN_TEMP_Mean"], r["Yield"]) for r in out) == [("P1", 1.0, 1.0), ("P2", 3.0, 1.0)]
    assert {r["Optimized_Lifespan"] for r in out} == {100}
    assert set(lifespan_ops.STAT_COLUMNS) <= set(out[0].asDict())
