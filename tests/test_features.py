import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from presswork.operators import cleansing, profiling, reshape
from presswork.operators import profiling_sql, reshape_sql
from presswork.plans import cleansing as cleansing_jobs
from presswork.plans import datasets
from presswork.plans import features as jobs
from presswork.plans import profiling as profiling_jobs
from tests.oracle import assert_same, duck, rows_of

CASES = [
    ("normalize_parameter_names", reshape_sql.NORMALIZE_PARAMETER_NAMES_SQL),
    ("parameter_name_audit", reshape_sql.PARAMETER_NAME_AUDIT_SQL),
    ("melt_statistics", reshape_sql.MELT_STATISTICS_SQL),
    ("melt_conditional", reshape_sql.MELT_CONDITIONAL_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, statement):
    assert_same(getattr(jobs, name)(spark, sf), statement, sf)


PROFILE_CASES = [
    ("table_counts", profiling_sql.TABLE_COUNTS_SQL),
    ("distinct_counts", profiling_sql.DISTINCT_COUNTS_SQL),
    ("group_counts", profiling_sql.GROUP_COUNTS_SQL),
    ("load_freshness", profiling_sql.LOAD_FRESHNESS_SQL),
    ("period_and_duration", profiling_sql.PERIOD_AND_DURATION_SQL),
    ("monthly_temperature_pivot", profiling_sql.MONTHLY_TEMPERATURE_PIVOT_SQL),
]


@pytest.mark.parametrize("name,statement", PROFILE_CASES, ids=[c[0] for c in PROFILE_CASES])
def test_profiling_matches_sql(spark, sf, name, statement):
    assert_same(getattr(profiling_jobs, name)(spark, sf), statement, sf)


def brute_force_pivot(source_dir):
    long = duck(source_dir).execute(reshape_sql.MELT_CONDITIONAL_SQL).df()
    canon = long.groupby(long["Parameter"].str.upper())["Parameter"].min()
    long["Parameter"] = long["Parameter"].str.upper().map(canon)
    long = long.drop_duplicates()
    wide = long.pivot_table(index=["Product", "Batch"], columns="Parameter", values="Value", aggfunc="mean", dropna=False)
    return wide


def _spark_wide(df):
    pdf = df.toPandas()
    pdf["Product"] = pdf["Product"].astype(object)
    return pdf.set_index(["Product", "Batch"]).sort_index()


def test_pivot_matches_brute_force(spark, sf):
    got = _spark_wide(jobs.pivot_features(spark, sf))
    want = brute_force_pivot(sf)
    want = want.reindex(got.index)
    assert sorted(got.columns) == sorted(want.columns)
    for c in want.columns:
        np.testing.assert_allclose(got[c].to_numpy(float), want[c].to_numpy(float), rtol=1e-9, equal_nan=True)


def test_run_features_drop_constants(spark, sf):
    got = jobs.run_features(spark, sf)
    want = brute_force_pivot(sf)
    varying = [c for c in want.columns if want[c].dropna().nunique() > 1]
    assert sorted(c for c in got.columns if c not in ("Product", "Batch")) == sorted(varying)
    assert got.count() == len(want.dropna(how="all"))


def test_average_of_distinct_values(spark):
    rows = [("P", "RUN0001", "OVEN_TEMP", v, v) for v in (10.0, 10.0, 40.0)]
    rows.append(("P", "RUN0001", "TEMP_IN", 1.0, 1.0))
    rows.append(("P", "RUN0001", "ATTEMPTS", 2.0, 3.0))
    df = spark.createDataFrame(rows, "Product string, Batch string, Parameter_Name string, SAMPLE_Mean float, SAMPLE_Median float")
    [row] = reshape.pivot_features(reshape.melt_conditional(df)).collect()
    assert row["OVEN_TEMP_Mean"] == 25 and row["OVEN_TEMP_Median"] == 25
    assert "TEMP_IN_Median" not in row.asDict() and row["ATTEMPTS_Median"] == 3


def test_name_cleaning_examples(spark):
    df = spark.createDataFrame([("A B(name_edited)",), ("IR2 Median",), ("IR1Median",), (None,), ("X\n",)], "Parameter_Name string")
    got = [r["Parameter_Name_fix"] for r in reshape.normalize_parameter_names(df).collect()]
    assert got == ["A_B", "IR2", "IR1", None, "X"]


def _wide(spark, data: dict):
    cols = list(data)
    n = len(next(iter(data.values())))
    rows = [("P", f"R{i}", *[data[c][i] for c in cols]) for i in range(n)]
    schema = "Product string, Batch string, " + ", ".join(f"`{c}` double" for c in cols)
    return spark.createDataFrame(rows, schema)


def test_drop_constant_and_sparse(spark):
    df = _wide(spark, {"a": [5.0, 5.0, None, 1.0, 2.0], "b": [5.0, 5.0, None, 5.0, float("nan")],
                       "c": [None] * 5, "d": [1.0, None, None, None, 2.0]})
    assert cleansing.drop_constant_columns(df).columns == ["Product", "Batch", "a", "d"]
    assert cleansing.drop_sparse_columns(df).columns == ["Product", "Batch", "a", "b"]


def test_drop_sparse_rows_threshold(spark):
    data = {f"f{i}": [1.0 if i < 3 else None, 1.0 if i < 4 else None] for i in range(10)}
    out = cleansing.drop_sparse_rows(_wide(spark, data)).collect()
    assert [r["Batch"] for r in out] == ["R1"]


def test_impute_mode_smallest_on_ties(spark):
    df = _wide(spark, {"a": [3.0, 1.0, 3.0, 1.0, None]})
    assert [r["a"] for r in cleansing.impute_mode(df, ["a"]).collect()] == [3.0, 1.0, 3.0, 1.0, 1.0]


def test_treat_outliers_example(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None]
    df = _wide(spark, {"a": vals})
    got = [r["a"] for r in cleansing.treat_outliers(df, q_low=0.1, max_levels=5).collect()]
    assert got == pytest.approx([3.5, 2, 3, 4, 5, 3.5, 3.5])


def test_mask_outliers_matches_numpy(spark):
    rng = np.random.default_rng(7)
    a = rng.lognormal(size=400)
    b = np.where(rng.random(400) < 0.2, np.nan, rng.normal(size=400))
    df = _wide(spark, {"a": [float(x) for x in a], "b": [None if math.isnan(x) else float(x) for x in b]})
    got = cleansing.mask_outliers(df, q_low=0.005).toPandas().sort_values("Batch", key=lambda s: s.str[1:].astype(int))
    for name, col in (("a", a), ("b", b)):
        lo, hi = np.nanquantile(col, [0.005, 0.995])
        want = np.where((col > lo) & (col < hi), col, np.nan)
        np.testing.assert_allclose(got[name].to_numpy(float), want, equal_nan=True)


def test_minmax_scale_example(spark):
    df = _wide(spark, {"a": [2.0, 4.0, 6.0], "b": [5.0, 5.0, 5.0]})
    scaled, bounds = cleansing.minmax_scale(df)
    got = [(r["a"], r["b"]) for r in scaled.collect()]
    assert got == [(0.0, 0.0), (0.5, 0.0), (1.0, 0.0)]
    assert {r["column_name"] for r in bounds.collect()} == {"a", "b"}


def test_profile_matches_pandas(spark):
    rng = np.random.default_rng(3)
    a = np.round(rng.normal(size=50), 1)
    a[[3, 9]] = np.nan
    b = rng.integers(0, 3, size=50).astype(float)
    df = _wide(spark, {"a": [None if math.isnan(x) else float(x) for x in a], "b": [float(x) for x in b]})
    prof = {r["column_name"]: r for r in profiling.profile_columns(df).collect()}
    for name, col in (("a", pd.Series(a)), ("b", pd.Series(b))):
        p = prof[name]
        s = col.dropna()
        assert p["count"] == len(s) and p["unique"] == s.nunique()
        assert p["mean"] == pytest.approx(s.mean()) and p["std"] == pytest.approx(s.std())
        assert p["q25"] == pytest.approx(s.quantile(0.25)) and p["q75"] == pytest.approx(s.quantile(0.75))
        vc = s.value_counts()
        top = min(vc[vc == vc.max()].index)
        assert p["top"] == top and p["freq"] == vc.max()
        assert p["null_count"] == col.isna().sum() and p["zero_count"] == (s == 0).sum()
    assert [r["column_name"] for r in profiling.profile_columns(df).collect()] == ["a", "b"]


def test_column_cardinality_counts_text_and_numbers(spark):
    df = _wide(spark, {"a": [1.0, 1.0, None], "z": [None, None, None]})
    got = {r["column_name"]: r["distinct_values"] for r in cleansing.column_cardinality(df).collect()}
    assert got == {"Product": 1, "Batch": 3, "a": 1, "z": 0}


def test_prepare_features_in_unit_range(spark, sf):
    out = cleansing_jobs.prepare_features(spark, sf)
    feats = [c for c in out.columns if c not in ("Run_Number", "Blanket_Serial_Number", "BLK_Quality_Status_Flag")]
    assert feats
    row = out.agg(*[F.min(F.col(f"`{c}`")).alias(f"lo{i}") for i, c in enumerate(feats)],
                  *[F.max(F.col(f"`{c}`")).alias(f"hi{i}") for i, c in enumerate(feats)]).first()
    for i in range(len(feats)):
        assert row[f"lo{i}"] is None or (0 <= row[f"lo{i}"] <= row[f"hi{i}"] <= 1)


def test_fits_by_run_equal_fits_by_unit(spark, sf):
    """Runs weighted by their units give the same features and bounds as one row per unit."""
    found, bounds = cleansing_jobs.prepare_features(spark, sf), spark.table("certified.feature_bounds")
    whole, whole_bounds = cleansing_jobs.build_prepared_features(datasets.quality_dataset(spark, sf))
    assert sorted(found.columns) == sorted(whole.columns)
    whole = whole.select(*(F.col(f"`{c}`") for c in found.columns))
    assert sorted(rows_of(found.toPandas()), key=str) == sorted(rows_of(whole.toPandas()), key=str)
    assert sorted(rows_of(bounds.toPandas())) == sorted(rows_of(whole_bounds.toPandas()))
