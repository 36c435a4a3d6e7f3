"""Lifespan forecasts keep to their error bounds and rest on earlier replacements only. Built rows are made up."""

import random

import pytest
from pyspark.sql import functions as F

from presswork.plans import datasets, forecasts

ROWS = (
    "Run_Number string, Optimized_Lifespan int, Yield double, a double, b double, c double, "
    "Product_Group string, Press_Group string, Site_Region string"
)


def _rows(spark, life, seed, n_runs=120):
    rng = random.Random(seed)
    rows = []
    for run in range(n_runs):
        a, b, c = (rng.gauss(0, 1) for _ in range(3))
        for _ in range(10):
            kinds = [rng.choice(["x", "y", None]) for _ in range(3)]
            rows.append((f"r{seed}-{run}", life(a, rng), rng.random(), a, None if run % 3 else b, float("nan") if run % 5 else c, *kinds))
    return spark.createDataFrame(rows, ROWS)


def _forecast(spark, life):
    names = ["Yield", "a", "b", "c"]
    old, new = _rows(spark, life, 1), _rows(spark, life, 2)
    rows = forecasts.forecast(*forecasts.fit_lifespans(old, names), new, names).collect()
    middle = old.agg(F.median("Optimized_Lifespan")).first()[0]
    error = sum(abs(r["Optimized_Lifespan"] - r["forecast"]) for r in rows)
    held = sum(r["low"] <= r["Optimized_Lifespan"] <= r["high"] for r in rows) / len(rows)
    assert len(rows) == 1200 and all(r["low"] <= r["forecast"] <= r["high"] for r in rows)
    return error / sum(abs(r["Optimized_Lifespan"] - middle) for r in rows), held


def test_a_threshold_is_learned(spark):
    error, _ = _forecast(spark, lambda a, rng: 900_000 if a > 0 else 100_000)
    assert error <= 0.5


def test_noise_costs_little_and_ranges_hold(spark):
    error, held = _forecast(spark, lambda a, rng: int(rng.expovariate(1e-5)))
    assert error <= 1.1 and 0.7 <= held <= 0.9


@pytest.mark.parametrize("n", [0, 1, 2])
def test_few_old_rows(spark, n):
    old, names = _rows(spark, lambda a, rng: 5, 3, 1), ["Yield", "a"]
    fitted = forecasts.fit_lifespans(old.limit(n), names)
    assert (fitted is None) == (n == 0)
    if fitted:
        assert {r["forecast"] for r in forecasts.forecast(*fitted, old, names).collect()} == {5.0}


def test_every_new_unit_is_forecast_from_old_ones(spark, sf):
    rows = forecasts.forecast_lifespan(spark, sf).collect()
    certified = datasets.build_lifespan_dataset(*datasets.plant_extracts(spark, sf)).where("Replacement_DateTime >= '2023-01-01'")
    key = lambda r: tuple(str(r[c]) for c in forecasts.UNIT)
    assert sorted(map(key, rows)) == sorted(map(key, certified.select(*forecasts.UNIT).collect())) and rows
    assert all(r["low"] <= r["forecast"] <= r["high"] for r in rows)
    changed = certified.withColumn("Optimized_Lifespan", F.lit(1)).withColumn("Median_Lifespan_Per_Run", F.lit(1.0))
    again = forecasts.forecast_units(changed).select("Blanket_Serial_Number", "Replacement_DateTime", "forecast").collect()
    assert sorted(map(tuple, again)) == sorted((r["Blanket_Serial_Number"], r["Replacement_DateTime"], r["forecast"]) for r in rows)
