"""Predicted rejects keep to their error bounds and never rest on the run itself."""

import random

import pytest
from pyspark.sql import functions as F

from presswork.plans import datasets, rejects

RUNS = "Product string, Batch string, units long, rejected long, a double, b double, c double, d double"


def _errors(rows):
    """Mean squared error of the predictions and of the overall share, over single units."""
    n, bad = sum(r["units"] for r in rows), sum(r["rejected"] for r in rows)
    loss = lambda p, r: r["rejected"] * (p - 1) ** 2 + (r["units"] - r["rejected"]) * p**2
    return sum(loss(r["predicted_share"], r) for r in rows) / n, sum(loss(bad / n, r) for r in rows) / n


def _runs(spark, share, n=200):
    rng = random.Random(n)
    rows = []
    for i in range(n):
        a, b, c, d = (rng.gauss(0, 1) for _ in range(4))
        units = rng.randrange(1, 40)
        rejected = sum(rng.random() < share(a) for _ in range(units))
        rows.append((None if i % 9 == 0 else "p", f"b{i}", units, rejected, a, None if i % 4 else b, float("nan") if i % 7 else c, d))
    return spark.createDataFrame(rows, RUNS)


def test_all_runs_are_predicted_within_bounds(spark, sf):
    rows = rejects.predict_run_rejects(spark, sf).collect()
    samples, inspections, _ = datasets.plant_extracts(spark, sf)
    graded = datasets.build_quality_dataset(samples, inspections).where("BLK_Quality_Status_Flag in ('0', '1')")
    want = {(r[0], r[1]): (r[2], r[3]) for r in graded.groupBy("Product", "Batch").agg(
        F.count("*"), F.count_if(F.col("BLK_Quality_Status_Flag") == "0")).collect()}
    assert {(r["Product"], r["Batch"]): (r["units"], r["rejected"]) for r in rows} == want
    own, overall = _errors(rows)
    assert own <= 1.1 * overall + 0.01 and all(0 <= r["predicted_share"] <= 1 for r in rows)
    features = graded.drop("Run_Number", "Blanket_Serial_Number").limit(5)
    assert all(0 <= r["predicted_share"] <= 1 for r in rejects.score_runs(features).collect())


def test_a_threshold_is_learned_and_noise_is_not(spark):
    own, overall = _errors(rejects.cross_predict(_runs(spark, lambda a: float(a > 0)), ["a", "b", "c", "d"]).collect())
    assert own <= 0.5 * overall
    own, overall = _errors(rejects.cross_predict(_runs(spark, lambda a: 0.3), ["a", "b", "c", "d"]).collect())
    assert own <= 1.1 * overall + 0.01


def test_outcomes_of_a_run_do_not_change_its_prediction(spark):
    runs = _runs(spark, lambda a: float(a > 0), 60)
    turned = runs.withColumn("rejected", F.when(F.col("Batch") == "b7", F.col("units") - F.col("rejected")).otherwise(F.col("rejected")))
    read = lambda df: {r["Batch"]: r["predicted_share"] for r in rejects.cross_predict(df, ["a", "b"]).collect()}
    before, after = read(runs), read(turned)
    assert before["b7"] == after["b7"] and before != after


@pytest.mark.parametrize("n", [0, 1, 2])
def test_few_runs(spark, n):
    found = rejects.cross_predict(_runs(spark, lambda a: 0.5, 3).limit(n), ["a"]).collect()
    assert len(found) == n and all((r["predicted_share"] is None) == (n == 1) for r in found)
