"""Rank correlations against pandas over the whole data set."""

import random
import re

import pytest
from pyspark.sql import functions as F

from presswork.operators.drivers import rank_correlations
from presswork.operators.ranks import centred_ranks_of_rows, deal_by_value
from presswork.plans import datasets


def _check(found, rows, features, outcome):
    """Compare with pandas' ranks; ``rows`` is the joined table."""
    assert {r["feature"] for r in found} == set(features)
    for r in found:
        both = rows[[r["feature"], outcome]].dropna().astype(float)
        assert r["rows"] == len(both), r
        want = both.rank().corr().iloc[0, 1] if (both.nunique() > 1).all() and len(both) else None
        assert r["correlation"] == (None if want is None else pytest.approx(want, abs=1e-9)), r


def test_lifespan_drivers_equal_pandas(spark, sf):
    found = datasets.lifespan_drivers(spark, sf).collect()
    s, i, r = datasets.plant_extracts(spark, sf)
    table = datasets.build_lifespan_dataset(s, i, r)
    features = table.columns[table.columns.index("Batch") + 1:]
    _check(found, table.toPandas(), features, "Optimized_Lifespan")
    order = [(-abs(r["correlation"]) if r["correlation"] is not None else 1, r["feature"]) for r in found]
    assert order == sorted(order)


def test_ties_nulls_and_repeats(spark):
    rng = random.Random(3)
    pick = lambda *v: rng.choice([None, float("nan"), *v])
    runs = [("p" if i % 5 else None, f"b{i}", pick(1.0, 2.0), float(i), pick(7.0), None, float(i)) for i in range(40)]
    features = spark.createDataFrame(runs, "Product string, Batch string, `ties.x` double, rises double, one double, none double, `Rises 2` double")
    events = [(*runs[k][:2], rng.choice([None, *range(6)])) for k in (rng.randrange(40) for _ in range(300))]
    outcomes = spark.createDataFrame(events + [(*runs[0][:2], 3)] * 200 + [("x", "unknown", 1)], "Product string, Batch string, y int")
    joined = outcomes.join(features, outcomes["Product"].eqNullSafe(features["Product"]) & (outcomes["Batch"] == features["Batch"]))
    names = features.columns[2:]
    _check(rank_correlations(features, outcomes, "y").collect(), joined.select("y", *(F.col(f"`{n}`") for n in names)).toPandas(), names, "y")


def test_perfect_order_gives_one(spark):
    features = spark.range(1, 50).select(F.lit("p").alias("Product"), F.col("id").cast("string").alias("Batch"),
                                         F.exp(F.col("id") / 7).alias("up"), (-F.col("id")).cast("double").alias("down"))
    outcomes = features.select("Product", "Batch", F.col("Batch").cast("int").alias("y"))
    found = {r["feature"]: r["correlation"] for r in rank_correlations(features, outcomes, "y").collect()}
    assert found == {"up": 1.0, "down": -1.0}
    assert {r["correlation"] for r in rank_correlations(features, outcomes.limit(0), "y").collect()} == {None}


def test_ranks_of_rows_across_slices(spark):
    """Ties, weights and a value that most rows share, in groups that span several slices."""
    rng = random.Random(5)
    rows = [(rng.choice("ab"), i, rng.choice([7, 7, *range(40)]), rng.randrange(1, 4)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id int, v int, w int")
    dealt = spark.createDataFrame(deal_by_value(df, "v").collect(), "g string, id int, v int, w int, slice int")
    assert dealt.select("slice").distinct().count() > 1
    for r in centred_ranks_of_rows(dealt, "g", "v", "w").collect():
        group = [x for x in rows if x[0] == r["g"]]
        below, above = (sum(x[3] for x in group if keep(x[2])) for keep in (lambda v: v < r["v"], lambda v: v > r["v"]))
        assert r["rank"] == (below - above) / 2, r


def test_outcomes_are_ranked_without_joining_ranks_back(spark):
    features = spark.range(60).selectExpr("'p' Product", "string(id) Batch", "double(id) x", "if(id < 40, double(id), null) y")
    outcomes = features.selectExpr("Product", "Batch", "int(Batch) % 7 life")
    plan = rank_correlations(features, outcomes, "life")._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Join \[like#\d+, outcome#\d+", plan)
