import numpy as np
import pytest

from presswork.operators.ranks import interpolated_quantiles, values_at_ranks


def test_interpolated_quantiles_match_numpy_with_ties_and_null_groups(spark):
    rng = np.random.default_rng(11)
    rows = [(g, float(v)) for g in ("a", "b", None) for v in rng.integers(0, 6, size=37)]
    rows += [("a", None), (None, None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in interpolated_quantiles(df, ["g"], "v", {"p10": 0.1, "p50": 0.5, "p99": 0.99}).collect()}
    for g in ("a", "b", None):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        for name, p in (("p10", 0.1), ("p50", 0.5), ("p99", 0.99)):
            assert got[g][name] == pytest.approx(np.quantile(vals, p))
        assert got[g]["_n"] == len(vals)


def test_ranks_over_many_partitions(spark):
    df = spark.range(1, 1001).selectExpr("'k' AS g", "id AS v")
    out = values_at_ranks(df, ["g"], "v", {"first": lambda n: n - n + 1, "last": lambda n: n}, num_partitions=37).first()
    assert (out["first"], out["last"], out["_n"]) == (1, 1000, 1000)
