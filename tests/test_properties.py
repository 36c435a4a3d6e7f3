"""Properties on small random increments: incremental results equal full recomputes."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

KEYS = ("date", "stock_symbol", "analyst")

row = st.tuples(
    st.integers(1, 3),                                   # batch_no
    st.sampled_from(["1/1/2024", "1/2/2024", None]),     # date
    st.sampled_from(["A", "B"]),                         # stock_symbol
    st.sampled_from([1, 2, None]),                       # analyst
    st.one_of(st.none(), st.sampled_from([1.0, 2.5, 4.0])),
)


def _frame(spark, rows):
    data = [(i, b, d, s, a, v) for i, (b, d, s, a, v) in enumerate(rows)]
    return spark.createDataFrame(
        data, "entry_id bigint, batch_no int, date string, stock_symbol string, analyst int, estimated_eps double"
    )


def _python_snapshots(rows):
    """Sequential merge in plain Python: per increment, the largest entry id wins per key."""
    silver, snaps = {}, {}
    for b in sorted({r[0] for r in rows}):
        winners = {}
        for i, (bb, d, s, a, v) in enumerate(rows):
            if bb == b and None not in (d, s, a):
                winners[(d, s, a)] = (i, v)
        for k, (_, v) in winners.items():
            silver[k] = v
        snaps[b] = dict(silver)
    return snaps


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2", None]), st.integers(-5, 5)), min_size=1, max_size=40),
       st.integers(1, 7))
def test_exact_median_independent_of_partitioning(spark, pairs, parts):
    from presswork.operators.ranks import exact_median

    df = spark.createDataFrame(pairs, "g string, v int").repartition(parts)
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v", "median").collect()}
    want = {}
    for g in {p[0] for p in pairs}:
        vals = sorted(v for gg, v in pairs if gg == g)
        want[g] = vals[(len(vals) + 1) // 2 - 1]
    assert got == want
