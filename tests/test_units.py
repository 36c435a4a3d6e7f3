import pytest

from presswork.operators import units as ops
from presswork.operators import units_sql as sql
from presswork.plans import units as jobs
from tests.oracle import assert_same

CASES = [
    ("good_units", sql.GOOD_UNITS_SQL, False),
    ("graded_units", sql.GRADED_UNITS_SQL, False),
    ("run_yield", sql.RUN_YIELD_SQL, False),
    ("run_yield_variants", sql.RUN_YIELD_VARIANTS_SQL, False),
    ("yield_with_units", sql.YIELD_WITH_UNITS_SQL, False),
    ("units_with_yield", sql.UNITS_WITH_YIELD_SQL, False),
    ("product_family_dim", sql.PRODUCT_FAMILY_DIM_SQL, False),
    ("units_with_family", sql.UNITS_WITH_FAMILY_SQL, False),
    ("units_per_run_top", sql.UNITS_PER_RUN_TOP_SQL, True),
]


@pytest.mark.parametrize("name,statement,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, statement, ordered):
    assert_same(getattr(jobs, name)(spark, sf), statement, sf, ordered=ordered)


SCHEMA = (
    "Run_Number string, Blanket_Serial_Number string, Blanket_SEQ_NR string, "
    "BLK_Quality_Status_Flag string, Blanket_Legacy_Part_Nr string, Product_Engineering_Name string"
)


def _units(spark, flags, seq="1", run="RUN0001"):
    rows = [(run, f"{run}{i:03d}", seq, f, "P", "Opal 3") for i, f in enumerate(flags)]
    return spark.createDataFrame(rows, SCHEMA)


def test_yield_example(spark):
    df = _units(spark, ["1", "1", "1", "0", "2", "99999", None])
    [row] = ops.run_yield(df).collect()
    assert row["Yield"] == pytest.approx(0.75)


def test_yield_without_sequence_numbers_is_null(spark):
    [row] = ops.run_yield(_units(spark, ["1", "0"], seq=None)).collect()
    assert row["Yield"] is None


def test_graded_flags(spark):
    kept = sorted(r["BLK_Quality_Status_Flag"] for r in ops.graded_units(_units(spark, ["0", "1", "2", "7", None])).collect())
    assert kept == ["0", "1", "7"]


def test_failed_run_yield_joins(spark):
    df = _units(spark, ["0", "0"])
    with_units = ops.yield_with_units(df).collect()
    assert len(with_units) == 1 and with_units[0]["Yield"] == 0 and with_units[0]["Run_Number"] is None
    assert ops.units_with_yield(df).count() == 0


def test_family_rules_first_match(spark):
    rows = [("R", "R001", "1", "1", "P", n) for n in ("Opal 3 Cedar", "opal 3", "Generic 7 STD", "Tern SP")]
    dim = {r["Product_Engineering_Name"]: r["product"] for r in ops.product_family_dim(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert dim == {"Opal 3 Cedar": "OPAL3", "Tern SP": "TERN_SP"}
