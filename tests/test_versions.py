"""Published versions, the way back to them, and the storage they take. Small tables are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from presswork.plans import datasets, versions
from presswork.plans.zones import publish, zone_path
from presswork.session import cut_lineage, fresh_dir, remove_dir, work_root, working_copies
from tests.oracle import rows_of


def _folders(spark):
    """Folders of working copies and of published versions."""
    found = []
    for root in (f"{work_root(spark)}/presswork", f"{work_root(spark)}/zones"):
        for folder, names, _ in os.walk(root.removeprefix("file:")):
            found += [os.path.join(folder, n) for n in names if n.startswith("version=") or folder.endswith("presswork")]
    return set(found)


def test_lifespan_versions(spark, sf):
    before = _folders(spark)
    found = sorted(versions.publish_lifespan_versions(spark, sf, name="lifespan_by_year").collect())
    years = sorted(r[0] for r in spark.read.parquet(f"{sf}/field_replacements.parquet").select(F.year("Replacement_DateTime")).distinct().collect())
    assert [(r["version"], r["last_year"], r["is_current"]) for r in found] == [
        (len(years) - 2, years[-3], False), (len(years) - 1, years[-2], False), (len(years), years[-1], True)]
    current, whole = spark.table("certified.lifespan_by_year"), datasets.build_lifespan_dataset(*datasets.plant_extracts(spark, sf))
    digest = lambda df: sorted(rows_of(df.select(*(F.col(f"`{c}`") for c in whole.columns)).toPandas()), key=str)
    assert digest(current) == digest(whole) and found[-1]["rows"] == len(digest(whole))
    kept = [f for f in _folders(spark) - before if "/lifespan_by_year/" in f]
    assert len(kept) == 3


@pytest.fixture
def table(spark):
    return versions.VersionedTable(spark, "certified", f"v{os.urandom(4).hex()}", keep=2)


def test_going_back_and_offering_again(spark, table):
    for delivery in (2001, 2002, 2005):
        assert table.publish(spark.range(delivery - 2000), delivery)
    assert not table.publish(spark.range(9), 2005) and not table.publish(spark.range(9), 2003)
    assert [v["version"] for v in table.versions()] == [2, 3] and spark.table(table.table).count() == 5
    table.go_back(2)
    assert spark.table(table.table).count() == 2 and [v["is_current"] for v in table.versions()] == [True, False]
    with pytest.raises(ValueError, match="keeps versions"):
        table.go_back(1)
    assert table.publish(spark.range(7).select("id", F.lit(1).alias("new")), 2006) and spark.table(table.table).count() == 7
    assert table.read(3).count() == 5


def test_three_runs_leave_a_constant_number_of_copies(spark, tiny):
    counts = []
    for _ in range(5):
        datasets.lifespan_dataset(spark, tiny)
        counts.append(len(_folders(spark)))
    assert counts[-1] == counts[-2] == counts[-3]


def test_only_own_folders_are_removed(spark, tmp_path):
    given = f"{tmp_path}/given"
    spark.range(3).write.parquet(given)
    assert not remove_dir(spark, given) and spark.read.parquet(given).count() == 3
    own = fresh_dir(spark, "own")
    spark.range(3).write.parquet(own)
    assert remove_dir(spark, own) and not os.path.exists(own.removeprefix("file:"))


def test_copies_go_when_a_job_fails(spark):
    before = _folders(spark)
    with pytest.raises(RuntimeError), working_copies(spark):
        cut_lineage(spark.range(3), "lost")
        raise RuntimeError
    assert _folders(spark) == before


def test_readers_find_a_table_while_it_is_published(spark):
    """A reader that began on an earlier version finishes on it."""
    rows = spark.range(8).select("id", (F.col("id") % 2).alias("k"))
    first = publish(rows, "reports", "switched", ("k",))
    for n in (4, 6):
        publish(rows.limit(n), "reports", "switched", ("k",))
    assert first.count() == 8 and spark.table("reports.switched").where("k = 1").count() == 3
    assert zone_path(spark, "reports", "switched") in first.inputFiles()[0]
