"""Published tables with numbered versions: one for each delivery, and a way back to the latest few."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.plans import datasets
from presswork.plans.features import wide_features
from presswork.plans.zones import publish, zone_path
from presswork.session import cut_lineage, new_dir, remove_dir, working_copies
from presswork.sources.catalog import ensure_database, register_table
from presswork.sources.writers import save_table

_VERSIONS = "version int, delivery int, path string, is_current boolean"


class VersionedTable:
    """Table ``<zone>.<name>`` with its latest ``keep`` versions; ``<zone>.<name>_versions`` lists them.

    Readers of the table always find a whole version. The storage of a dropped version is freed
    if this process published it; the files of other processes are never removed.
    """

    def __init__(self, spark: SparkSession, zone: str, name: str, keep: int = 3):
        self.spark, self.zone, self.name, self.keep = spark, zone, name, keep
        self.table = f"{zone}.{name}"

    def versions(self) -> list[dict]:
        """Kept versions, oldest first."""
        if not self.spark.catalog.tableExists(f"{self.table}_versions"):
            return []
        return [r.asDict() for r in self.spark.table(f"{self.table}_versions").orderBy("version").collect()]

    def _save(self, versions: list[dict], current: int) -> None:
        rows = [(v["version"], v["delivery"], v["path"], v["version"] == current) for v in versions]
        publish(self.spark.createDataFrame(rows, _VERSIONS).coalesce(1), self.zone, f"{self.name}_versions")

    def publish(self, rows: DataFrame, delivery: int) -> bool:
        """Make ``rows`` the current version; False, with nothing written, if that delivery or a later one was published."""
        known = self.versions()
        if known and delivery <= known[-1]["delivery"]:
            return False
        number = known[-1]["version"] + 1 if known else 1
        ensure_database(self.spark, self.zone)
        path = new_dir(f"{zone_path(self.spark, self.zone, self.name)}/version={number}-{uuid.uuid4().hex[:12]}")
        save_table(rows, self.table, path)
        known.append({"version": number, "delivery": delivery, "path": path})
        self._save(known[-self.keep:], number)
        for dropped in known[:-self.keep]:
            remove_dir(self.spark, dropped["path"])
        return True

    def read(self, version: int) -> DataFrame:
        """The rows of a kept version."""
        return self.spark.read.parquet(self._path(version))

    def go_back(self, version: int) -> None:
        """Make a kept version the current one; later versions stay, and the next delivery is built as ever."""
        register_table(self.spark, self.table, self._path(version))
        self._save(self.versions(), version)

    def _path(self, version: int) -> str:
        paths = {v["version"]: v["path"] for v in self.versions()}
        if version not in paths:
            raise ValueError(f"{self.table} keeps versions {sorted(paths)}, not {version}")
        return paths[version]


def publish_lifespan_versions(spark: SparkSession, source_dir: str, keep: int = 3, name: str | None = None) -> DataFrame:
    """Publish the certified lifespan table anew for each calendar year of replacements, in order.

    Each version covers the replacements so far. The features of the runs are worked out once.
    Publishes ``certified.<name>``, by default a name of this call's own. Returns one row for
    each kept version, as read back from its files.
    """
    samples, inspections, replacements = datasets.plant_extracts(spark, source_dir)
    table = VersionedTable(spark, "certified", name or f"lifespan_{uuid.uuid4().hex[:12]}", keep)
    year = F.year("Replacement_DateTime")
    with working_copies(spark):
        features = cut_lineage(wide_features(samples), "features")
        for row in replacements.select(year.alias("year")).distinct().orderBy("year").collect():
            delivered = replacements.where(year <= row["year"])
            table.publish(datasets.build_lifespan_dataset(samples, inspections, delivered, features), row["year"])
    found = spark.createDataFrame([], "version int, last_year int, rows bigint, units bigint, is_current boolean")
    for v in table.versions():
        counts = table.read(v["version"]).agg(F.count("*").alias("rows"), F.count_distinct("Blanket_Serial_Number").alias("units"))
        found = found.unionByName(counts.select(
            F.lit(v["version"]).alias("version"), F.lit(v["delivery"]).alias("last_year"), "rows", "units", F.lit(v["is_current"]).alias("is_current")))
    return found
