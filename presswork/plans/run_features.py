"""Wide run features kept current as sensor samples load.

A load works out only the runs that it holds samples of, from its own rows and the stored
values of those runs. Everything is written under the number of the load, and nothing is
rewritten, so a load that stopped half-way is simply applied again:

- ``values``: distinct ``(Product, Batch, Parameter, Value)`` rows of the load, by part;
- ``touched``: the runs it holds samples of;
- ``wide``: one row of features per touched product and run;
- ``applied``: the load's number and feature names, written last.

The current row of a run is the one of the last load that touched it. New features need no
change of older files: they are NULL where a file lacks them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import reshape
from presswork.session import fresh_dir
from presswork.sources.extracts import read_declared
from presswork.sources.stores import read_stored

_KEYS = "Product string, Batch string"
_VALUES = f"{_KEYS}, Parameter string, Value double, load int, part int"
_TOUCHED = "Batch string, part int, load int"
_APPLIED = "load int, features array<string>"


class RunFeatureStore:
    """The stored features of one deployment under ``root``; ``parts`` divides the runs and never changes."""

    def __init__(self, spark: SparkSession, root: str, parts: int = 16):
        self.spark, self.root, self.parts = spark, root.rstrip("/"), parts

    def _read(self, table: str, schema: str) -> DataFrame:
        return read_stored(self.spark, f"{self.root}/{table}", schema)

    def _applied(self) -> tuple[int | None, list[str]]:
        """The last load, and all features so far, each in its smallest spelling."""
        rows = self._read("applied", _APPLIED).collect()
        spelling: dict[str, str] = {}
        for name in sorted((n for r in rows for n in r["features"]), reverse=True):
            spelling[name.upper()] = name
        return max((r["load"] for r in rows), default=None), sorted(spelling.values())

    def apply(self, samples: DataFrame, load: int) -> bool:
        """Bring in one whole load; False, with nothing changed, if it or a later one was applied before.

        Runs are worked out anew from all their samples so far, so a reading that was sent
        before counts once. The work grows with the load and its runs, not with the store.
        """
        last, known = self._applied()
        if last is not None and load <= last:
            return False
        part = F.pmod(F.xxhash64("Batch"), F.lit(self.parts)).cast("int").alias("part")
        target = lambda table: f"{self.root}/{table}/load={load}"
        long = reshape.melt_conditional(samples)
        long.select("*", part).hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(target("values"))
        samples.select("Batch", part).distinct().write.mode("overwrite").parquet(target("touched"))
        touched = self._read("touched", _TOUCHED).where(F.col("load") == load)
        parts = [r["part"] for r in touched.select("part").distinct().collect()]
        values = self._read("values", _VALUES).where(F.col("part").isin(parts))
        own = values.where(F.col("load") == load)
        features = sorted(reshape.canonical_feature_names(own).values())
        spelling = {n.upper(): n for n in sorted({*known, *features}, reverse=True)}
        same_run = values["Batch"].eqNullSafe(touched["Batch"])
        of_touched = values.join(touched, same_run, "left_semi").drop("load", "part")
        wide = reshape.pivot_features(of_touched, features=sorted(spelling.values()))
        wide.write.mode("overwrite").parquet(target("wide"))
        self.spark.createDataFrame([(load, features)], _APPLIED).coalesce(1).write.mode("append").parquet(f"{self.root}/applied")
        return True

    def table(self) -> DataFrame:
        """One row per product and run: all features, ``last_load`` and ``loads``, the number that touched the run."""
        last, features = self._applied()
        done = F.col("load") <= F.lit(last)
        history = self._read("touched", _TOUCHED).where(done).groupBy("Batch").agg(
            F.max("load").alias("last_load"), F.count_distinct("load").alias("loads")
        )
        columns = ", ".join(f"`{name.replace('`', '``')}` double" for name in features)
        wide = self._read("wide", ", ".join(filter(None, (_KEYS, columns, "load int")))).where(done)
        current = wide["Batch"].eqNullSafe(history["Batch"]) & (wide["load"] == history["last_load"])
        return wide.join(history, current).drop(history["Batch"]).drop("load")


def refresh_run_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the sensor samples of each calendar year of loading, in order, to a new store; return its table."""
    samples = read_declared(spark, source_dir, "sensor_samples")
    store = RunFeatureStore(spark, fresh_dir(spark, "run_features"))
    year = F.year("ETL_DATE")
    for row in samples.select(year.alias("year")).distinct().orderBy("year").collect():
        store.apply(samples.where(year == row["year"]), row["year"])
    return store.table()
