"""The two certified, model-ready data sets of the plant.

``lifespan_dataset`` answers: for each unit replaced in the field, how long did it
last, what was its run's yield, and under what process conditions was it made?
``quality_dataset`` pairs every graded unit with its run's process features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import lifespan, reshape, units
from presswork.operators.drivers import rank_correlations
from presswork.plans.features import wide_features
from presswork.plans.zones import publish
from presswork.session import cut_lineage, working_copies
from presswork.sources.extracts import read_declared


def build_lifespan_dataset(
    sensor_samples: DataFrame, inspections: DataFrame, replacements: DataFrame, features: DataFrame | None = None
) -> DataFrame:
    """Replacement events (with run statistics) x passed units (with yield) x run features.

    Inner joins on serial and then on run; repeats and runs filed under two products
    multiply rows. The wide feature table is joined last so the narrow joins stay in
    whole-stage code generation; adaptive execution broadcasts small sides at run time
    and splits a skewed run.
    """
    events = lifespan.attach_run_stats(replacements).drop("Blanket_RowID").alias("e")
    good = units.units_with_yield(inspections).alias("u")
    feats = (features if features is not None else wide_features(sensor_samples)).alias("f")
    unit_cols = [F.col(f"u.{c}") for c in units.UNIT_COLUMNS]
    event_cols = [F.col(f"e.{c}") for c in lifespan.EVENT_COLUMNS]
    stat_cols = [F.col(f"e.{c}") for c in lifespan.STAT_COLUMNS]
    feature_cols = [F.col(f"f.`{c}`") for c in feats.columns]
    return (
        good.join(events, F.col("u.Blanket_Serial_Number") == F.col("e.Blanket_Serial_Number"))
        .join(feats, F.col("f.Batch") == F.col("u.Run_Number"))
        .select(*unit_cols, F.col("u.Yield"), *event_cols, *stat_cols, *feature_cols)
    )


def build_quality_dataset(
    sensor_samples: DataFrame,
    inspections: DataFrame,
    rules: Sequence[tuple[str, str]] = units.FAMILY_RULES,
    features: DataFrame | None = None,
) -> DataFrame:
    """Graded units of known product families x their run's features (family label not carried)."""
    u = units.units_with_family(inspections, rules).drop("product").alias("u")
    feats = (features if features is not None else wide_features(sensor_samples)).alias("f")
    return u.join(feats, F.col("f.Batch") == F.col("u.Run_Number")).select(
        *[F.col(f"u.{c}") for c in (*units.UNIT_COLUMNS, units.FLAG)], *[F.col(f"f.`{c}`") for c in feats.columns]
    )


def plant_extracts(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sensor samples, unit inspections and field replacements."""
    return (
        read_declared(spark, source_dir, "sensor_samples"),
        read_declared(spark, source_dir, "unit_inspections"),
        read_declared(spark, source_dir, "field_replacements"),
    )


def lifespan_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``certified.lifespan_dataset`` (replacing it) and return it."""
    with working_copies(spark):
        return publish(build_lifespan_dataset(*plant_extracts(spark, source_dir)), "certified", "lifespan_dataset")


def quality_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``certified.quality_dataset`` (replacing it) and return it."""
    s, i, _ = plant_extracts(spark, source_dir)
    with working_copies(spark):
        return publish(build_quality_dataset(s, i), "certified", "quality_dataset")


def lifespan_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process features by how strongly they rise or fall with a unit's lifespan in the field.

    Correlates over the rows of the lifespan data set, which are joined with the keys of
    their runs only. Strongest first, features without a correlation last.
    """
    s, i, r = plant_extracts(spark, source_dir)
    features = cut_lineage(wide_features(s), "features")
    rows = build_lifespan_dataset(s, i, r, features=features.select(*reshape.KEYS))
    found = rank_correlations(features, rows, "Optimized_Lifespan")
    return found.orderBy(F.abs("correlation").desc_nulls_last(), "feature")


def certified_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rows each replacement gives in the lifespan data set or, if none, where it is lost.

    ``outcome`` is the first that holds: ``no id``, ``unknown unit``, ``not passed``,
    ``no features`` (for any run of the unit), ``certified``. Units and runs are counted
    before they meet the replacements, so no row is multiplied.
    """
    samples, inspections, replacements = plant_extracts(spark, source_dir)
    serial = "Blanket_Serial_Number"
    runs = reshape.melt_conditional(samples).select(*reshape.KEYS).distinct().groupBy("Batch").agg(F.count("*").alias("n_runs"))
    passed = (
        units.units_with_yield(inspections).groupBy(serial, "Run_Number").agg(F.count("*").alias("n_units"))
        .join(runs, F.col("Run_Number") == F.col("Batch"), "left")
        .groupBy(serial).agg(F.sum(F.col("n_units") * F.coalesce("n_runs", F.lit(0))).alias("n_rows"))
    )
    known = inspections.select(serial).distinct().join(passed, serial, "left")
    events = replacements.select("Impact_RowID", "BLANKETS_ID", F.left("BLANKETS_ID", F.lit(10)).alias("_serial"))
    outcome = (
        F.when(F.isnull("BLANKETS_ID"), "no id").when(F.isnull(serial), "unknown unit")
        .when(F.isnull("n_rows"), "not passed").when(F.col("n_rows") == 0, "no features").otherwise("certified")
    )
    return events.join(known, F.col("_serial") == F.col(serial), "left").select(
        "Impact_RowID", "BLANKETS_ID", outcome.alias("outcome"), F.coalesce("n_rows", F.lit(0)).alias("certified_rows")
    )
