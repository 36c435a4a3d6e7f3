"""Process features of production runs, built from the long sensor samples."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions.numeric import nan_to_null
from presswork.operators import drifts, reshape
from presswork.operators.cleansing import drop_constant_columns, feature_columns, fit_minmax, q
from presswork.operators.frames import plain_names
from presswork.plans.zones import publish, zone_path
from presswork.session import cut_lineage, working_copies
from presswork.sources.extracts import read_declared
from presswork.sources.writers import write_delimited


def samples(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_declared(spark, source_dir, "sensor_samples")


def wide_features(
    sensor_samples: DataFrame,
    features: Sequence[str] | None = None,
    drop: Sequence[str] | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Clean names, melt, pivot and drop constant features.

    With ``drop`` (a frozen list of constant features) or ``keep`` (a frozen list of
    model inputs) the schema is fixed and no constant detection runs; otherwise the
    pivot is checkpointed and constant columns are found in one aggregate.
    """
    long = reshape.melt_conditional(sensor_samples)
    names = features if features is not None else reshape.conditional_feature_names(sensor_samples)
    wide = reshape.pivot_features(long, features=names)
    if keep is not None:
        wanted = [c for c in wide.columns if c in set(keep)]
        return wide.select("Product", "Batch", *[f"`{c}`" for c in wanted])
    if drop is not None:
        return wide.drop(*drop)
    return drop_constant_columns(cut_lineage(wide))


def run_features(spark: SparkSession, source_dir: str, features: Sequence[str] | None = None) -> DataFrame:
    """Publish ``loading.run_features`` and the raw/cleaned name pairs; return the feature table."""
    s = samples(spark, source_dir)
    export_name_pairs(s)
    with working_copies(spark):
        return publish(wide_features(s, features=features), "loading", "run_features")


def normalize_parameter_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return reshape.normalize_parameter_names(samples(spark, source_dir))


def export_name_pairs(sensor_samples: DataFrame) -> DataFrame:
    """Write the raw and cleaned name pairs as tab-separated text in the loading zone, and return them."""
    pairs = reshape.parameter_name_audit(sensor_samples)
    write_delimited(pairs, zone_path(pairs.sparkSession, "loading", "parameter_names"), sep="\t")
    return pairs


def parameter_name_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return export_name_pairs(samples(spark, source_dir))


def melt_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return reshape.melt_statistics(samples(spark, source_dir))


def melt_conditional(spark: SparkSession, source_dir: str) -> DataFrame:
    return reshape.melt_conditional(samples(spark, source_dir))


def pivot_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide features with constant columns kept (the input of the cleansing jobs)."""
    s = samples(spark, source_dir)
    return reshape.pivot_features(reshape.melt_conditional(s), features=reshape.conditional_feature_names(s))


def fit_layout(runs: DataFrame) -> DataFrame:
    """The features that vary over ``runs``, with their bounds and a plain column name for each."""
    bounds = fit_minmax(runs, feature_columns(runs)).where("min < max").orderBy("column_name").collect()
    names = plain_names([b["column_name"] for b in bounds])
    rows = [(i, b["column_name"], name, b["min"], b["max"]) for i, (b, name) in enumerate(zip(bounds, names))]
    return runs.sparkSession.createDataFrame(rows, "position int, feature string, name string, min double, max double")


def apply_layout(runs: DataFrame, layout: DataFrame) -> DataFrame:
    """``runs`` in the columns of a saved ``layout``, scaled by its bounds and not clipped.

    A feature that ``runs`` lacks is NULL; one outside the layout is left out.
    """
    have = {c.lower(): c for c in runs.columns}

    def scaled(row) -> Column:
        source = have.get(row["feature"].lower())
        value = nan_to_null(q(source).cast("double")) if source else F.lit(None).cast("double")
        return ((value - row["min"]) / (row["max"] - row["min"])).alias(row["name"])

    return runs.select(*reshape.KEYS, *map(scaled, layout.orderBy("position").collect()))


def scale_new_runs(spark: SparkSession, source_dir: str, cutoff: datetime.date = datetime.date(2021, 1, 1)) -> DataFrame:
    """Save the layout of the runs first sampled before ``cutoff``, and scale all later runs with it.

    The layout is fitted on samples of the earlier runs alone and published as
    ``loading.feature_layout``; the later runs are scaled from that table.
    """
    s = samples(spark, source_dir)
    start = s.groupBy(F.col("Batch").alias("_run")).agg(F.min("SAMPLE_Date").alias("_start"))
    dated = s.join(start, F.col("Batch").eqNullSafe(F.col("_run"))).drop("_run")
    early = F.coalesce(F.col("_start") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    old, new = (wide_features(dated.where(part), drop=()) for part in (early, ~early))
    with working_copies(spark):
        publish(fit_layout(cut_lineage(old, "old_runs")), "loading", "feature_layout")
    return apply_layout(new, spark.table("loading.feature_layout"))


def process_drifts(spark: SparkSession, source_dir: str, length: int = 9) -> DataFrame:
    """Stretches in which a machine kept a parameter above or below its target, and the runs they touched."""
    return drifts.process_drifts(samples(spark, source_dir), length)
