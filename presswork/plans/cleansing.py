"""Cleansing jobs over the wide run feature table and the certified data sets.

The wide table is checkpointed once, so every fit pass re-reads it from the shared
checkpoint folder rather than recomputing the pivot from the raw samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import cleansing as ops
from presswork.operators import profiling
from presswork.operators import reshape
from presswork.plans import datasets
from presswork.plans.features import wide_features
from presswork.plans.zones import publish
from presswork.session import cut_lineage, working_copies
from presswork.sources.extracts import read_declared

IDS = ("Run_Number", "Blanket_Serial_Number")
LABEL = "BLK_Quality_Status_Flag"
_UNITS = "_units"


def wide_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivoted run features with constant columns kept, materialised for multi-pass fits."""
    samples = read_declared(spark, source_dir, "sensor_samples")
    names = reshape.conditional_feature_names(samples)
    return cut_lineage(reshape.pivot_features(reshape.melt_conditional(samples), features=names))


def column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.column_cardinality(wide_table(spark, source_dir))


def split_by_cardinality(spark: SparkSession, source_dir: str, max_levels: int = 5) -> DataFrame:
    return ops.split_by_cardinality(wide_table(spark, source_dir), max_levels)


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.profile_columns(wide_table(spark, source_dir))


def drop_constant_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.drop_constant_columns(wide_table(spark, source_dir))


def drop_sparse_columns(spark: SparkSession, source_dir: str, pct: float = 60) -> DataFrame:
    return ops.drop_sparse_columns(wide_table(spark, source_dir), pct)


def drop_sparse_rows(spark: SparkSession, source_dir: str, share: float = 0.4) -> DataFrame:
    return ops.drop_sparse_rows(wide_table(spark, source_dir), share)


def mask_outliers(spark: SparkSession, source_dir: str, q_low: float = 0.005) -> DataFrame:
    return ops.mask_outliers(wide_table(spark, source_dir), q_low=q_low)


def impute_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.impute_mean(wide_table(spark, source_dir))


def impute_mode(spark: SparkSession, source_dir: str, max_levels: int = 5) -> DataFrame:
    return ops.impute_mode(wide_table(spark, source_dir), max_levels=max_levels)


def treat_outliers(spark: SparkSession, source_dir: str, q_low: float = 0.005, max_levels: int = 5) -> DataFrame:
    return ops.treat_outliers(wide_table(spark, source_dir), q_low, max_levels)


def minmax_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scale the wide features to [0, 1]; the fitted bounds are published as ``loading.minmax_bounds``."""
    scaled, bounds = ops.minmax_scale(wide_table(spark, source_dir))
    publish(bounds, "loading", "minmax_bounds")
    return scaled


def null_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of the lifespan data set; the published table stays as it is."""
    return profiling.null_report(datasets.build_lifespan_dataset(*datasets.plant_extracts(spark, source_dir)))


def label_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per quality label of the quality data set, counted without its features or publishing it.

    A unit has one row there for each product and run that has features.
    """
    samples, inspections, _ = datasets.plant_extracts(spark, source_dir)
    runs = reshape.melt_conditional(samples).select(*reshape.KEYS).distinct()
    return profiling.label_distribution(datasets.build_quality_dataset(samples, inspections, features=runs), LABEL)


def prepare(
    table: DataFrame,
    features: list[str],
    weight: str | None = None,
    sparse_pct: float = 60,
    row_share: float = 0.4,
    q_low: float = 0.005,
    max_levels: int = 5,
) -> tuple[DataFrame, DataFrame]:
    """The whole cleansing chain over stored rows, returning ``(prepared, bounds)``.

    Steps: drop constant and sparse features, drop sparse rows, mask outliers and impute, then
    min-max scale fitted on this data. Other columns stay as they are. A row counts ``weight``
    times in every fit if that names a column.
    """
    # Constant and sparse columns come from one aggregate: dropping a column does not
    # change the NULL share of the others.
    drop = set(ops.constant_and_sparse_columns(table, features, sparse_pct, weight))
    features = [c for c in features if c not in drop]
    step = table.select(*[ops.q(c) for c in table.columns if c not in drop])
    step = cut_lineage(ops.drop_sparse_rows(step, row_share, features=features))
    # The treatment is one projection over the stored rows: cheap to evaluate twice.
    step = ops.treat_outliers(step, q_low, max_levels, features=features, weight=weight)
    bounds = ops.fit_minmax(step, features)
    return ops.apply_minmax(step, bounds), bounds


def build_prepared_features(quality: DataFrame, ids: tuple[str, ...] = IDS, label: str = LABEL) -> tuple[DataFrame, DataFrame]:
    """Model-ready features of any table with one row per unit, returning ``(prepared, bounds)``.

    Features are the numeric columns other than ``ids`` and ``label``; see ``prepare``. Where
    all units of a run share their features, ``prepare_features`` reads far fewer rows.
    """
    features = ops.numeric_columns(quality, (*ids, label))
    return prepare(cut_lineage(quality.select(*ids, label, *map(ops.q, features))), features)


def prepare_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``certified.prepared_features`` and ``certified.feature_bounds``; return the features.

    Every unit of a run has the run's features, so all fits read one row per run, weighted by
    its units, and the units are joined last.
    """
    with working_copies(spark):
        return _prepare_runs(spark, source_dir)


def _prepare_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    samples, inspections, _ = datasets.plant_extracts(spark, source_dir)
    features = cut_lineage(wide_features(samples), "features")
    graded = datasets.build_quality_dataset(samples, inspections, features=features.select(*reshape.KEYS))
    graded = cut_lineage(graded.select(*IDS, LABEL, *reshape.KEYS), "graded")
    same_run = lambda a, b: F.col(f"{a}.Product").eqNullSafe(F.col(f"{b}.Product")) & F.col(f"{a}.Batch").eqNullSafe(F.col(f"{b}.Batch"))
    units = graded.groupBy(*reshape.KEYS).agg(F.count("*").alias("units"))
    runs = features.alias("f").join(units.alias("u"), same_run("f", "u")).select("f.*", F.col("u.units").alias(_UNITS))
    prepared, bounds = prepare(cut_lineage(runs, "runs"), ops.feature_columns(features), _UNITS)
    publish(bounds, "certified", "feature_bounds")
    scaled = [F.col(f"p.`{c}`") for c in ops.feature_columns(prepared, (*reshape.KEYS, _UNITS))]
    out = graded.alias("g").join(prepared.alias("p"), same_run("g", "p")).select(*(F.col(f"g.{c}") for c in (*IDS, LABEL)), *scaled)
    return publish(out, "certified", "prepared_features")
