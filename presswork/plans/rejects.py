"""Predicted share of rejected units of a run, from its process features.

The model is a forest of regression trees over one row per run, weighted by the run's units.
A missing reading is a value of its own, so nothing but the trees is fitted.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions.numeric import nan_to_null
from presswork.operators import reshape, units
from presswork.operators.cleansing import feature_columns, q
from presswork.plans.datasets import build_quality_dataset
from presswork.plans.features import wide_features
from presswork.plans.zones import publish, zone_path
from presswork.session import cut_lineage
from presswork.sources.extracts import read_declared

FOLDS = 5
#: Stands for a missing reading; below every real one.
MISSING = -1e30
MODELS = "certified.reject_models"


def run_outcomes(quality: DataFrame) -> DataFrame:
    """Graded units of each run, and how many of them were rejected."""
    flag = F.col(units.FLAG)
    return quality.where(flag.isin("0", "1")).groupBy(*reshape.KEYS).agg(
        F.count("*").alias("units"), F.count_if(flag == "0").alias("rejected")
    )


def model_inputs(runs: DataFrame, names: list[str]) -> DataFrame:
    """Add the features of each run as columns ``f0``, ``f1`` and so on; one that ``runs`` lacks is missing."""
    have = {c.lower(): c for c in runs.columns}
    value = lambda name: nan_to_null(q(have[name.lower()]).cast("double")) if name.lower() in have else F.lit(None).cast("double")
    return runs.select("*", *(F.coalesce(value(name), F.lit(MISSING)).alias(f"f{i}") for i, name in enumerate(names)))


def fit_reject_model(runs: DataFrame, names: list[str], trees: int = 40, depth: int = 4) -> PipelineModel:
    """Fit the share of rejected units on the features ``names`` of runs with ``units`` and ``rejected``."""
    rows = model_inputs(runs, names).select(
        *(f"f{i}" for i in range(len(names))), (F.col("rejected") / F.col("units")).alias("share"), F.col("units").cast("double").alias("weight")
    )
    forest = RandomForestRegressor(labelCol="share", weightCol="weight", predictionCol="predicted_share", numTrees=trees, maxDepth=depth,
                                   featureSubsetStrategy="onethird", subsamplingRate=0.8, minInstancesPerNode=5, seed=17)
    inputs = VectorAssembler(inputCols=[f"f{i}" for i in range(len(names))], outputCol="features")
    return Pipeline(stages=[inputs, forest]).fit(rows)


def predict_rejects(model: PipelineModel, runs: DataFrame, names: list[str]) -> DataFrame:
    """``runs`` with ``predicted_share``."""
    return model.transform(model_inputs(runs, names)).select(*map(q, runs.columns), "predicted_share")


def _fold(salt: int) -> Column:
    return F.pmod(F.xxhash64("Batch", F.lit(salt)), F.lit(FOLDS)).cast("int")


def cross_predict(runs: DataFrame, names: list[str]) -> DataFrame:
    """``runs`` with a share predicted by a model that saw no row of the same Batch.

    Batches are dealt to folds by a hash, of several the one that fills most folds, so that even
    two batches part. With a single batch, or without features, there is no model: a single batch
    gets NULL, runs without features the share of the other folds.
    """
    salts = range(16)
    filled = runs.agg(*(F.count_distinct(_fold(s)).alias(f"s{s}") for s in salts)).first()
    fold = _fold(max(salts, key=lambda s: filled[s]))
    parts = []
    for k in range(FOLDS) if filled[0] else ():
        others, own = runs.where(fold != k), runs.where(fold == k)
        if own.isEmpty():
            continue
        if names and not others.isEmpty():
            parts.append(predict_rejects(fit_reject_model(others, names), own, names))
        else:
            share = others.agg(F.sum("rejected") / F.sum("units")).first()[0]
            parts.append(own.withColumn("predicted_share", F.lit(share).cast("double")))
    out = runs.limit(0).withColumn("predicted_share", F.lit(None).cast("double"))
    for part in parts:
        out = out.unionByName(part)
    return out


def save_reject_model(spark: SparkSession, model: PipelineModel, names: list[str]) -> None:
    """Save a model in a folder of its own and make it the current one of ``certified.reject_models``."""
    path = zone_path(spark, "certified", f"reject_model/version={uuid.uuid4().hex[:12]}")
    model.save(path)
    publish(spark.createDataFrame([(path, names)], "path string, features array<string>"), *MODELS.split("."))


def score_runs(features: DataFrame) -> DataFrame:
    """Predict the rejects of new runs, one row of features each, with the model that was saved last."""
    current = features.sparkSession.table(MODELS).first()
    return predict_rejects(PipelineModel.load(current["path"]), features, current["features"])


def predict_run_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every graded run from the other runs, and save a model of all runs for later ones."""
    samples, inspections = (read_declared(spark, source_dir, n) for n in ("sensor_samples", "unit_inspections"))
    features = cut_lineage(wide_features(samples, drop=()), "features")
    names = feature_columns(features)
    outcomes = run_outcomes(build_quality_dataset(samples, inspections, features=features.select(*reshape.KEYS)))
    same = F.col("o.Product").eqNullSafe(F.col("f.Product")) & F.col("o.Batch").eqNullSafe(F.col("f.Batch"))
    runs = cut_lineage(outcomes.alias("o").join(features.alias("f"), same).select("o.*", *(F.col(f"f.`{n}`") for n in names)), "runs")
    if names and not runs.isEmpty():
        save_reject_model(spark, fit_reject_model(runs, names), names)
    return cross_predict(runs, names).select(*reshape.KEYS, "units", "rejected", "predicted_share")
