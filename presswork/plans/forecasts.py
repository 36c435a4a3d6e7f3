"""How long a newly mounted unit will last: a forecast with a likely range, from earlier replacements.

A shallow regression tree divides earlier units into groups by what is known when a unit is
mounted: its run's yield and process features, its product, press and site. The lifespans of a
group give the forecast (median) and the range (first to last tenth left out).
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators.cleansing import feature_columns
from presswork.operators.lifespan import LIFE
from presswork.plans.datasets import build_lifespan_dataset, plant_extracts
from presswork.plans.features import wide_features
from presswork.plans.rejects import model_inputs
from presswork.plans.zones import publish, zone_path
from presswork.session import cut_lineage

KINDS = ("Product_Group", "Press_Group", "Site_Region")
UNIT = ("Run_Number", "Blanket_Serial_Number", "Press_Serial_Number", "Replacement_DateTime", LIFE)
#: Shares of a group's lifespans below the range, the forecast and the end of the range.
SHARES = {"low": 0.1, "forecast": 0.5, "high": 0.9}
MODELS = "certified.lifespan_models"


def _inputs(rows: DataFrame, names: list[str]) -> DataFrame:
    """``rows`` with the model's inputs; an unknown product, press or site is a kind of its own."""
    return model_inputs(rows, names).withColumns({f"k{i}": F.coalesce(F.col(c), F.lit("")) for i, c in enumerate(KINDS)})


def _fit_tree(rows: DataFrame, n_features: int, depth: int) -> PipelineModel:
    kinds = range(len(KINDS))
    codes = StringIndexer(inputCols=[f"k{i}" for i in kinds], outputCols=[f"c{i}" for i in kinds], handleInvalid="keep")
    # the codes, most frequent first, count as numbers, so that there may be any number of kinds
    numbers = SQLTransformer(statement=f"SELECT *, {', '.join(f'c{i} + 0 AS n{i}' for i in kinds)} FROM __THIS__")
    inputs = VectorAssembler(inputCols=[*(f"f{i}" for i in range(n_features)), *(f"n{i}" for i in kinds)], outputCol="inputs")
    tree = DecisionTreeRegressor(featuresCol="inputs", labelCol="life", predictionCol="mean_life", leafCol="leaf",
                                 maxDepth=depth, minWeightFractionPerNode=0.1, seed=17)
    return Pipeline(stages=[codes, numbers, inputs, tree]).fit(rows)


def _ranges(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Low, middle and high lifespan of each of the tree's groups."""
    found = F.percentile_approx("life", list(SHARES.values()), 10_000)
    return model.transform(rows).groupBy("leaf").agg(found.alias("q")).select("leaf", *(F.col("q")[i].alias(n) for i, n in enumerate(SHARES)))


def fit_lifespans(old: DataFrame, names: list[str], depth: int = 3) -> tuple[PipelineModel, DataFrame] | None:
    """Fit a tree on the known lifespans of ``old``, with the range of each of its groups.

    The tree is first tried on a quarter of the runs that it hasn't seen. Unless it errs less there
    than the median of the others does, all units are one group. None if no lifespan is known.
    """
    rows = cut_lineage(_inputs(old.where(F.col(LIFE).isNotNull()), names).select(
        F.pmod(F.xxhash64("Run_Number"), F.lit(4)).alias("fold"), F.col(LIFE).cast("double").alias("life"),
        *(f"f{i}" for i in range(len(names))), *(f"k{i}" for i in range(len(KINDS))),
    ), "lifespans")
    if rows.isEmpty():
        return None
    seen, unseen = rows.where("fold > 0"), rows.where("fold = 0")
    middle = seen.agg(F.percentile_approx("life", 0.5, 10_000)).first()[0]
    if middle is None:
        depth = 0
    else:
        trial = _fit_tree(seen, len(names), depth)
        error = trial.transform(unseen).join(F.broadcast(_ranges(trial, seen)), "leaf").agg(
            F.avg(F.abs(F.col("life") - F.col("forecast"))), F.avg(F.abs(F.col("life") - middle))).first()
        depth = depth if error[0] is not None and error[0] < error[1] else 0
    model = _fit_tree(rows, len(names), depth)
    return model, _ranges(model, rows)


def forecast(model: PipelineModel, ranges: DataFrame, rows: DataFrame, names: list[str]) -> DataFrame:
    """``rows`` with ``forecast``, ``low`` and ``high`` in impressions. ``ranges`` has at most a row per leaf."""
    found = model.transform(_inputs(rows, names)).join(F.broadcast(ranges), "leaf")
    return found.select(*(F.col(f"`{c}`") for c in rows.columns), "forecast", "low", "high")


def save_lifespan_model(spark: SparkSession, model: PipelineModel, ranges: DataFrame, names: list[str]) -> None:
    """Save a model in a folder of its own and make it the current one of ``certified.lifespan_models``."""
    path = zone_path(spark, "certified", f"lifespan_model/version={uuid.uuid4().hex[:12]}")
    model.save(path)
    named = F.array(*map(F.lit, names)).cast("array<string>")
    publish(ranges.select("*", F.lit(path).alias("path"), named.alias("features")), *MODELS.split("."))


def forecast_units(mounted: DataFrame) -> DataFrame:
    """Forecast units with the model that was saved last, from columns as in the lifespan data set."""
    saved = mounted.sparkSession.table(MODELS)
    current = saved.first()
    return forecast(PipelineModel.load(current["path"]), saved.select("leaf", *SHARES), mounted, current["features"])


def forecast_lifespan(spark: SparkSession, source_dir: str, cutoff: datetime.date = datetime.date(2023, 1, 1)) -> DataFrame:
    """Forecast every certified unit replaced from ``cutoff`` on, with a model of the earlier ones that is saved.

    Statistics of a run's lifespans are no inputs, since later replacements change them.
    """
    samples, inspections, replacements = plant_extracts(spark, source_dir)
    features = cut_lineage(wide_features(samples), "features")
    names = ["Yield", *feature_columns(features)]
    certified = build_lifespan_dataset(samples, inspections, replacements, features=features)
    is_old = F.col("Replacement_DateTime") < F.lit(cutoff).cast("timestamp_ntz")
    new = certified.where(~is_old)
    fitted = fit_lifespans(certified.where(is_old), names)
    if fitted is None:
        return new.select(*UNIT, *(F.lit(None).cast("double").alias(c) for c in ("forecast", "low", "high")))
    save_lifespan_model(spark, *fitted, names)
    return forecast(*fitted, new, names).select(*UNIT, "forecast", "low", "high")
