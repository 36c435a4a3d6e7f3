"""Which features of a run go together with what happens to its units later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswork.operators.cleansing import feature_columns, long_values_by
from presswork.operators.ranks import centred_ranks, centred_ranks_of_rows, deal_by_value
from presswork.session import cut_lineage


def rank_correlations(features: DataFrame, outcomes: DataFrame, outcome: str, keys: Sequence[str] = ("Product", "Batch")) -> DataFrame:
    """Spearman's rank correlation of every feature with an outcome of the units of its run.

    ``features`` has one row per run (``keys``), ``outcomes`` one row per unit or event with the
    keys of its run and ``outcome``. Rows where either side is unknown (NaN counts as NULL) are
    left out feature by feature. Returns ``feature``, ``rows`` and ``correlation``, NULL where
    one side has fewer than two distinct values.

    A feature is the same for all rows of a run, so rows are first counted per run and outcome
    and never multiplied by the features. Features known for the same runs share one ranking
    of the outcome.
    """
    names = feature_columns(features, keys)
    run = F.struct(*keys).alias("run")
    counted = outcomes.where(F.col(outcome).isNotNull()).groupBy(run, F.col(outcome).alias("outcome")).agg(F.count("*").alias("rows"))
    counted = cut_lineage(deal_by_value(counted, "outcome"), "outcomes")
    # Counted rows meet every group of features, so they carry short numbers in place of names and keys.
    every = features.sparkSession.createDataFrame([(n, i) for i, n in enumerate(names)], "feature string, number int")
    sizes = counted.groupBy("run").agg(F.sum("rows").alias("rows")).withColumn("run_id", F.monotonically_increasing_id())
    sizes = cut_lineage(sizes, "runs")
    values = long_values_by(features, names, run).where(F.col("value").isNotNull()).join(sizes, "run")
    values = cut_lineage(values.withColumnRenamed("column_name", "feature"), "values")

    same_runs = Window.partitionBy("known", "n_runs")
    reach = values.groupBy("feature").agg(F.bit_xor(F.xxhash64("run_id")).alias("known"), F.count("*").alias("n_runs"))
    reach = reach.join(every, "feature").select("feature", "number", F.min("number").over(same_runs).alias("like"))
    reach = cut_lineage(reach, "reach")
    members = values.join(reach.where("number = like"), "feature").select("like", "run", "run_id")

    ranked = cut_lineage(counted.join(members, "run").drop("run"), "ranked")
    placed = centred_ranks_of_rows(ranked, "like", "outcome", "rows").withColumnRenamed("rank", "y")
    by_run = placed.groupBy("like", "run_id").agg(F.sum(F.col("rows") * F.col("y")).alias("sum_y"), F.sum(F.col("rows") * F.col("y") * F.col("y")).alias("yy"))

    x = centred_ranks(values, ["feature"], "value", "rows").select("feature", "value", F.col("rank").alias("x"))
    joined = values.join(x, ["feature", "value"]).join(reach, "feature").join(by_run, ["like", "run_id"])
    sums = joined.groupBy("feature").agg(
        F.sum("rows").alias("rows"), F.sum(F.col("x") * F.col("sum_y")).alias("xy"),
        F.sum(F.col("rows") * F.col("x") * F.col("x")).alias("xx"), F.sum("yy").alias("yy"),
    )
    spread = F.sqrt("xx") * F.sqrt("yy")
    correlation = F.when(spread > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("xy") / spread)))
    return every.join(sums, "feature", "left").select(
        "feature", F.coalesce("rows", F.lit(0)).alias("rows"), correlation.alias("correlation")
    )
