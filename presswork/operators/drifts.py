"""Stretches in which a machine kept a process parameter off its target."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswork.functions.numeric import nan_to_null
from presswork.functions.text import clean_parameter_name


def process_drifts(samples: DataFrame, length: int = 9) -> DataFrame:
    """Longest stretches of at least ``length`` moments that are all above or all below target.

    A series is one machine (NULL is one) and one cleaned parameter name; readings without a
    name, value or target are left out. Readings of a series at the same time are one moment,
    above or below only if all are. Returns the machine, parameter, side, first and last time,
    moments and distinct runs of each stretch. Readings are combined into moments before any
    series is put in order, and only moments of a drift are matched with their runs.
    """
    mean, target = nan_to_null("SAMPLE_Mean"), nan_to_null("Spec_target")
    readings = samples.select(
        "Machine", clean_parameter_name("Parameter_Name").alias("parameter"), F.col("SAMPLE_Date").alias("time"), "Batch",
        F.when(mean > target, 1).when(mean < target, -1).when(mean == target, 0).alias("off"),
    ).where(F.col("parameter").isNotNull() & F.col("off").isNotNull())
    series = ["Machine", "parameter"]
    moments = readings.groupBy(*series, "time").agg(F.min("off").alias("low"), F.max("off").alias("high"))
    side = F.when(F.col("low") > 0, "above").when(F.col("high") < 0, "below").otherwise("neither")
    in_time = Window.partitionBy(*series).orderBy("time")
    turned = ~F.col("side").eqNullSafe(F.lag("side").over(in_time))
    stretches = (
        moments.select(*series, "time", side.alias("side")).withColumn("turned", turned.cast("int"))
        .withColumn("stretch", F.sum("turned").over(in_time)).where("side <> 'neither'")
    )
    found = stretches.groupBy(*series, "side", "stretch").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.count("*").alias("moments")
    ).where(F.col("moments") >= length)
    same = lambda a, b, *more: [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in (*series, *more)]
    drifting = stretches.alias("s").join(found.alias("f"), same("s", "f", "stretch"), "left_semi")
    runs = (
        readings.alias("r").join(drifting.alias("d"), same("r", "d", "time"))
        .groupBy("d.Machine", "d.parameter", "d.stretch").agg(F.count_distinct("r.Batch").alias("runs"))
    )
    return found.alias("f").join(runs.alias("n"), same("f", "n", "stretch")).select(
        "f.Machine", "f.parameter", "side", "first_time", "last_time", "moments", "runs"
    )
