"""How many trips are under way at once, to size the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.plans.trips import union_feeds


def peaks(trips: DataFrame) -> DataFrame:
    """For each taxi type and day the trips under way, the most at one moment, and the first such moment.

    ``trips`` holds ``taxi_type``, ``pickup_datetime`` and ``dropoff_datetime``; a trip is under
    way from pickup up to, not including, drop-off, on every day that it reaches. One whose
    drop-off isn't later than its pickup never is.

    Every trip is cut at midnight, so days are independent. Within a day only its moments of
    change are ordered, at most 86,400 per type for times in whole seconds, however many trips
    there are: starts and ends are summed per moment before the shuffle.
    """
    first, last = F.to_date("pickup_datetime"), F.to_date(F.col("dropoff_datetime") - F.expr("interval 1 microsecond"))
    day = F.col("day").cast("timestamp_ntz")
    by_day = trips.where("dropoff_datetime > pickup_datetime").select(
        "taxi_type", "pickup_datetime", "dropoff_datetime", F.explode(F.sequence(first, last)).alias("day")
    )
    starts = F.greatest(F.col("pickup_datetime"), day)
    change = lambda at, n, trips: F.struct(at.alias("at"), F.lit(n).alias("change"), F.lit(trips).alias("trips"))
    moments = (
        by_day.select("taxi_type", "day", F.inline(F.array(change(starts, 1, 1), change(F.col("dropoff_datetime"), -1, 0))))
        .where(F.to_date("at") == F.col("day"))
        .groupBy("taxi_type", "day", "at").agg(F.sum("change").alias("change"), F.sum("trips").alias("trips"))
    )
    so_far = Window.partitionBy("taxi_type", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    under_way = moments.withColumn("under_way", F.sum("change").over(so_far))
    return under_way.groupBy("taxi_type", "day").agg(
        F.sum("trips").alias("trips"), F.max("under_way").alias("peak_trips"),
        F.min_by("at", F.struct(-F.col("under_way"), "at")).alias("peak_start"),
    )


def fleet_peaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peaks over all trips of both feeds, rows repeated within a feed counted once."""
    return peaks(union_feeds(spark, source_dir))
