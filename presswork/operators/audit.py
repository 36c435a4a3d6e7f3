"""Audit trail of the two-step report job: stamping, appending and restart status."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY_SCHEMA = (
    "batch_id bigint, batch_step_id int, batch_step_description string, "
    "batch_step_status string, batch_step_time timestamp_ntz"
)
STARTED, COMPLETED, FAILED = "Started", "Completed", "Failed"
# Rank used to break ties between events at the same time: completion beats failure beats start.
STATUS_RANK = {STARTED: 1, FAILED: 2, COMPLETED: 3}


def next_batch_id(history: DataFrame) -> int:
    """``max(batch_id) + 1`` of the history, or 1 when it is empty (a single-value aggregate)."""
    top = history.agg(F.max("batch_id").alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1


def now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)


def stamp_events(spark: SparkSession, batch_id: int, events: list[tuple[int, str, str]]) -> DataFrame:
    """Audit rows for ``(step_id, description, status)`` events under one batch id, timed now."""
    t = now()
    rows = [(batch_id, step, desc, status, t) for step, desc, status in events]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def append_events(history_path: str, rows: DataFrame) -> None:
    """Append audit rows to the history folder."""
    rows.write.mode("append").parquet(history_path)


def normalized_status(c: str = "batch_step_status"):
    """Status with spaces trimmed and case ignored, spelled ``Started``/``Completed``/``Failed``."""
    u = F.upper(F.trim(F.col(c)))
    return (
        F.when(u == "STARTED", F.lit(STARTED))
        .when(u == "COMPLETED", F.lit(COMPLETED))
        .when(u == "FAILED", F.lit(FAILED))
    )


def latest_step_status(history: DataFrame) -> DataFrame:
    """Per (batch, step): latest status, start attempts, last time, and whether to rerun it.

    Exact repeated rows count once. The latest status is taken from the row with the
    latest known time, ties broken by Completed > Failed > Started; with no known time,
    the highest status wins. A ``max`` of ``(time, rank, status)`` structs does both,
    since NULL times order first.
    """
    rows = history.distinct().withColumn("_status", normalized_status())
    rank = F.coalesce(*[F.when(F.col("_status") == s, F.lit(r)) for s, r in STATUS_RANK.items()], F.lit(0))
    best = F.max(F.struct(F.col("batch_step_time").alias("t"), rank.alias("r"), F.col("_status").alias("s")))
    agg = rows.groupBy("batch_id", "batch_step_id").agg(
        best.alias("_best"),
        F.count_if(F.col("_status") == STARTED).alias("attempts"),
        F.max("batch_step_time").alias("last_time"),
    )
    return agg.select(
        "batch_id",
        "batch_step_id",
        F.col("_best.s").alias("latest_status"),
        F.col("attempts").cast("bigint").alias("attempts"),
        "last_time",
        (~F.coalesce(F.col("_best.s") == COMPLETED, F.lit(False))).alias("needs_rerun"),
    )
