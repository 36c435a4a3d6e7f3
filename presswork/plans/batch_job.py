"""The two-step report job with its audit trail.

Step 1 exports trips per taxi type and year, step 2 trips per type, year and pickup
hour. Each step logs ``Started``, runs under a time limit, and logs ``Completed`` or
``Failed``; step 2 runs only after step 1 completed. A step that is late leaves the old
report in place. Reports replace a database table
over JDBC when ``presswork.jdbc.url`` is set, else a table in the ``reports`` zone.
Restarting a batch skips the steps its history already marks completed.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import audit
from presswork.operators import trips as trip_ops
from presswork.plans import trips as trip_jobs
from presswork.plans.zones import publish
from presswork.session import cut_lineage
from presswork.sources.extracts import read_declared
from presswork.sources.jdbc import read_jdbc_query, write_jdbc

JDBC_URL_CONF = "presswork.jdbc.url"
STEP_LIMIT_SECONDS = 60
STEPS = (
    (1, "Execute report 1", "TRIPS_BY_YEAR", trip_ops.trips_by_year),
    (2, "Execute report 2", "TRIPS_BY_HOUR", trip_ops.trips_by_hour),
)


def export_report(df: DataFrame, target: str, before_switch: Callable[[], None] | None = None) -> DataFrame:
    """Replace report table ``target`` with ``df``; return the rows now in the target.

    ``before_switch`` runs before the old rows go and may raise to keep them.
    """
    spark = df.sparkSession
    url = spark.conf.get(JDBC_URL_CONF, None)
    if url:
        if before_switch:
            before_switch()
        write_jdbc(df, url, target, mode="overwrite")
        return read_jdbc_query(spark, url, f"SELECT * FROM {target}")
    return publish(df, "reports", target.lower(), before_switch=before_switch)


def run_with_limit(spark: SparkSession, action: Callable[[], object], seconds: float) -> bool:
    """Run ``action`` under a job group; after ``seconds``, cancel its Spark jobs until it ends, and fail."""
    group = f"report-{uuid.uuid4().hex[:8]}"
    outcome: dict[str, object] = {}

    def target() -> None:
        spark.sparkContext.setJobGroup(group, "report step", interruptOnCancel=True)
        try:
            action()
            outcome["ok"] = True
        except Exception as err:
            outcome["error"] = err

    worker = InheritableThread(target=target)
    worker.start()
    worker.join(seconds)
    late = worker.is_alive()
    while worker.is_alive():
        spark.sparkContext.cancelJobGroup(group)
        worker.join(0.2)
    return not late and bool(outcome.get("ok"))


def run_report_job(
    spark: SparkSession,
    trips: DataFrame,
    history_path: str,
    batch_id: int | None = None,
    limit_seconds: float = STEP_LIMIT_SECONDS,
) -> DataFrame:
    """Run the workflow once and return the audit rows it appended, in time order.

    With ``batch_id`` given the batch is restarted: steps whose latest status is
    ``Completed`` are skipped. Otherwise a new batch id is stamped. The columns that the
    reports count are written once, before the first step, and both steps read them.
    """
    history = spark.read.schema(audit.HISTORY_SCHEMA).parquet(history_path)
    done: set[int] = set()
    if batch_id is None:
        batch_id = audit.next_batch_id(history)
    else:
        status = audit.latest_step_status(history.where(F.col("batch_id") == batch_id))
        done = {r["batch_step_id"] for r in status.where(~F.col("needs_rerun")).collect()}
    written: list[DataFrame] = []
    lock = threading.Lock()

    def log(step: int, desc: str, state: str) -> None:
        with lock:
            rows = audit.stamp_events(spark, batch_id, [(step, desc, state)])
            audit.append_events(history_path, rows)
            written.append(rows)

    if len(done) < len(STEPS):
        trips = cut_lineage(trips.select("taxi_type", "trip_year", "pickup_hour"), "trips")
    for step, desc, table, report in STEPS:
        if step in done:
            continue
        log(step, desc, audit.STARTED)
        end = time.monotonic() + limit_seconds

        def in_time(end: float = end) -> None:
            if time.monotonic() >= end:
                raise TimeoutError("the step's time is up")

        ok = run_with_limit(spark, lambda r=report, t=table, c=in_time: export_report(r(trips), t, c), limit_seconds)
        log(step, desc, audit.COMPLETED if ok else audit.FAILED)
        if not ok:
            break
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w)
    return out.orderBy("batch_step_time", "batch_step_id")


def job_outcome(audit_rows: DataFrame) -> str | None:
    """The job's outcome: the status of the last audit row the run appended."""
    last = audit_rows.orderBy(F.desc("batch_step_time"), F.desc("batch_step_id")).first()
    return last["batch_step_status"] if last else None


def append_audit_events(
    spark: SparkSession,
    history_path: str,
    events: list[tuple[int, str, str]] | None = None,
) -> DataFrame:
    """Stamp new events with the next batch id and append them to the history."""
    events = events or [(1, "Execute report 1", audit.STARTED)]
    history = spark.read.schema(audit.HISTORY_SCHEMA).parquet(history_path)
    rows = audit.stamp_events(spark, audit.next_batch_id(history), events)
    audit.append_events(history_path, rows)
    return rows


def latest_step_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.latest_step_status(read_declared(spark, source_dir, "batch_history"))


def export_trips_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 1: replace ``TRIPS_BY_YEAR`` and return the rows left in it."""
    return export_report(trip_ops.trips_by_year(trip_jobs.trips(spark, source_dir)), "TRIPS_BY_YEAR")


def export_trips_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 2: replace ``TRIPS_BY_HOUR`` and return the rows left in it."""
    return export_report(trip_ops.trips_by_hour(trip_jobs.trips(spark, source_dir)), "TRIPS_BY_HOUR")
