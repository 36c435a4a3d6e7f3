import datetime
import os
import tempfile
import time

from presswork.operators import audit
from presswork.operators import audit_sql
from presswork.plans import batch_job
from presswork.plans import trips as trip_jobs
from presswork.plans.zones import publish
from tests.oracle import assert_same


def test_latest_status_matches_sql(spark, sf):
    assert_same(batch_job.latest_step_status(spark, sf), audit_sql.LATEST_STEP_STATUS_SQL, sf)


def _history(spark, rows):
    return spark.createDataFrame(rows, audit.HISTORY_SCHEMA)


def test_status_rules(spark):
    t = datetime.datetime(2024, 1, 1, 10)
    rows = [
        (1, 1, "r1", "Started", t), (1, 1, "r1", "Started", t),          # exact repeat counts once
        (1, 1, "r1", "failed ", t + datetime.timedelta(minutes=1)),
        (1, 1, "r1", "STARTED", t + datetime.timedelta(minutes=2)),
        (1, 1, "r1", "Completed", t + datetime.timedelta(minutes=2)),    # tie: Completed wins
        (1, 2, "r2", "Started", None), (1, 2, "r2", "Failed", None),     # no time: highest status
    ]
    out = {(r["batch_id"], r["batch_step_id"]): r for r in audit.latest_step_status(_history(spark, rows)).collect()}
    s1, s2 = out[(1, 1)], out[(1, 2)]
    assert (s1["latest_status"], s1["attempts"], s1["needs_rerun"]) == ("Completed", 2, False)
    assert (s2["latest_status"], s2["attempts"], s2["needs_rerun"], s2["last_time"]) == ("Failed", 1, True, None)


def _history_dir(spark, rows):
    path = os.path.join(tempfile.mkdtemp(prefix="presswork-hist-"), "h")
    _history(spark, rows).write.parquet(path)
    return path


def test_append_uses_next_batch_id(spark):
    path = _history_dir(spark, [(4, 1, "r1", "Completed", datetime.datetime(2024, 1, 1))])
    rows = batch_job.append_audit_events(spark, path).collect()
    assert [(r["batch_id"], r["batch_step_id"], r["batch_step_status"]) for r in rows] == [(5, 1, "Started")]
    assert spark.read.parquet(path).count() == 2
    empty = _history_dir(spark, [])
    assert batch_job.append_audit_events(spark, empty).first()["batch_id"] == 1


def test_report_job_runs_both_steps_and_restarts(spark, tiny):
    trips = trip_jobs.trips(spark, tiny)
    path = _history_dir(spark, [(1, 1, "Execute report 1", "Completed", datetime.datetime(2024, 1, 1))])
    out = batch_job.run_report_job(spark, trips, path).collect()
    assert [(r["batch_step_id"], r["batch_step_status"]) for r in out] == [
        (1, "Started"), (1, "Completed"), (2, "Started"), (2, "Completed")]
    assert {r["batch_id"] for r in out} == {2}
    assert batch_job.job_outcome(spark.createDataFrame(out, audit.HISTORY_SCHEMA)) == "Completed"
    assert spark.table("reports.trips_by_year").count() > 0
    # A stopped batch: step 1 completed, step 2 only started. The restart runs step 2 only.
    t = datetime.datetime(2024, 2, 1)
    stopped = _history_dir(spark, [(9, 1, "Execute report 1", "Started", t), (9, 1, "Execute report 1", "Completed", t),
                                   (9, 2, "Execute report 2", "Started", t)])
    again = batch_job.run_report_job(spark, trips, stopped, batch_id=9).collect()
    assert [(r["batch_step_id"], r["batch_step_status"]) for r in again] == [(2, "Started"), (2, "Completed")]


def test_step_time_limit(spark):
    assert batch_job.run_with_limit(spark, lambda: time.sleep(3), 0.5) is False
    assert batch_job.run_with_limit(spark, lambda: spark.range(10).count(), 30) is True
    assert batch_job.run_with_limit(spark, lambda: 1 / 0, 30) is False


def test_late_step_leaves_the_old_report(spark, tiny):
    publish(spark.range(3), "reports", "trips_by_year")
    path = _history_dir(spark, [])
    out = batch_job.run_report_job(spark, trip_jobs.trips(spark, tiny), path, limit_seconds=0.01).collect()
    assert [(r["batch_step_id"], r["batch_step_status"]) for r in out] == [(1, "Started"), (1, "Failed")]
    time.sleep(1)
    assert spark.table("reports.trips_by_year").columns == ["id"]
