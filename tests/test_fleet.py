"""Fleet peaks against a sweep in plain Python. Small tables are made up for the tests."""

import datetime as dt
from collections import defaultdict

from presswork.plans import fleet
from presswork.plans.trips import union_feeds

SCHEMA = "taxi_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"


def _sweep(trips):
    """Peaks of every day by counting trips at each start."""
    days = defaultdict(list)
    for kind, start, end in trips:
        if start is None or end is None or end <= start:
            continue
        day = start.date()
        while dt.datetime.combine(day, dt.time()) < end:
            midnight = dt.datetime.combine(day, dt.time())
            days[kind, day].append((max(start, midnight), min(end, midnight + dt.timedelta(1))))
            day += dt.timedelta(1)
    found = {}
    for key, spans in days.items():
        counts = {at: sum(a <= at < b for a, b in spans) for at, _ in spans}
        peak = max(counts.values())
        found[key] = (len(spans), peak, min(at for at, n in counts.items() if n == peak))
    return found


def _read(df):
    return {(r["taxi_type"], r["day"]): (r["trips"], r["peak_trips"], r["peak_start"]) for r in df.collect()}


def test_peaks_equal_a_sweep(spark, sf):
    trips = [tuple(r) for r in union_feeds(spark, sf).select("taxi_type", "pickup_datetime", "dropoff_datetime").collect()]
    assert _read(fleet.fleet_peaks(spark, sf)) == _sweep(trips)


def test_midnight_touching_and_backward_trips(spark):
    at = lambda day, h, m: dt.datetime(2020, 1, day, h, m)
    rows = [("y", at(1, 23, 50), at(2, 0, 20)), ("y", at(2, 0, 10), at(2, 0, 30)), ("y", at(2, 0, 20), at(2, 0, 40)),
            ("g", at(3, 5, 0), at(3, 5, 0)), ("g", at(3, 5, 0), at(3, 4, 0)), ("g", at(4, 20, 0), at(5, 0, 0)), ("g", at(6, 1, 0), at(9, 2, 0))]
    found = _read(fleet.peaks(spark.createDataFrame(rows, SCHEMA)))
    assert found == _sweep(rows)
    assert found["y", dt.date(2020, 1, 1)] == (1, 1, at(1, 23, 50)) and found["y", dt.date(2020, 1, 2)] == (3, 2, at(2, 0, 10))
    assert ("g", dt.date(2020, 1, 5)) not in found and len([d for k, d in found if k == "g"]) == 5
