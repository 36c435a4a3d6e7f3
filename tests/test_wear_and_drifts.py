"""Wear-out curves and process drifts against plain Python. Small tables are made up for the tests."""

import datetime as dt
import math
from collections import defaultdict
from itertools import groupby

import pytest

from presswork.operators.drifts import process_drifts
from presswork.operators.lifespan import wear_out_curve
from presswork.plans import features, lifespan

REPLACEMENTS = "Impact_RowID long, Product_Group string, Optimized_Lifespan int, ROR string"


def _curve(rows):
    groups = defaultdict(list)
    for _, group, life, reason in {r[0]: r for r in rows}.values():
        if life is not None and life >= 0:
            groups[group].append((life, reason == "WEAR"))
    found = {}
    for group, units in groups.items():
        surviving = 1.0
        for life in sorted({life for life, worn in units if worn}):
            at_risk, worn = sum(n >= life for n, _ in units), sum(u == (life, True) for u in units)
            surviving *= 1 - worn / at_risk
            found[group, life] = (at_risk, worn, pytest.approx(surviving, abs=1e-12))
    return found


def _read(df):
    return {(r["Product_Group"], r["impressions"]): (r["at_risk"], r["worn_out"], r["surviving"]) for r in df.collect()}


def test_wear_out_equals_plain_python(spark, sf):
    rows = spark.read.parquet(f"{sf}/field_replacements.parquet").select("Impact_RowID", "Product_Group", "Optimized_Lifespan", "ROR").collect()
    found = _read(lifespan.wear_out_curve(spark, sf))
    assert found and found == _curve([tuple(r) for r in rows])


def test_units_taken_off_early(spark):
    rows = [(1, None, 10, "WEAR"), (2, None, 20, None), (3, None, 30, "WEAR"), (4, None, 40, "WEAR"), (4, None, 40, "WEAR"), (5, None, -1, "WEAR"), (6, "a", None, "WEAR")]
    found = _read(wear_out_curve(spark.createDataFrame(rows, REPLACEMENTS), "WEAR"))
    assert [v[2] for _, v in sorted(found.items())] == [0.75, 0.375, 0.0] and found == _curve(rows)


def _drifts(rows, length):
    series = defaultdict(lambda: defaultdict(list))
    for machine, name, time, batch, mean, target in rows:
        if name is not None and not any(v is None or math.isnan(v) for v in (mean, target)):
            series[machine, name][time].append(((mean > target) - (mean < target), batch))
    found = set()
    for (machine, name), moments in series.items():
        side = lambda time: {frozenset({1}): "above", frozenset({-1}): "below"}.get(frozenset(s for s, _ in moments[time]))
        for which, stretch in groupby(sorted(moments), key=side):
            times = list(stretch)
            if which and len(times) >= length:
                found.add((machine, name, which, times[0], times[-1], len(times), len({b for t in times for _, b in moments[t]})))
    return found


@pytest.mark.parametrize("length", [9, 3])
def test_drifts_equal_plain_python(spark, sf, length):
    names = features.normalize_parameter_names(spark, sf)
    rows = names.select("Machine", "Parameter_Name_fix", "SAMPLE_Date", "Batch", "SAMPLE_Mean", "Spec_target").collect()
    found = features.process_drifts(spark, sf, length).collect()
    assert {tuple(r) for r in found} == _drifts(rows, length) and len(found) == len({tuple(r) for r in found})


def test_a_mixed_moment_breaks_a_drift(spark):
    at = lambda i: dt.datetime(2020, 1, 1 + i)
    rows = [(None, "Speed", at(i), f"b{i % 2}", 2.0, 1.0) for i in range(7)] * 2 + [(None, "Speed", at(3), "b9", 0.5, 1.0), (None, None, at(1), "x", 1.0, 2.0)]
    schema = "Machine string, Parameter_Name string, SAMPLE_Date timestamp_ntz, Batch string, SAMPLE_Mean float, Spec_target float"
    found = {tuple(r) for r in process_drifts(spark.createDataFrame(rows, schema), 3).collect()}
    assert found == _drifts(rows, 3) and len(found) == 2
