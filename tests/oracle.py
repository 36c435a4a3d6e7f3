"""Compare a Spark result with a DuckDB statement over the same Parquet extracts."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "sensor_samples", "unit_inspections", "field_replacements", "yellow_trips", "green_trips",
    "taxi_zones", "rate_codes", "payment_types", "trip_types", "taxi_vendors", "eps_estimates",
    "batch_history",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/**/*.parquet')"
                        if os.path.isdir(path) else f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float) and math.isnan(v):
        return ("~null",)
    if v is pd.NaT:
        return ("~null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", v)
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", float(f"{v:.9g}"))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return ("t", v.to_pydatetime().replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("t", datetime.datetime.combine(v, datetime.time()).isoformat())
    return ("s", str(v))


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    recs = pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None)
    return [tuple(_norm(v) for v in r) for r in recs]


def assert_same(spark_df, sql: str, source_dir: str, ordered: bool = False, columns: list[str] | None = None):
    got = spark_df.toPandas()
    want = duck(source_dir).execute(sql).df()
    if columns is None:
        assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    else:
        got, want = got[columns], want[columns]
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), (len(g), len(w))
    if not ordered:
        g, w = sorted(g), sorted(w)
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, bad[:5]
