"""Date and time expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text timestamp layouts seen in replacement extracts, tried in this order.
CHANGE_TIME_FORMATS: tuple[str, ...] = (
    "yyyy-MM-dd HH:mm:ss",
    "dd/MM/yyyy HH:mm",
    "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
)


def parse_timestamp_ntz(c: Column | str, formats: Sequence[str] = CHANGE_TIME_FORMATS) -> Column:
    """Wall-clock timestamp from text by the first pattern that fits the whole text.

    Empty, NULL or unparsable text gives NULL, never an error. ``try_to_timestamp``
    guards each pattern; the zone-free parse only runs when the guard succeeds.
    """
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for fmt in formats:
        f = F.lit(fmt)
        cond = F.try_to_timestamp(c, f).isNotNull()
        val = F.to_timestamp_ntz(c, f)
        out = F.when(cond, val) if out is None else out.when(cond, val)
    return out


def month_period(ts: Column | str) -> Column:
    """``year * 100 + month`` as INT."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def delay_hours(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end``, floored (negative when end is earlier)."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(3_600_000_000)).cast("bigint")
