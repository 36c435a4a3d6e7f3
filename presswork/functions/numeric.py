"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that aggregates skip it as pandas does."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)
