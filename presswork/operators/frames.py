"""Small frame-level helpers: column sanitising, tagged and distinct unions, views."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions.text import PARAMETER_NAME_EDITS


def sanitize_name(name: str, edits: Sequence[tuple[str, str]] = PARAMETER_NAME_EDITS) -> str:
    for old, new in edits:
        name = name.replace(old, new)
    return name


def sanitize_columns(df: DataFrame, edits: Sequence[tuple[str, str]] = PARAMETER_NAME_EDITS) -> DataFrame:
    """Rename columns with spaces or edit markers in one projection; raise if two names collide.

    Names that differ only by case also count as a collision, since Spark resolves
    column names case-insensitively by default.
    """
    names = [sanitize_name(c, edits) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        key = new.lower()
        if key in seen:
            raise ValueError(f"columns {seen[key]!r} and {old!r} both become {new!r}")
        seen[key] = old
    return df.toDF(*names)


def plain_names(names: Sequence[str]) -> list[str]:
    """Names of ASCII letters, digits and underscores only, one for each of ``names`` and no two alike.

    Every other character becomes an underscore. Where that makes two names equal, ignoring
    case, the later one gets the first free number behind it.
    """
    taken: set[str] = set()
    out = []
    for name in names:
        plain = found = re.sub("[^A-Za-z0-9_]", "_", name)
        number = 2
        while found.lower() in taken:
            found, number = f"{plain}_{number}", number + 1
        taken.add(found.lower())
        out.append(found)
    return out


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """SQL ``UNION``: rows of all frames by name, de-duplicated."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def union_tagged(frames: dict[str, DataFrame], tag: str) -> DataFrame:
    """SQL ``UNION ALL`` with a literal tag column naming each frame's source."""
    parts = [df.withColumn(tag, F.lit(name)) for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_view(df: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Expose a frame to SQL users as a temporary view, optionally cached."""
    if cache:
        df = df.cache()
    df.createOrReplaceTempView(name)
    return df
