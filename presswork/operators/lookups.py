"""Joins to code lookups; Spark broadcasts those whose size in bytes allows it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def label_join(df: DataFrame, lookup: DataFrame, key: Column, lookup_key: str, labels: dict[str, str],
               prefix: str) -> DataFrame:
    """Left-join ``labels`` (lookup column -> output name) of the lookup row whose key equals ``key``.

    Keys are de-duplicated on the lookup side, so the row count of ``df`` never changes.
    """
    small = lookup.select(F.col(lookup_key).alias(f"{prefix}_k"), *[F.col(c).alias(o) for c, o in labels.items()])
    small = small.dropDuplicates([f"{prefix}_k"])
    return df.join(small, key == F.col(f"{prefix}_k"), "left").drop(f"{prefix}_k")
