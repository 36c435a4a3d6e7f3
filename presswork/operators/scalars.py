"""Scalar expressions over replacement events: text keys, calendar parts and arithmetic.

Each is one projection of built-in functions, kept inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions.text import composite_key, prefix, strip_whitespace


def replacement_text_keys(replacements: DataFrame) -> DataFrame:
    """Prefixes, lengths, case, stripped ids, composite keys and rule labels of each event."""
    rid = F.col("BLANKETS_ID")
    return replacements.select(
        "Impact_RowID",
        "BLANKETS_ID",
        prefix(rid, 7).alias("run_prefix"),
        F.length(rid).alias("id_length"),
        F.upper(rid).alias("id_upper"),
        strip_whitespace(rid).alias("id_stripped"),
        composite_key("Press_Serial_Number", F.upper(rid), sep="|").alias("install_key"),
        F.replace(F.col("Product_Group"), F.lit("_GRP"), F.lit("")).alias("group_name"),
        F.when(F.length(rid) == 13, "valid").otherwise("invalid").alias("id_state"),
    )


def replacement_calendar(replacements: DataFrame) -> DataFrame:
    """Calendar parts of each replacement time, a zero-padded month and a decade flag."""
    ts = F.col("Replacement_DateTime")
    return replacements.select(
        "Impact_RowID",
        "Replacement_DateTime",
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
        F.minute(ts).alias("minute"),
        F.second(ts).alias("second"),
        F.lpad(F.month(ts).cast("string"), 2, "0").alias("month_key"),
        F.to_date(ts).alias("replacement_day"),
        F.to_date(ts).between(F.lit("2020-01-01").cast("date"), F.lit("2029-12-31").cast("date")).alias("in_2020s"),
    )


def replacement_arithmetic(replacements: DataFrame) -> DataFrame:
    """Lifespan against its guideline, in thousands, and adjusted by failure counters."""
    life = F.col("Optimized_Lifespan")
    return replacements.select(
        "Impact_RowID",
        "Optimized_Lifespan",
        "Lifespan_Guidelines",
        F.round(F.try_divide(life, F.col("Lifespan_Guidelines")), 2).alias("guideline_ratio"),
        (life / 1000).try_cast("int").alias("thousands"),
        (life.cast("bigint") - F.coalesce(F.col("DOA_Count"), F.lit(0)) - F.coalesce(F.col("DOP_Count"), F.lit(0)))
        .alias("adjusted_lifespan"),
    )
