"""Profiling and validation aggregates over extracts and feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from presswork.functions.numeric import nan_to_null
from presswork.functions.text import clean_parameter_name
from presswork.functions.time import delay_hours, month_period
from presswork.operators.cleansing import FEATURE_KEYS, feature_columns, long_values, q
from presswork.operators.ranks import interpolated_quantiles


def profile_columns(
    df: DataFrame, keys: Sequence[str] = FEATURE_KEYS, features: Sequence[str] | None = None
) -> DataFrame:
    """Per feature column: counts, spread, quartiles, top value and NULL share.

    Everything is computed on the long ``(column_name, value)`` form, so the number
    of jobs does not grow with the number of columns.
    """
    spark = df.sparkSession
    cols = list(features) if features is not None else feature_columns(df, keys)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    meta = spark.createDataFrame([(c, types[c]) for c in cols], "column_name string, data_type string")
    long = long_values(df, cols)
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count(F.lit(1)).alias("size"),
        F.count_if(F.col("value") == 0).alias("zero_count"),
    )
    hist = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").count()
    tops = hist.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("unique"),
        F.max(F.struct(F.col("count"), (-F.col("value")).alias("neg"))).alias("_top"),
    )
    quart = interpolated_quantiles(long, ["column_name"], "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("_n")
    size = df.agg(F.count(F.lit(1)).alias("size")).first()["size"]
    out = (
        meta.join(basic.drop("size"), "column_name", "left")
        .join(tops, "column_name", "left")
        .join(quart, "column_name", "left")
    )
    return out.select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
        (-F.col("_top.neg")).alias("top"),
        F.col("_top.count").cast("bigint").alias("freq"),
        "mean",
        "std",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
        "data_type",
        F.lit(size).cast("bigint").alias("size"),
        (F.lit(size) - F.coalesce("count", F.lit(0))).cast("bigint").alias("null_count"),
        F.try_divide(F.lit(size) - F.coalesce("count", F.lit(0)), F.lit(size)).cast("double").alias("null_share"),
        F.coalesce("zero_count", F.lit(0)).cast("bigint").alias("zero_count"),
    ).orderBy(F.desc("null_share"), "column_name")


def null_report(df: DataFrame) -> DataFrame:
    """NULL count (NaN counts in floating columns), rows and NULL share per column."""
    float_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}

    def missing(c: str) -> Column:
        col = q(c)
        return col.isNull() | F.isnan(col) if c in float_cols else col.isNull()

    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(missing(c)).alias(f"n{i}") for i, c in enumerate(df.columns)],
    )
    names = F.create_map(*[x for i, c in enumerate(df.columns) for x in (F.lit(f"n{i}"), F.lit(c))])
    long = agg.unpivot(["_rows"], [f"n{i}" for i in range(len(df.columns))], "_slot", "null_count")
    return long.select(
        names[F.col("_slot")].alias("column_name"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("_rows").cast("bigint").alias("rows"),
        F.coalesce(F.try_divide(F.col("null_count"), F.col("_rows")), F.lit(0.0)).cast("double").alias("null_share"),
    )


def label_distribution(df: DataFrame, label: str = "BLK_Quality_Status_Flag") -> DataFrame:
    """Rows and share of all rows per label value, NULL included.

    The share's window runs over the already aggregated rows (one per label).
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with all its rows counted, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _one_row(metrics: dict[str, DataFrame]) -> DataFrame:
    """Combine single-value aggregates into one row by a union and a pivot (no cross join)."""
    parts = [df.select(F.lit(name).alias("metric"), F.col(df.columns[0]).cast("bigint").alias("v"))
             for name, df in metrics.items()]
    tall = parts[0]
    for p in parts[1:]:
        tall = tall.unionByName(p)
    return tall.groupBy().pivot("metric", list(metrics)).agg(F.first("v"))


def distinct_counts(samples: DataFrame, replacements: DataFrame) -> DataFrame:
    """Exact distinct runs, parameters, whole sample rows, unit ids and reinstalled unit ids."""
    sample_aggs = samples.agg(
        F.count_distinct("Batch").alias("runs"), F.count_distinct("Parameter_Name").alias("parameters")
    )
    whole = samples.distinct().agg(F.count(F.lit(1)).alias("sample_rows"))
    sn = F.upper("BLANKETS_ID")
    serial_aggs = replacements.agg(
        F.count_distinct(sn).alias("serials"),
        F.count_distinct(F.when(F.col("Is_Last_Replacement") == "YES-LAST REINSTALLED", sn)).alias("reinstalled_serials"),
    )
    return _one_row(
        {
            "runs": sample_aggs.select("runs"),
            "parameters": sample_aggs.select("parameters"),
            "sample_rows": whole,
            "serials": serial_aggs.select("serials"),
            "reinstalled_serials": serial_aggs.select("reinstalled_serials"),
        }
    )


def group_counts(samples: DataFrame, keys: Sequence[str] = FEATURE_KEYS) -> DataFrame:
    """Samples, valued samples (mean not NULL or NaN) and distinct parameters per key."""
    return samples.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(nan_to_null("SAMPLE_Mean")).alias("valued"),
        F.count_distinct("Parameter_Name").alias("parameters"),
    )


def units_per_run_top(inspections: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` runs with the most inspection rows (top-k, ties by run)."""
    return (
        inspections.where(F.col("Run_Number").isNotNull())
        .groupBy("Run_Number")
        .agg(F.count(F.lit(1)).alias("unit_rows"), F.count_distinct("Blanket_Serial_Number").alias("units"))
        .orderBy(F.desc("unit_rows"), F.asc("Run_Number"))
        .limit(k)
    )


def load_freshness(samples: DataFrame, key: str = "Machine", ts: str = "ETL_DATE") -> DataFrame:
    """Earliest and latest load time and rows per machine, plus one overall row (a rollup)."""
    return samples.rollup(key).agg(
        F.grouping(key).alias("_g"),
        F.min(ts).alias("first_load"),
        F.max(ts).alias("last_load"),
        F.count(F.lit(1)).alias("rows"),
    ).select(
        F.when(F.col("_g") == 1, "all").otherwise("machine").alias("scope"),
        key,
        "first_load",
        "last_load",
        "rows",
    )


def _uniform(*cols: Column, seed: int) -> Column:
    """A value in [0, 1) from a 64-bit hash of ``cols`` and the seed."""
    h = F.xxhash64(*cols, F.lit(seed))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def sample_rows(df: DataFrame, fraction: float = 0.001, seed: int = 42, row_ids: Sequence[str] | None = None) -> DataFrame:
    """Seeded sample without replacement that does not depend on how the data is split.

    With ``row_ids`` (columns that tell copies apart, such as a file name and the row
    index within the file) each row is kept when a hash of those ids and the seed falls
    below ``fraction``: no shuffle at all. Without them, identical rows are first
    counted (map-side combined) and each copy is numbered, so every copy still gets its
    own draw. ``row_ids`` columns are dropped from the result.
    """
    if row_ids:
        keep = _uniform(*[F.col(c) for c in row_ids], seed=seed) < F.lit(fraction)
        return df.where(keep).drop(*row_ids)
    cols = df.columns
    counted = df.groupBy(*[q(c) for c in cols]).agg(F.count(F.lit(1)).alias("_copies"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    u = _uniform(*[q(c) for c in cols], F.col("_copy"), seed=seed)
    return copies.where(u < F.lit(fraction)).select(*[q(c) for c in cols])


def period_and_duration(samples: DataFrame, start: str = "SAMPLE_Date", end: str = "ETL_DATE") -> DataFrame:
    """Sample month period ``year * 100 + month`` and the load delay in whole hours."""
    return samples.select(
        "Batch", "Parameter_Name", start, end,
        month_period(start).alias("period"),
        delay_hours(start, end).alias("delay_hours"),
    )


MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def monthly_temperature_pivot(samples: DataFrame, name_contains: str = "TEMP") -> DataFrame:
    """Per year, monthly averages of high (maximum) and low (minimum) temperature readings.

    Each sample gives a high and a low row, pivoted by month into 24 DECIMAL(4,1) cells, in
    one scan and one aggregate.
    """
    temps = samples.where(F.contains(F.upper(clean_parameter_name("Parameter_Name")), F.lit(name_contains)))
    readings = temps.select(
        F.year("SAMPLE_Date").alias("year"),
        F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month("SAMPLE_Date")).alias("_month"),
        nan_to_null(F.col("SAMPLE_Maximum").cast("double")).alias("high"),
        nan_to_null(F.col("SAMPLE_Minimum").cast("double")).alias("low"),
    ).unpivot(["year", "_month"], ["high", "low"], "_side", "v")
    cells = [f"{m}_{hl}" for m in MONTHS for hl in ("high", "low")]
    wide = readings.withColumn("cell", F.concat_ws("_", "_month", "_side")).groupBy("year").pivot("cell", cells).agg(F.avg("v"))
    return wide.select("year", *[F.col(c).try_cast("decimal(4,1)").alias(c) for c in cells])
