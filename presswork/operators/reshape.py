"""Reshaping sensor samples: name cleaning, melt to long feature rows, pivot to wide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions.text import clean_parameter_name

KEYS = ("Product", "Batch")

# (statistic column, feature-name suffix) pairs melted by ``melt_statistics``.
ALL_STATISTICS: tuple[tuple[str, str], ...] = (
    ("SAMPLE_Mean", "_Mean"),
    ("SAMPLE_stdev", "_stdev"),
    ("SAMPLE_Median", "_Median"),
)

# Medians are kept only for parameters whose upper-cased name matches this LIKE pattern;
# '_' is the single-character wildcard, so TEMP must follow at least one character.
MEDIAN_NAME_PATTERN = "%_TEMP%"


def normalize_parameter_names(
    samples: DataFrame, col: str = "Parameter_Name", out: str = "Parameter_Name_fix"
) -> DataFrame:
    """Every sample with its cleaned parameter name added as ``out``."""
    return samples.withColumn(out, clean_parameter_name(col))


def parameter_name_audit(samples: DataFrame, col: str = "Parameter_Name") -> DataFrame:
    """Distinct (raw, cleaned) name pairs: shows which raw names merge into one."""
    return normalize_parameter_names(samples, col).select(col, "Parameter_Name_fix").distinct()


def _melt(
    samples: DataFrame,
    stats: Sequence[tuple[str, str]],
    median_pattern: str | None,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    keys = list(keys)
    stat_cols = [s for s, _ in stats]
    base = samples.select(
        *keys,
        clean_parameter_name("Parameter_Name").alias("_name"),
        *[F.col(s).cast("double").alias(s) for s in stat_cols],
    ).where(F.col("_name").isNotNull())
    long = base.unpivot([*keys, "_name"], stat_cols, "_stat", "Value")
    suffix = None
    for s, sfx in stats:
        cond = F.col("_stat") == F.lit(s)
        suffix = F.when(cond, F.lit(sfx)) if suffix is None else suffix.when(cond, F.lit(sfx))
    keep = F.col("Value").isNotNull() & ~F.isnan("Value")
    if median_pattern is not None:
        keep = keep & ((F.col("_stat") != F.lit("SAMPLE_Median")) | F.upper("_name").like(median_pattern))
    return (
        long.where(keep)
        .select(*keys, F.concat(F.col("_name"), suffix).alias("Parameter"), "Value")
        .distinct()
    )


def melt_statistics(
    samples: DataFrame, stats: Sequence[tuple[str, str]] = ALL_STATISTICS, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Distinct ``(Product, Batch, Parameter, Value)`` rows for mean, deviation and median.

    One scan and one ``unpivot``; NULL and NaN values are dropped.
    """
    return _melt(samples, stats, None, keys)


def melt_conditional(
    samples: DataFrame,
    keys: Sequence[str] = KEYS,
    median_pattern: str = MEDIAN_NAME_PATTERN,
) -> DataFrame:
    """Distinct long rows: every mean, and medians of temperature-like parameters only."""
    return _melt(samples, (("SAMPLE_Mean", "_Mean"), ("SAMPLE_Median", "_Median")), median_pattern, keys)


def _valued(c: str):
    v = F.col(c).cast("double")
    return v.isNotNull() & ~F.isnan(v)


def conditional_feature_names(samples: DataFrame, median_pattern: str = MEDIAN_NAME_PATTERN) -> list[str]:
    """Feature names ``melt_conditional`` would produce, found from the raw samples.

    One aggregate per cleaned parameter name (combined map-side, so each task sends at
    most one row per name), instead of de-duplicating the long rows twice. Names equal
    ignoring case are returned once, in their smallest spelling.
    """
    name = clean_parameter_name("Parameter_Name")
    rows = (
        samples.where(name.isNotNull())
        .groupBy(name.alias("n"))
        .agg(
            F.max(_valued("SAMPLE_Mean")).alias("has_mean"),
            F.max(_valued("SAMPLE_Median") & F.upper(name).like(median_pattern)).alias("has_median"),
        )
        .collect()
    )
    found = [r["n"] + "_Mean" for r in rows if r["has_mean"]] + [r["n"] + "_Median" for r in rows if r["has_median"]]
    canon: dict[str, str] = {}
    for f in found:
        key = f.upper()
        canon[key] = min(canon.get(key, f), f)
    return sorted(canon.values())


def canonical_feature_names(long: DataFrame, col: str = "Parameter") -> dict[str, str]:
    """Map of upper-cased feature name to its smallest spelling.

    Names equal ignoring case are one feature. Only the distinct names reach the
    driver: their number is bounded by the parameter catalogue, not by the data.
    """
    rows = long.groupBy(F.upper(col).alias("u")).agg(F.min(col).alias("name")).collect()
    return {r["u"]: r["name"] for r in rows}


def pivot_features(
    long: DataFrame,
    keys: Sequence[str] = KEYS,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key, one DOUBLE column per feature holding the mean of its distinct values.

    Spellings that differ only by case are merged first. With ``features`` given the
    discovery job is skipped and other names are ignored, which keeps the output
    schema frozen for downstream models.
    """
    keys = list(keys)
    if features is None:
        canon = canonical_feature_names(long)
    else:
        canon = {f.upper(): f for f in features}
    names = sorted(set(canon.values()))
    if not names:
        return long.select(*keys).distinct()
    mapping = F.create_map(*[x for k, v in sorted(canon.items()) for x in (F.lit(k), F.lit(v))])
    merged = (
        long.select(*keys, mapping[F.upper("Parameter")].alias("Parameter"), "Value")
        .where(F.col("Parameter").isNotNull())
        .distinct()
    )
    return merged.groupBy(*keys).pivot("Parameter", names).agg(F.avg("Value"))
