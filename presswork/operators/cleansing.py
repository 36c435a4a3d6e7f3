"""Feature cleansing of wide tables: each step is one distributed fit and one projection.

Only per-column statistics (bounds, means, modes, counts) reach the driver; the
rows never do. NaN is treated as NULL throughout.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from presswork.functions.numeric import nan_to_null
from presswork.operators.ranks import interpolated_quantiles

FEATURE_KEYS = ("Product", "Batch")


def q(name: str) -> Column:
    """Column reference that tolerates any characters in generated feature names."""
    return F.col("`" + name.replace("`", "``") + "`")


def feature_columns(df: DataFrame, keys: Sequence[str] = FEATURE_KEYS) -> list[str]:
    """All columns except the keys."""
    return [c for c in df.columns if c not in set(keys)]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns not in ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]


def _clean(name: str) -> Column:
    return nan_to_null(q(name).cast("double"))


def long_values_by(df: DataFrame, cols: Sequence[str], *keep: Column) -> DataFrame:
    """``long_values`` with the columns ``keep`` in front."""
    wide = df.select(*keep, *[_clean(c).alias(f"c{i}") for i, c in enumerate(cols)])
    kept = wide.columns[: len(keep)]
    if not cols:
        return wide.select(*kept, F.lit("").alias("column_name"), F.lit(0.0).alias("value")).limit(0)
    names = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(f"c{i}"), F.lit(c))])
    long = wide.unpivot(kept, [f"c{i}" for i in range(len(cols))], "_slot", "value")
    return long.select(*kept, names[F.col("_slot")].alias("column_name"), "value")


def long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` rows of numeric columns as DOUBLE, NaN as NULL, NULLs kept."""
    return long_values_by(df, cols)


# ---------------------------------------------------------------- constant and sparse columns


def constant_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """Columns with at most one distinct non-NULL value (all-NULL included), in one pass."""
    if not cols:
        return []
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(_clean(c)).alias(f"lo{i}"), F.max(_clean(c)).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return [c for i, c in enumerate(cols) if row[f"lo{i}"] is None or row[f"lo{i}"] == row[f"hi{i}"]]


def drop_constant_columns(
    df: DataFrame, keys: Sequence[str] = FEATURE_KEYS, features: Sequence[str] | None = None
) -> DataFrame:
    """Drop feature columns that never vary; keys and rows unchanged."""
    cols = list(features) if features is not None else feature_columns(df, keys)
    drop = set(constant_columns(df, cols))
    return df.select(*[q(c) for c in df.columns if c not in drop])


def sparse_columns(df: DataFrame, cols: Sequence[str], pct: float = 60) -> list[str]:
    """Columns whose NULL share (NaN as NULL) is at least ``pct`` percent of the rows."""
    if not cols:
        return []
    row = df.agg(F.count(F.lit(1)).alias("n"), *[F.count(_clean(c)).alias(f"v{i}") for i, c in enumerate(cols)]).first()
    n = row["n"]
    if not n:
        return []
    return [c for i, c in enumerate(cols) if (n - row[f"v{i}"]) * 100 >= pct * n]


def drop_sparse_columns(
    df: DataFrame, pct: float = 60, keys: Sequence[str] = FEATURE_KEYS, features: Sequence[str] | None = None
) -> DataFrame:
    """Drop feature columns that are at least ``pct`` percent NULL."""
    cols = list(features) if features is not None else feature_columns(df, keys)
    drop = set(sparse_columns(df, cols, pct))
    return df.select(*[q(c) for c in df.columns if c not in drop])


def _rows(weight: str | None) -> Column:
    """How many rows of the data a row stands for."""
    return F.lit(1) if weight is None else q(weight)


def constant_and_sparse_columns(df: DataFrame, cols: Sequence[str], pct: float = 60, weight: str | None = None) -> list[str]:
    """Columns that never vary or are at least ``pct`` percent NULL, from one aggregate.

    A row counts ``weight`` times if that names a column; here and in all fits that take one.
    """
    if not cols:
        return []
    aggs = [F.sum(_rows(weight)).alias("n")]
    for i, c in enumerate(cols):
        known = F.sum(F.when(_clean(c).isNotNull(), _rows(weight)).otherwise(0))
        aggs += [F.min(_clean(c)).alias(f"lo{i}"), F.max(_clean(c)).alias(f"hi{i}"), known.alias(f"v{i}")]
    row = df.agg(*aggs).first()
    n = row["n"]
    out = []
    for i, c in enumerate(cols):
        constant = row[f"lo{i}"] is None or row[f"lo{i}"] == row[f"hi{i}"]
        sparse = bool(n) and (n - row[f"v{i}"]) * 100 >= pct * n
        if constant or sparse:
            out.append(c)
    return out


def row_threshold(share: float, n_features: int) -> int:
    """``round-half-up(share * n_features)``, computed in decimal arithmetic."""
    return int((Decimal(str(share)) * n_features).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def drop_sparse_rows(
    df: DataFrame, share: float = 0.4, keys: Sequence[str] = FEATURE_KEYS, features: Sequence[str] | None = None
) -> DataFrame:
    """Keep rows with at least ``round-half-up(share * features)`` non-NULL feature values."""
    cols = list(features) if features is not None else feature_columns(df, keys)
    if not cols:
        return df
    present = sum((F.when(_clean(c).isNotNull(), 1).otherwise(0) for c in cols), F.lit(0))
    return df.where(present >= row_threshold(share, len(cols)))


# ---------------------------------------------------------------- cardinality and outliers


def column_cardinality(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-NULL values per column (NaN as NULL); numeric and text columns alike."""
    spark = df.sparkSession
    cols = list(cols) if cols is not None else list(df.columns)
    nums = [c for c in numeric_columns(df) if c in set(cols)]
    texts = [c for c in cols if c not in set(nums)]
    parts = []
    if nums:
        parts.append(long_values(df, nums).where(F.col("value").isNotNull()).distinct().groupBy("column_name").count())
    if texts:
        wide = df.select(*[q(c).cast("string").alias(f"t{i}") for i, c in enumerate(texts)])
        names = F.create_map(*[x for i, c in enumerate(texts) for x in (F.lit(f"t{i}"), F.lit(c))])
        long = wide.unpivot([], [f"t{i}" for i in range(len(texts))], "_slot", "value")
        parts.append(
            long.where(F.col("value").isNotNull())
            .distinct()
            .groupBy(names[F.col("_slot")].alias("column_name"))
            .count()
        )
    all_names = spark.createDataFrame([(c, i + 1) for i, c in enumerate(cols)], "column_name string, position int")
    if not parts:
        return all_names.select("column_name", F.lit(0).cast("bigint").alias("distinct_values"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return (
        all_names.join(counts, "column_name", "left")
        .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("distinct_values"), "position")
        .orderBy("position")
        .drop("position")
    )


def split_by_cardinality(
    df: DataFrame, max_levels: int = 5, keys: Sequence[str] = FEATURE_KEYS, features: Sequence[str] | None = None
) -> DataFrame:
    """Feature columns with ``kind`` 'categorical' (at most ``max_levels`` values) or 'continuous'."""
    cols = list(features) if features is not None else feature_columns(df, keys)
    card = column_cardinality(df, cols)
    return card.withColumn(
        "kind", F.when(F.col("distinct_values") <= max_levels, "categorical").otherwise("continuous")
    )


def fit_quantile_bounds(
    df: DataFrame, cols: Sequence[str], q_low: float, weight: str | None = None
) -> dict[str, tuple[float, float]]:
    """Interpolated ``q_low`` and ``1 - q_low`` quantiles of each column's non-NULL values."""
    if not cols:
        return {}
    values = long_values_by(df, cols, _rows(weight).alias("rows"))
    qs = interpolated_quantiles(values, ["column_name"], "value", {"lo": q_low, "hi": 1 - q_low}, weight="rows")
    return {r["column_name"]: (r["lo"], r["hi"]) for r in qs.collect()}


def _mask(c: str, bounds: tuple[float, float] | None) -> Column:
    v = _clean(c)
    if bounds is None:
        return v
    lo, hi = bounds
    return F.when((v > F.lit(lo)) & (v < F.lit(hi)), v)


def mask_outliers(
    df: DataFrame, cols: Sequence[str] | None = None, q_low: float = 0.005, keys: Sequence[str] = FEATURE_KEYS
) -> DataFrame:
    """Set values not strictly between the ``q`` and ``1 - q`` quantiles to NULL; rows stay."""
    cols = list(cols) if cols is not None else feature_columns(df, keys)
    bounds = fit_quantile_bounds(df, cols, q_low)
    wanted = set(cols)
    return df.select(*[(_mask(c, bounds.get(c)).alias(c) if c in wanted else q(c)) for c in df.columns])


def fit_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Mean of non-NULL values per column, in one pass."""
    if not cols:
        return {}
    row = df.agg(*[F.avg(_clean(c)).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(cols)}


def impute_mean(
    df: DataFrame, cols: Sequence[str] | None = None, keys: Sequence[str] = FEATURE_KEYS
) -> DataFrame:
    """NULL and NaN become the column mean; an all-NULL column stays NULL."""
    cols = list(cols) if cols is not None else feature_columns(df, keys)
    means = fit_means(df, cols)
    return df.select(
        *[(F.coalesce(_clean(c), F.lit(means[c]).cast("double")).alias(c) if c in means else q(c)) for c in df.columns]
    )


def fit_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Most frequent non-NULL value per column, the smallest on ties.

    Counts per ``(column, value)`` are combined map-side, then the winner per column is
    a ``max`` of ``(count, -value)``, also a partial aggregate.
    """
    if not cols:
        return {}
    hist = long_values(df, cols).where(F.col("value").isNotNull()).groupBy("column_name", "value").count()
    best = hist.groupBy("column_name").agg(F.max(F.struct(F.col("count"), (-F.col("value")).alias("neg"))).alias("b"))
    found = {r["column_name"]: -r["b"]["neg"] for r in best.collect()}
    return {c: found.get(c) for c in cols}


def fit_levels_and_modes(
    df: DataFrame, cols: Sequence[str], weight: str | None = None
) -> tuple[dict[str, int], dict[str, float | None]]:
    """Distinct non-NULL values and the mode (smallest on ties) of each column, from one histogram."""
    if not cols:
        return {}, {}
    values = long_values_by(df, cols, _rows(weight).alias("rows")).where(F.col("value").isNotNull())
    hist = values.groupBy("column_name", "value").agg(F.sum("rows").alias("count"))
    stats = hist.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("levels"),
        F.max(F.struct(F.col("count"), (-F.col("value")).alias("neg"))).alias("b"),
    ).collect()
    found = {r["column_name"]: (r["levels"], -r["b"]["neg"]) for r in stats}
    return ({c: found.get(c, (0, None))[0] for c in cols}, {c: found.get(c, (0, None))[1] for c in cols})


def impute_mode(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    max_levels: int = 5,
    keys: Sequence[str] = FEATURE_KEYS,
) -> DataFrame:
    """Fill NULL and NaN of categorical columns with their most frequent value."""
    if cols is None:
        kinds = split_by_cardinality(df, max_levels, keys).where(F.col("kind") == "categorical")
        cols = [r["column_name"] for r in kinds.collect()]
    modes = fit_modes(df, cols)
    return df.select(
        *[(F.coalesce(_clean(c), F.lit(modes[c]).cast("double")).alias(c) if c in modes else q(c)) for c in df.columns]
    )


def treat_outliers(
    df: DataFrame,
    q_low: float = 0.005,
    max_levels: int = 5,
    keys: Sequence[str] = FEATURE_KEYS,
    features: Sequence[str] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Categorical columns get their mode; continuous ones are masked, then mean-imputed.

    The mean is taken after masking. Fits: cardinality and modes (one histogram pass),
    quantile bounds and the masked means; then a single projection applies them all.
    """
    cols = list(features) if features is not None else feature_columns(df, keys)
    if not cols:
        return df
    levels, all_modes = fit_levels_and_modes(df, cols, weight)
    categorical = [c for c in cols if levels[c] <= max_levels]
    continuous = [c for c in cols if levels[c] > max_levels]
    modes = {c: all_modes[c] for c in categorical}
    bounds = fit_quantile_bounds(df, continuous, q_low, weight)
    masked_exprs = {c: _mask(c, bounds.get(c)) for c in continuous}
    mean = lambda e: F.try_divide(F.sum(e * _rows(weight)), F.sum(F.when(e.isNotNull(), _rows(weight))))
    row = df.agg(*[mean(e).alias(f"m{i}") for i, e in enumerate(masked_exprs.values())]).first() if continuous else None
    means = {c: row[f"m{i}"] for i, c in enumerate(continuous)} if continuous else {}
    out = []
    for c in df.columns:
        if c in modes:
            out.append(F.coalesce(_clean(c), F.lit(modes[c]).cast("double")).alias(c))
        elif c in masked_exprs:
            out.append(F.coalesce(masked_exprs[c], F.lit(means[c]).cast("double")).alias(c))
        else:
            out.append(q(c))
    return df.select(*out)


# ---------------------------------------------------------------- scaling


def fit_minmax(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fitted bounds as a small table ``(column_name, min, max)`` that can be saved and reused."""
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], "column_name string, min double, max double")
    row = df.agg(
        *[x for i, c in enumerate(cols) for x in (F.min(_clean(c)).alias(f"lo{i}"), F.max(_clean(c)).alias(f"hi{i}"))]
    ).first()
    rows = [(c, row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "column_name string, min double, max double")


def apply_minmax(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """``(x - min) / (max - min)`` per fitted column, 0 when ``max = min``; NULL stays NULL."""
    fitted = {r["column_name"]: (r["min"], r["max"]) for r in bounds.collect()}
    out = []
    for c in df.columns:
        if c not in fitted:
            out.append(q(c))
            continue
        lo, hi = fitted[c]
        v = _clean(c)
        if lo is None or hi is None or hi == lo:
            out.append(F.when(v.isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((v - F.lit(lo)) / F.lit(hi - lo)).alias(c))
    return df.select(*out)


def minmax_scale(
    df: DataFrame, cols: Sequence[str] | None = None, keys: Sequence[str] = FEATURE_KEYS
) -> tuple[DataFrame, DataFrame]:
    """Scale features to [0, 1]; returns ``(scaled, bounds)``."""
    cols = list(cols) if cols is not None else feature_columns(df, keys)
    bounds = fit_minmax(df, cols)
    return apply_minmax(df, bounds), bounds
