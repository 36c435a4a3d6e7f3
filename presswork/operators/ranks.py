"""Exact order statistics per group, without holding any group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one hash map in
one task. Here a group may hold a third of all rows, so order statistics are found by:

1. pre-aggregating to a histogram of ``(group, value, count)`` (map-side combine);
2. range-partitioning the histogram on ``(group, value)``, which spreads one large
   group over many tasks;
3. summing counts per ``(group, partition)`` to get each partition's rank offset
   (a window over at most ``num_partitions`` rows per group);
4. a running count inside each ``(group, partition)`` slice (bounded by partition size);
5. one aggregate per group that picks the value whose rank span covers each target.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork.session import cut_lineage

RankFn = Callable[[Column], Column]


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _rank_spans(hist: DataFrame, groups: Sequence[str], value: str, num_partitions: int | None = None) -> DataFrame:
    """First and last rank (``_lo``, ``_hi``) of each value of a group, and the group's size ``_n``.

    ``hist`` holds each value of a group once, with its number of rows as ``_cnt``. NULL group
    values form their own groups.
    """
    p = num_partitions or _partitions(hist)
    hist = hist.repartitionByRange(p, *[F.col(g) for g in groups], F.col(value)).withColumn("_pid", F.spark_partition_id())
    # Both uses below must see the same slices, so the numbered histogram is written once.
    hist = cut_lineage(hist, "histogram")
    slices = hist.groupBy(*groups, "_pid").agg(F.sum("_cnt").alias("_pcnt"))
    by_group = Window.partitionBy(*groups)
    slices = slices.select(
        *groups,
        F.col("_pid").alias("_spid"),
        (F.sum("_pcnt").over(by_group.orderBy("_pid")) - F.col("_pcnt")).alias("_offset"),
        F.sum("_pcnt").over(by_group).alias("_n"),
    )
    s = slices.alias("s")
    h = hist.alias("h")
    cond = [F.col(f"h.`{g}`").eqNullSafe(F.col(f"s.`{g}`")) for g in groups]
    cond.append(F.col("h._pid") == F.col("s._spid"))
    joined = h.join(s, cond, "inner").select(
        *[F.col(f"h.`{g}`").alias(g) for g in groups],
        F.col(f"h.`{value}`").alias(value),
        F.col("h._cnt").alias("_cnt"),
        F.col("h._pid").alias("_pid"),
        "s._offset",
        "s._n",
    )
    running = Window.partitionBy(*groups, "_pid").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn("_hi", F.col("_offset") + F.sum("_cnt").over(running)).withColumn(
        "_lo", F.col("_hi") - F.col("_cnt") + 1
    )


def _histogram(df: DataFrame, groups: Sequence[str], value: str, weight: str | None) -> DataFrame:
    rows = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(rows.alias("_cnt"))


def values_at_ranks(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    targets: dict[str, RankFn],
    num_partitions: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Value at a 1-based rank of each group's sorted non-NULL values.

    ``targets`` maps an output column name to a function of ``n`` (the group's count of
    non-NULL values, a Column) giving the wanted rank. Returns one row per group with at
    least one non-NULL value: the group columns, ``_n`` and one column per target.
    NULL group values form their own groups. A row counts ``weight`` times if that names a column.
    """
    groups = list(groups)
    ranked = _rank_spans(_histogram(df, groups, value, weight), groups, value, num_partitions)
    aggs = [F.max("_n").alias("_n")]
    for name, rank_fn in targets.items():
        r = rank_fn(F.col("_n"))
        aggs.append(F.max(F.when((F.col("_lo") <= r) & (r <= F.col("_hi")), F.col(value))).alias(name))
    return ranked.groupBy(*groups).agg(*aggs)


def centred_ranks(df: DataFrame, groups: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """Rank of each distinct non-NULL value within its group, less the group's mean rank.

    Equal values share the mean of their ranks; a row counts ``weight`` times if that names a
    column. Returns the group columns, the value, ``rank`` and ``n``, the group's size.
    """
    groups = list(groups)
    spans = _rank_spans(_histogram(df, groups, value, weight), groups, value)
    rank = (F.col("_lo") + F.col("_hi") - F.col("_n") - 1) / 2
    return spans.select(*groups, value, rank.alias("rank"), F.col("_n").alias("n"))


def deal_by_value(df: DataFrame, value: str) -> DataFrame:
    """``df`` in slices of about equal size, numbered as ``slice`` in the order of ``value``.

    Equal values share a slice. Write the result before using it twice, so that both uses
    see the same slices.
    """
    return df.repartitionByRange(_partitions(df), value).withColumn("slice", F.spark_partition_id())


def centred_ranks_of_rows(df: DataFrame, group: str, value: str, weight: str) -> DataFrame:
    """Every row of ``df`` with the ``rank`` of its value within its group, less the group's mean rank.

    Equal values share the mean of their ranks, and a row counts ``weight`` times. ``df`` has the
    slices of ``deal_by_value``. Each slice of a group is ranked by itself and then moved up by the
    rows of the slices before it, so no task holds a whole group and the rows move only once.
    """
    of_group = Window.partitionBy(group)
    sizes = df.groupBy(group, "slice").agg(F.sum(weight).alias("_size")).select(
        group, "slice", F.sum("_size").over(of_group).alias("_n"),
        (F.sum("_size").over(of_group.orderBy("slice")) - F.col("_size")).alias("_before"),
    )
    up_to = F.sum(weight).over(Window.partitionBy(group, "slice").orderBy(value))
    equal = F.sum(weight).over(Window.partitionBy(group, "slice", value))
    last = F.col("_before") + F.col("_up_to")
    return (
        df.withColumn("_up_to", up_to).withColumn("_equal", equal).join(sizes, [group, "slice"])
        .select(*df.columns, ((2 * last - F.col("_equal") - F.col("_n")) / 2).alias("rank"))
    )


def lower_median_rank(n: Column) -> Column:
    """Rank ``ceil(n / 2)``: the lower middle value, an observed value."""
    return F.floor((n + 1) / 2).cast("bigint")


def exact_median(df: DataFrame, groups: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Observed median (value at rank ``ceil(n/2)``) per group; see ``values_at_ranks``."""
    return values_at_ranks(df, groups, value, {name: lower_median_rank}).drop("_n")


def interpolated_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, probs: dict[str, float], weight: str | None = None
) -> DataFrame:
    """Linearly interpolated quantiles at position ``p * (n - 1)`` of the sorted values.

    Returns the group columns, ``_n`` and one column per entry of ``probs``. A row counts
    ``weight`` times if that names a column.
    """
    targets: dict[str, RankFn] = {}
    for name, prob in probs.items():
        targets[f"{name}__lo"] = lambda n, q=prob: F.floor(F.lit(q) * (n - 1)).cast("bigint") + 1
        targets[f"{name}__hi"] = lambda n, q=prob: F.least(F.floor(F.lit(q) * (n - 1)).cast("bigint") + 2, n)
    raw = values_at_ranks(df, groups, value, targets, weight=weight)
    cols = [F.col(f"`{g}`") for g in groups] + [F.col("_n")]
    for name, prob in probs.items():
        lo, hi = F.col(f"{name}__lo"), F.col(f"{name}__hi")
        pos = F.lit(prob) * (F.col("_n") - 1)
        frac = pos - F.floor(pos)
        cols.append((lo + (hi - lo) * frac).cast("double").alias(name))
    return raw.select(*cols)
