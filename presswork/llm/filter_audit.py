"""How text filters overlap: what each one removes in every order they could run in.

A document is reduced to the set of filters that it fails, so all orders of the filters are
worked out from a small table of sets and their weights, never from the documents again.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Letters of the document filters, in the order of their bits in a set of failures.
FILTERS = "ABCDE"
#: Columns of a table of failure sets, besides its part.
WEIGHTS = ("n_docs", "n_good", "n_toxic")
_AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def removal_steps(fails: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The step at which each failure set goes in each order, as a min-plus product.

    ``fails`` (sets x filters) is true where a set fails a filter; ``places`` (orders x
    filters) holds each filter's step in an order. A set goes at the least step among its
    filters; one that fails none gets a step after the last.
    """
    cost = np.where(fails, 0, places.shape[1] + 1)
    return np.minimum(places.shape[1] + 1, (cost[:, None, :] + places[None, :, :]).min(axis=2))


def audit_orders(sets: pd.DataFrame, filters: str = FILTERS) -> pd.DataFrame:
    """All orders and steps of one part, from its ``failed`` sets (bit i: filter i) and their weights."""
    k = len(filters)
    orders = np.array(list(permutations(range(k))))
    places = np.argsort(orders, axis=1) + 1
    fails = (sets["failed"].to_numpy()[:, None] >> np.arange(k)) & 1 == 1
    weights = sets[list(WEIGHTS)].to_numpy(dtype=np.int64)
    steps = removal_steps(fails, places)
    rank = np.arange(len(orders))[None, :]
    gone = np.zeros((len(orders), k + 2, len(WEIGHTS)), dtype=np.int64)
    np.add.at(gone, (np.broadcast_to(rank, steps.shape), steps), weights[:, None, :])
    removed = gone[:, 1 : k + 1]
    failing = weights[:, 0] @ fails
    alone = weights[:, 0] @ (fails & (fails.sum(axis=1, keepdims=True) == 1))
    shapley = np.zeros(k, dtype=np.int64)
    np.add.at(shapley, orders, removed[:, :, 0])
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(filters[i] for i in order) for order in orders], k),
        "step": np.tile(np.arange(1, k + 1, dtype=np.int32), len(orders)),
        "kept": (weights[:, 0].sum() - removed[:, :, 0].cumsum(axis=1)).ravel(),
        "removed": removed[:, :, 0].ravel(),
        "redundant": (failing[orders] - removed[:, :, 0]).ravel(),
        "unique_fails": alone[orders].ravel(),
        "good_lost": removed[:, :, 1].ravel(),
        "toxic_lost": removed[:, :, 2].ravel(),
        "shapley": shapley[orders].ravel(),
    })


def audit_filters(sets: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Audit every order of up to eight ``filters`` within each ``part``.

    ``sets`` holds ``part`` (string), ``failed`` (int, bit i set where filter i fails) and the
    weights ``n_docs``, ``n_good`` and ``n_toxic``; its rows may repeat a set. They are added
    up before the shuffle, so a part has at most one row per set and task.

    Returns one row per part, ``filter_order`` and ``step``, zeros included. Counts are
    documents of the part: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its
    filter, but went earlier), ``unique_fails`` (fail this filter only), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, what its filter removes in all orders
    together. An empty table gives no rows.
    """
    totals = sets.groupBy("part", "failed").agg(*(F.sum(w).alias(w) for w in WEIGHTS))

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        found = audit_orders(part, filters)
        found.insert(0, "part", part["part"].iloc[0])
        return found

    return totals.groupBy("part").applyInPandas(audit, _AUDIT)


def _text_failures(text: Column) -> Column:
    """Bits of the filters that need nothing but the text."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    conditions = (
        n_words < 100,
        100 * n_distinct < 80 * n_words,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        text.rlike("[#$%&*|]"),
    )
    return sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(conditions)), F.lit(0))


def failure_sets(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """Documents per part and set of failed filters, as ``audit_filters`` takes them.

    Filters, over whole texts: ``A`` under 100 words; ``B`` under 80 distinct words in 100;
    ``C`` over 10 capitals A-Z in 100 characters; ``D`` any of ``#$%&*|``; ``E`` the same text
    as a document of smaller id, in any part.

    A null text is empty and a null part is the empty string. Rows that share an id are not
    copies of one another; a row without an id comes after all others. A document is good or
    toxic if any row of ``labels`` (``doc_id``, ``quality``, ``toxic``) says so; without a
    label it is neither. Other columns are ignored.

    For ``E`` only digests are shuffled. They are counted per text before the smallest id is
    sought, so a text that a third of all documents share is a few rows per task.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    facts = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"),
        F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"),
        F.sha2(text, 256).alias("digest"),
        _text_failures(text).alias("failed"),
    )
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    kind = ["digest", "part", "failed", "good", "toxic"]
    marked = facts.join(marks, "doc_id", "left").select(
        "doc_id", *kind[:3], *(F.coalesce(m, F.lit(False)).alias(m) for m in kind[3:])
    )
    order = F.struct(F.isnull("doc_id").alias("last"), "doc_id")
    same = (
        marked.groupBy("doc_id", *kind).agg(F.count("*").alias("rows"))
        .groupBy(*kind)
        .agg(F.sum("rows").alias("rows"), F.min(F.struct(order.alias("id"), "rows")).alias("first"))
        .withColumn("smallest", F.min("first.id").over(Window.partitionBy("digest")))
    )
    first = F.when(F.col("first.id") == F.col("smallest"), F.col("first.rows")).otherwise(0)
    split = F.array(
        F.struct(F.col("failed"), first.alias("n_docs")),
        F.struct((F.col("failed") + 16).alias("failed"), (F.col("rows") - first).alias("n_docs")),
    )
    return (
        same.select("part", "good", "toxic", F.inline(split))
        .where("n_docs > 0")
        .select(
            "part", "failed", "n_docs",
            *(F.when(F.col(m), F.col("n_docs")).otherwise(0).alias(f"n_{m}") for m in ("good", "toxic")),
        )
    )


def audit_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order of the five text filters over the whole ``documents`` table, by language."""
    read = lambda name: spark.read.parquet(f"{source_dir}/{name}.parquet")
    return audit_filters(failure_sets(read("documents"), read("labels")))
