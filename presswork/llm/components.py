"""Connected components of a link table, computed with joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.session import cut_lineage


def _hang(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours, then its smaller ones, on the smallest node near it."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    up = (
        both.join(least, "node")
        .where("low > node")
        .select(F.col("low").alias("node"), F.least("least", "node").alias("low"))
        .distinct()
    )
    least = up.groupBy("node").agg(F.min("low").alias("least"))
    return (
        up.join(least, "node")
        .select(F.explode(F.array(F.struct("node", "least"), F.struct(F.col("low").alias("node"), "least"))).alias("e"))
        .select(F.col("e.node").alias("node"), F.col("e.least").alias("low"))
        .where("node > low")
        .distinct()
    )


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked node with the smallest node that it reaches.

    ``links`` has two columns of one orderable type; links with a null end and links of a
    node to itself count for nothing. Returns ``node`` and ``component`` for the nodes that
    have a link, the smallest node of a component included. An empty table gives an empty one.

    Every round roughly squares the reach of a node, so chains of any length need few rounds.
    Each round is written to the shared work folder, and only two numbers per round reach the
    driver. A node with very many links is a skewed join key, which adaptive execution splits.
    """
    edges = cut_lineage(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & F.col(a).__ne__(F.col(b)))
        .distinct(),
        "links",
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = cut_lineage(_hang(edges), "links")
    members = edges.select("node", F.col("low").alias("component"))
    return members.unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
