"""Near-duplicate vectors: exact cosine links from a dual traversal of cover trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.components import connected_components
from presswork.session import cut_lineage

#: Vectors in one tree, at most.
BLOCK = 16384
#: Numbers in the vectors of one tree, at most, which bounds a task's memory for long vectors.
BLOCK_NUMBERS = 1 << 21
#: Vectors that divide the space into cells, at most.
MOST_CELLS = 256
#: Covering radii of the levels of a tree; each is half of the one above.
RADII = (0.5, 0.25, 0.125, 0.0625)
#: Allowance for rounding in bounds on angles and on products in single precision.
_SLACK = 1e-5
_PAIRS_AT_ONCE = 1 << 18
_PRODUCTS_AT_ONCE = 1 << 22


def _unit(column: pa.Array, dim: int) -> np.ndarray:
    """Vectors of one length, brought to length 1 in double precision."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _angles(dots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(dots, -1, 1))


def cover(vectors: np.ndarray) -> np.ndarray:
    """Centre of every vector on each level: a greedy net per node of the level above.

    A centre stays one on all lower levels, so the levels are nested.
    """
    vectors = vectors.astype(np.float32)
    path = np.zeros((len(vectors), len(RADII) + 1), dtype=np.int64)
    for level, radius in enumerate(RADII, 1):
        above = path[:, level - 1]
        order = np.lexsort((np.arange(len(above)) != above, above))
        for node in np.split(order, np.flatnonzero(np.diff(above[order])) + 1):
            path[node, level] = node[_net(vectors[node], radius)] if len(node) > 1 else node
    return path[:, 1:]


def _net(vectors: np.ndarray, radius: float) -> np.ndarray:
    """For each vector the first centre within ``radius``; one that has none becomes a centre."""
    least = 1 - radius**2 / 2
    owner = np.full(len(vectors), -1)
    centres, found = np.empty_like(vectors), np.zeros(len(vectors), dtype=np.int64)
    n = 0
    for start in range(0, len(vectors), 256):
        rows = np.arange(start, min(start + 256, len(vectors)))
        if n:
            near = vectors[rows] @ centres[:n].T >= least
            first = near.argmax(axis=1)
            held = near[np.arange(len(rows)), first]
            owner[rows[held]] = found[first[held]]
        inner = vectors[rows] @ vectors[rows].T >= least
        for i in np.flatnonzero(owner[rows] < 0):
            if owner[rows[i]] < 0:
                owner[rows[(owner[rows] < 0) & inner[i]]] = rows[i]
                owner[rows[i]] = found[n] = rows[i]
                centres[n] = vectors[rows[i]]
                n += 1
    return owner


class _Tree:
    """Vectors in tree order; the nodes of a level are stretches of them, each with its covering angle."""

    def __init__(self, vectors: np.ndarray, path: np.ndarray) -> None:
        self.order = np.lexsort(path.T[::-1])
        self.vectors, path = vectors[self.order], path[self.order]
        place = np.empty(len(path), dtype=np.int64)
        place[self.order] = np.arange(len(path))
        self.levels = []
        cut = np.zeros(len(path), dtype=bool)
        for level in range(path.shape[1] + 1):
            if level < path.shape[1]:
                cut[1:] |= path[1:, level] != path[:-1, level]
                centre = place[path[:, level]]
                away = _angles(np.einsum("nd,nd->n", self.vectors, self.vectors[centre]))
            else:
                cut[:], centre, away = True, np.arange(len(path)), np.zeros(len(path))
            cut[0] = True
            starts = np.flatnonzero(cut)
            self.levels.append((starts, np.append(starts[1:], len(path)), centre[starts], np.maximum.reduceat(away, starts)))


def _children(tree: _Tree, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First child on the next level, and number of children."""
    starts, ends, *_ = tree.levels[level]
    below = tree.levels[level + 1][0]
    first = np.searchsorted(below, starts[nodes])
    return first, np.searchsorted(below, ends[nodes]) - first


def _top_pairs(a: _Tree, b: _Tree, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of top nodes that may hold links: their centres' angle is at most ``reach`` and both covering angles.

    With two more numbers in each vector, ``x * y >= cos(p + q)`` becomes one product per pair,
    since ``cos(p + q) = cos p * cos q - sin p * sin q``. The angles add up to half a turn at
    most: no top node covers more than a sixth of a turn, and neither does ``reach``.
    """

    def extended(tree: _Tree, more: float, sign: int) -> np.ndarray:
        _, _, centre, covered = tree.levels[0]
        angle = covered + more
        return np.column_stack([tree.vectors[centre], np.sin(angle), sign * np.cos(angle)]).astype(np.float32)

    left, right = extended(a, reach, -1), extended(b, 0, 1).T
    step = max(_PRODUCTS_AT_ONCE // right.shape[1], 1)
    for start in range(0, len(left), step):
        i, j = np.divmod(np.flatnonzero(left[start : start + step] @ right >= -_SLACK), right.shape[1])
        yield i + start, j


def linked_nodes(a: _Tree, b: _Tree, cosine: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Level and numbers of node pairs all of whose vectors are linked with each other.

    Pairs of nodes that are farther apart than their covering angles allow are dropped; those surely
    within reach are taken whole; others give way to the pairs of their children. On the last
    level nodes are single vectors, whose cosine decides.
    """
    reach = float(np.arccos(cosine))
    for i, j in _top_pairs(a, b, reach):
        yield from _descend(a, b, cosine, reach, [(0, i, j)])


def _descend(
    a: _Tree, b: _Tree, cosine: float, reach: float, stack: list[tuple[int, np.ndarray, np.ndarray]]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    last = len(a.levels) - 1
    while stack:
        level, i, j = stack.pop()
        if len(i) > _PAIRS_AT_ONCE:
            stack += [(level, i[k : k + _PAIRS_AT_ONCE], j[k : k + _PAIRS_AT_ONCE]) for k in range(0, len(i), _PAIRS_AT_ONCE)]
            continue
        dots = np.einsum("nd,nd->n", a.vectors[a.levels[level][2][i]], b.vectors[b.levels[level][2][j]])
        if level == last:
            linked = dots >= cosine
            yield level, i[linked], j[linked]
            continue
        away = _angles(dots)
        radii = a.levels[level][3][i] + b.levels[level][3][j]
        whole = away + radii <= reach - _SLACK
        yield level, i[whole], j[whole]
        open_ = ~whole & (away <= radii + reach + _SLACK)
        i, j = i[open_], j[open_]
        (first_a, n_a), (first_b, n_b) = _children(a, level, i), _children(b, level, j)
        pairs = n_a * n_b
        for k in np.split(np.arange(len(i)), np.searchsorted(np.cumsum(pairs), np.arange(_PAIRS_AT_ONCE, pairs.sum(), _PAIRS_AT_ONCE))):
            if len(k):
                number = np.arange(int(pairs[k].sum())) - np.repeat(np.cumsum(pairs[k]) - pairs[k], pairs[k])
                width = np.repeat(n_b[k], pairs[k])
                stack.append((level + 1, np.repeat(first_a[k], pairs[k]) + number // width, np.repeat(first_b[k], pairs[k]) + number % width))


def _join(a: _Tree, b: _Tree, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector of ``a``, then ``b``, and the least vector its links reach here."""
    n, same = len(a.vectors), a is b
    size = n if same else n + len(b.vectors)
    counts = np.zeros(size + 1, dtype=np.int64)
    label = np.arange(size)
    shift = 0 if same else n
    edges = []
    for level, i, j in linked_nodes(a, b, cosine):
        starts_a, ends_a = a.levels[level][0][i], a.levels[level][1][i]
        starts_b, ends_b = b.levels[level][0][j], b.levels[level][1][j]
        for starts, ends, other in ((starts_a, ends_a, ends_b - starts_b), *([] if same else [(starts_b + n, ends_b + n, ends_a - starts_a)])):
            np.add.at(counts, starts, other)
            np.subtract.at(counts, ends, other)
        edges.append(np.stack([starts_a, starts_b + shift]))
        # all vectors of a node hang together through any one linked with the node whole
        for starts, ends, other in ((starts_a, ends_a, starts_b + shift), (starts_b + shift, ends_b + shift, starts_a)):
            starts, chosen = np.unique(starts, return_index=True)
            sizes = ends[chosen] - starts
            inside = np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            edges.append(np.stack([inside, np.repeat(other[chosen], sizes)]))
    links = np.cumsum(counts)[:-1] - same
    if edges:
        x, y = np.concatenate(edges, axis=1)
        while True:
            least = label.copy()
            np.minimum.at(least, x, label[y])
            np.minimum.at(least, y, label[x])
            least = least[least]
            if (least == label).all():
                break
            label = least
    return links, label


def _plant(table: pa.Table) -> pa.Table:
    """Add the path of every vector: the rows of its centres."""
    rows = table["row"].to_numpy()
    path = rows[cover(_unit(table["vector"].combine_chunks(), table["dim"][0].as_py()))]
    offsets = pa.array(np.arange(0, path.size + 1, path.shape[1], dtype=np.int32))
    return table.append_column("path", pa.ListArray.from_arrays(offsets, pa.array(path.ravel())))


def _compare(cosine: float):
    def compare(table: pa.Table) -> pa.Table:
        trees, rows = [], []
        for side in (0, 1):
            part = table.filter(pc.equal(table["side"], side)).combine_chunks()
            if len(part):
                own = part["row"].to_numpy()
                order = np.argsort(own)
                path = part["path"].combine_chunks().flatten().to_numpy().reshape(len(own), -1)
                vectors = _unit(part["vector"].combine_chunks(), part["dim"][0].as_py())
                trees.append(_Tree(vectors, order[np.searchsorted(own[order], path)]))
                rows.append(own[trees[-1].order])
        if len(trees) == 2 or table["own"][0].as_py():
            links, label = _join(trees[0], trees[-1], cosine)
            names = np.concatenate(rows)
            kept = links > 0
            return pa.table({"row": names[kept], "links": links[kept], "other": names[label[kept]]})
        return pa.table({n: pa.array([], type=pa.int64()) for n in ("row", "links", "other")})

    return compare


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9
) -> DataFrame:
    """Link vectors of equal length whose cosine is ``cosine`` or more, and group them.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked with it),
    ``component_id`` (smallest id that links reach, its own included) and ``kept`` (its id is that).

    The space is divided into cells around up to ``MOST_CELLS`` vectors, and cells into trees of
    about ``BLOCK`` vectors. Cells too far apart by their covering angles are never paired; for other
    pairs of trees, both are traversed at once. ``cosine`` is 0.5 or more. Links are counted in the task, so that a dense
    group of any size gives one row per vector and pair of trees, not one per link.

    Null, empty and zero vectors, and those with a null or non-finite part, link with nothing.
    Copies link with each other. A null id is never the smallest. Other columns are ignored.
    """
    if not 0.5 <= cosine <= 1:
        raise ValueError("cosine must be between 0.5 and 1")
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    table = cut_lineage(
        vectors.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(f"`{id_col}`").alias("vec_id"),
            F.when(F.coalesce(sound, F.lit(False)), F.size(vector)).otherwise(0).alias("dim"),
            F.col(f"`{vector_col}`").alias("vector"),
        ),
        "vectors",
    )
    held = table.where("dim > 0").select("row", "dim", "vector")
    wanted = min(MOST_CELLS, -(-held.count() // BLOCK))
    chosen = held.orderBy(F.xxhash64("vector"), "row").limit(wanted).select("dim", "vector").collect()
    pivots = {dim: _unit(pa.array([r.vector for r in chosen if r.dim == dim]), dim) for dim in {r.dim for r in chosen}}

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["dim"].to_numpy()
            cell, away = np.zeros(len(dims), dtype=np.int32), np.zeros(len(dims))
            for dim in np.unique(dims):
                own = np.flatnonzero(dims == dim)
                if dim in pivots:
                    found = _angles(_unit(batch["vector"].take(pa.array(own)), int(dim)) @ pivots[dim].T)
                    cell[own], away[own] = found.argmin(axis=1), found.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)], names=[*batch.schema.names, "cell", "away"])

    kind = held.schema["vector"].dataType.simpleString()
    settled = cut_lineage(held.mapInArrow(settle, f"row long, dim int, vector {kind}, cell int, away double"), "cells")
    size = F.least(F.lit(BLOCK), F.ceil(BLOCK_NUMBERS / F.col("dim")))
    cells = settled.groupBy("dim", "cell").agg(F.max("away").alias("radius"), F.ceil(F.count("*") / size).alias("n_blocks"))
    known = cells.where(F.col("dim").isin(list(pivots))).collect() if pivots else []
    reach = float(np.arccos(cosine)) + _SLACK
    pairs = [
        (a.dim, a.cell, b.cell, a.n_blocks, b.n_blocks)
        for a in known for b in known
        if a.dim == b.dim and a.cell <= b.cell
        and _angles(pivots[a.dim][a.cell] @ pivots[b.dim][b.cell]) <= a.radius + b.radius + reach
    ]
    spark = vectors.sparkSession
    near = spark.createDataFrame(pairs, "dim int, a int, b int, n_a long, n_b long").unionByName(
        # lengths without a vector among the chosen have one cell
        cells.where(~F.col("dim").isin(list(pivots))).select("dim", F.col("cell").alias("a"), F.col("cell").alias("b"), F.col("n_blocks").alias("n_a"), F.col("n_blocks").alias("n_b"))
    )
    blocks = settled.join(F.broadcast(cells.select("dim", "cell", "n_blocks")), ["dim", "cell"]).withColumn("block", F.pmod(F.xxhash64("row"), "n_blocks"))
    trees = cut_lineage(
        blocks.select("row", "dim", "vector", "cell", "block").groupBy("dim", "cell", "block")
        .applyInArrow(_plant, f"row long, dim int, vector {kind}, cell int, block long, path array<long>"),
        "trees",
    )
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    sides = []
    for side, own, other in ((0, "a", "b"), (1, "b", "a")):
        joined = trees.join(F.broadcast(near), (trees["dim"] == near["dim"]) & (F.col("cell") == F.col(own))).drop(near["dim"])
        joined = joined.withColumn("partner", each(f"n_{other}"))
        first, second = ("block", "partner") if side == 0 else ("partner", "block")
        unit = F.struct("dim", "a", "b", F.col(first).alias("i"), F.col(second).alias("j"))
        used = (F.col("a") != F.col("b")) | (F.col(first) < F.col(second)) | ((F.col(first) == F.col(second)) & F.lit(side == 0))
        itself = (F.col("a") == F.col("b")) & (F.col("block") == F.col("partner"))
        sides.append(joined.where(used).select(unit.alias("unit"), F.lit(side).alias("side"), itself.alias("own"), "row", "dim", "vector", "path"))
    found = cut_lineage(
        sides[0].unionByName(sides[1]).groupBy("unit").applyInArrow(_compare(cosine), "row long, links long, other long"), "near"
    )
    counts = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    named = table.select("row", "vec_id").join(counts, "row", "left").join(
        connected_components(found, "row", "other").withColumnRenamed("node", "row"), "row", "left"
    ).withColumn("component", F.coalesce("component", "row"))
    least = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return named.join(least, "component").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )


def group_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return near_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
