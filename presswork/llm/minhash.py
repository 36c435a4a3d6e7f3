"""Near-duplicate documents: circulant MinHash, banding and exact comparison of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from presswork.llm.columns import limit_batches, small_side
from presswork.llm.components import connected_components
from presswork.llm.textblock import LOWER, blocks, byte_class, mix, span_hashes, windows, word_spans
from presswork.session import cut_lineage

_WORD = byte_class(b" \t\n\x0b\x0c\r")

#: Documents compared with each other in one group of rows.
BLOCK = 512


def _spread(x: np.ndarray) -> np.ndarray:
    """The second permutation: a bijection of 32-bit integers."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sorted distinct shingle hashes of every text, block by block, with the first of each text."""
    for row, data, offsets in blocks(texts):
        data = LOWER[data]
        starts, ends, bounds = word_spans(data, offsets, _WORD)
        grams, firsts = windows(span_hashes(data, starts, ends), bounds, width)
        sets = [np.unique(grams[a:b]) for a, b in zip(firsts[:-1], firsts[1:])]
        yield row, np.concatenate([*sets, grams[:0]]), np.cumsum([0, *map(len, sets)])


def band_keys(shingles: np.ndarray, firsts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band keys of the signatures of non-empty shingle sets.

    The first permutation puts each shingle on a circle of 2**32 places. Coordinate k of a
    signature is the least value of the second permutation after turning the circle by k.
    """
    place = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(firsts), bands), dtype=np.uint64)
    for band in range(bands):
        key = np.full(len(firsts), band + 1, dtype=np.uint64)
        for k in range(band * rows, (band + 1) * rows):
            key = mix(key ^ np.minimum.reduceat(_spread(place - np.uint32(k)), firsts)) * np.uint64(3)
        keys[:, band] = key
    return keys


def _signatures(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """Per document its number of shingles, two hashes of the whole set and its band keys."""
    others = [f for f in docs.schema.fields if f.name != "text"]
    carried = [f.name for f in others]
    schema = StructType(
        others
        + [StructField(n, LongType()) for n in ("n_shingles", "set_a", "set_b")]
        + [StructField("bands", ArrayType(LongType()))]
    )

    names = schema.names

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shingles, firsts in shingle_sets(batch["text"], width):
                sizes = np.diff(firsts)
                full = np.flatnonzero(sizes)
                sums = np.zeros((2, len(sizes)), dtype=np.uint64)
                keys = np.zeros((0, bands), dtype=np.uint64)
                if len(full):
                    sums[0, full] = np.add.reduceat(mix(shingles), firsts[:-1][full])
                    sums[1, full] = np.add.reduceat(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), firsts[:-1][full])
                    keys = band_keys(shingles, firsts[:-1][full], bands, rows)
                ends = np.cumsum([0, *np.where(sizes > 0, bands, 0)]).astype(np.int32)
                part = batch.slice(row, len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [part[name] for name in carried]
                    + [pa.array(sizes.astype(np.int64)), *(pa.array(s.view(np.int64)) for s in sums)]
                    + [pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))],
                    names=names,
                )
        pa.default_memory_pool().release_unused()

    limit_batches(docs.sparkSession)
    return docs.mapInArrow(sign, schema)


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.cumsum(shared) - 1
    keep = shared[place]
    owner, place = owner[keep], column[place[keep]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float64)
    step = 4096
    for start in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(place, [start, start + step])
        held = np.zeros((len(sets), step), dtype=np.float32)
        held[owner[a:b], place[a:b] - start] = 1
        total += held @ held.T
    return total.astype(np.int64)


def _compare(width: int, percent: int):
    """Function that links the documents of one block; copies of a document link to it too."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes = table["node"].to_numpy()
        sets = []
        for chunk in table["text"].chunks:
            for _, shingles, firsts in shingle_sets(chunk, width):
                sets += [shingles[a:b] for a, b in zip(firsts[:-1], firsts[1:])]
        sizes = np.array([len(s) for s in sets])
        common = _common(sets)
        near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        label = np.arange(len(nodes))
        while True:
            least = np.where(near, label[None, :], len(nodes)).min(axis=1)
            least = np.minimum(least, label)[np.minimum(least, label)]
            if (least == label).all():
                break
            label = least
        linked = label != np.arange(len(nodes))
        return pa.table({"a": nodes[linked], "b": nodes[label[linked]]})

    return compare


def _link_blocks(units: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between documents of one unit, as few as keep its linked documents connected."""
    held = units.join(texts, "node").select("unit", "node", "text")
    return cut_lineage(held.groupBy("unit").applyInArrow(_compare(width, percent), "a long, b long"), "near")


def _labelled(nodes: DataFrame, links: DataFrame) -> DataFrame:
    found = connected_components(links)
    return nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 75,
    bands: int = 40,
    rows: int = 5,
) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` of their union or more.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A
    document's set holds its distinct shingles of ``width`` words, or all its words as one
    shingle if there are fewer. Returns one row per input row: ``doc_id``, ``text_hash``,
    ``n_shingles``, ``component_id`` (smallest id that links reach, its own included),
    ``kept`` (its id is that) and ``chosen`` (true for exactly one row of each group).

    Steps: documents with equal sets become one; signatures from circulant MinHash put them
    into ``bands`` buckets; documents that share buckets, directly or through others, form a
    candidate group. A pair at the threshold shares a bucket with a probability above 0.9999.
    Groups are compared exactly, on full sets, in blocks of ``BLOCK`` documents. Then, in
    groups of several blocks, all documents outside the group's main component are compared
    with every block, so that no link that matters is missed and no table of pairs is made.

    Nulls and odd rows: a null text, or one without words, has no shingles and links with
    nothing. Rows with the same id but other text are documents of their own. A null id is
    never the smallest; ``component_id`` is null, and ``kept`` false, where no id is known.
    Other columns are ignored. An empty table gives an empty one.
    """
    source = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"),
        F.xxhash64(F.col(f"`{text_col}`")).alias("text_hash"),
        F.monotonically_increasing_id().alias("row"),
        F.col(f"`{text_col}`").alias("text"),
    )
    signed = cut_lineage(_signatures(source, width, bands, rows), "signatures")
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row", "text_hash"))
    classes = cut_lineage(
        signed.where("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(first.alias("first"))
        .select("set_a", "set_b", F.col("first.row").alias("node"), "first"),
        "classes",
    )
    buckets = (
        signed.select("row", F.explode("bands").alias("bucket"))
        .join(classes.select(F.col("node").alias("row")), "row", "left_semi")
        .withColumnRenamed("row", "node")
    )
    leaders = buckets.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    groups = cut_lineage(
        connected_components(buckets.join(leaders, "bucket"), "node", "leader").withColumnRenamed("component", "grp"),
        "groups",
    )

    wanted = groups.join(classes, "node").select("node", F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash"))
    texts = cut_lineage(
        source.select("doc_id", "text_hash", "text")
        .join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
        .select("node", "text")
        .dropDuplicates(["node"]),  # rows repeated whole are one document
        "texts",
    )
    sized = groups.groupBy("grp").agg(F.ceil(F.count("*") / BLOCK).alias("n_blocks"))
    placed = groups.join(sized, "grp").withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks"))
    units = placed.select("node", F.struct("grp", "block").alias("unit"))
    links = _link_blocks(units, texts, width, percent)

    wide = placed.where("n_blocks > 1")
    if not wide.isEmpty():
        wide = cut_lineage(_labelled(wide, links), "wide")
        main = (
            wide.groupBy("grp", "component").count()
            .groupBy("grp").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
        )
        rest = wide.join(main, "grp").where("component != main")
        counts = rest.groupBy("grp").agg(F.ceil(F.count("*") / BLOCK).alias("n_rest"))
        each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        asked = (
            rest.join(counts, "grp")
            .withColumn("part", F.pmod(F.xxhash64("node", F.lit(1)), "n_rest"))
            .withColumn("other", each("n_blocks"))
            .select("node", F.struct("grp", F.col("other").alias("block"), "part").alias("unit"))
        )
        against = (
            wide.join(counts, "grp").withColumn("part", each("n_rest"))
            .select("node", F.struct("grp", "block", "part").alias("unit"))
        )
        links = links.unionByName(_link_blocks(asked.unionByName(against).distinct(), texts, width, percent))

    named = _labelled(classes, links)
    least = named.groupBy("component").agg(F.min("first").alias("chosen_row"))
    verdict = named.join(least, "component").select("set_a", "set_b", "chosen_row")
    full = signed.where("n_shingles > 0").join(verdict, ["set_a", "set_b"])
    alone = signed.where("n_shingles = 0").withColumn("chosen_row", F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row", "text_hash"))
    return full.unionByName(alone).select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.col("chosen_row.doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("chosen_row.doc_id"), F.lit(False)).alias("kept"),
        (F.col("row") == F.col("chosen_row.row")).alias("chosen"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group, its other columns as they were.

    The row with the smallest id stays; of rows repeated whole, one does. Texts without words
    all stay.
    """
    found = near_duplicates(docs, id_col, text_col)
    special = small_side(
        found.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.max("chosen").alias("_stays"), F.count("*").alias("_rows"), F.max("n_shingles").alias("_size"))
        .where("_size > 0 and (not _stays or _rows > 1)")
    )
    same = F.col(f"`{id_col}`").eqNullSafe(F.col("_id")) & (F.xxhash64(f"`{text_col}`") == F.col("_hash"))
    joined = docs.join(special, same, "left")
    repeated = joined.where("_stays").dropDuplicates(["_id", "_hash"])
    return joined.where("_hash is null").unionByName(repeated).drop("_id", "_hash", "_stays", "_rows", "_size")


def group_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    found = near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("doc_id", "n_shingles", "component_id", "kept", "chosen")
