"""Benchmark decontamination: find runs of test-set words in training documents."""

from __future__ import annotations

import uuid
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.columns import set_aside, with_text_columns
from presswork.llm.textblock import LOWER, blocks, byte_class, exact_windows, span_hashes, word_spans
from presswork.session import cut_lineage

#: Words are digits, letters a-z after lower-casing and every character outside ASCII.
_WORD = byte_class(bytes(range(0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80)))

#: Windows of test items in one broadcast set, about 150 bytes each.
WINDOWS_AT_ONCE = 1_000_000

_FOUND = (
    ("n_words", "long"), ("n_hit", "long"), ("items", "array<string>"), ("hits", "array<struct<start:long,end:long>>"),
)


def _words(texts: pa.Array):
    for row, data, offsets in blocks(texts):
        data = LOWER[data]
        starts, ends, bounds = word_spans(data, offsets, _WORD)
        yield row, data, offsets, starts, ends, bounds


def item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """One row per window of a test item: ``item``, ``hash``, its number of words and its words."""

    def cut(texts: pa.Array) -> list[pa.Array]:
        out = []
        for _, data, _, starts, ends, bounds in _words(texts):
            hashes = span_hashes(data, starts, ends)
            for a, b in zip(bounds[:-1], bounds[1:]):
                size = min(width, int(b - a))
                at, keys = exact_windows(hashes[a:b], np.array([0, b - a]), size) if size else ([], [])
                out.append([
                    {"hash": int(k), "size": size, "words": _normal(data, starts, ends, a + i, size)}
                    for i, k in zip(at, np.asarray(keys).view(np.int64))
                ])
        kind = pa.list_(pa.struct([("hash", pa.int64()), ("size", pa.int32()), ("words", pa.string())]))
        return [pa.array(out, type=kind)]

    cuts = with_text_columns(
        benchmark.select(F.col("item_id").cast("string").alias("item"), "text"), "text",
        "windows array<struct<hash:long,size:int,words:string>>", cut, ["item"],
    )
    return cuts.select("item", F.inline("windows")).where("item is not null").distinct()


def _normal(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: int, size: int) -> str:
    return b" ".join(data[starts[i] : ends[i]].tobytes() for i in range(first, first + size)).decode()


class _TestSet:
    """The windows of one broadcast: hashes by number of words, then words, then items."""

    def __init__(self, rows: list) -> None:
        self.items: dict[tuple[int, str], list[str]] = defaultdict(list)
        hashes = defaultdict(set)
        for row in rows:
            self.items[row.hash, row.words].append(row.item)
            hashes[row.size].add(row.hash)
        self.hashes = {size: np.array(sorted(h), dtype=np.int64) for size, h in hashes.items()}

    def scan(self, texts: pa.Array) -> list[pa.Array]:
        n_words, n_hit, items, spans = [], [], [], []
        filters = {}
        for size, known in self.hashes.items():
            filters[size] = np.zeros(1 << 20, dtype=bool)
            filters[size][known.view(np.uint64) >> np.uint64(44)] = True
        for _, data, offsets, starts, ends, bounds in _words(texts):
            hashes = span_hashes(data, starts, ends)
            hit = np.zeros(len(hashes), dtype=bool)
            found = defaultdict(set)
            for size, known in self.hashes.items():
                at, keys = exact_windows(hashes, bounds, size)
                likely = np.flatnonzero(filters[size][keys >> np.uint64(44)])
                likely = likely[np.isin(keys[likely].view(np.int64), known)]
                for i, key in zip(at[likely], keys[likely].view(np.int64)):
                    if owners := self.items.get((int(key), _normal(data, starts, ends, i, size))):
                        hit[i : i + size] = True
                        found[int(np.searchsorted(bounds, i, side="right")) - 1].update(owners)
            sums = np.concatenate([[0], np.cumsum(hit)])[bounds]
            n_words.append(np.diff(bounds))
            n_hit.append(np.diff(sums))
            for row in range(len(offsets) - 1):
                items.append(sorted(found.get(row, ())))
                spans.append(_runs(hit, row, data, offsets, starts, ends, bounds) if row in found else [])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        flat = lambda parts: pa.array(np.concatenate([*parts, np.zeros(0, dtype=np.int64)]).astype(np.int64))
        return [flat(n_words), flat(n_hit), pa.array(items, type=pa.list_(pa.string())), pa.array(spans, type=kind)]


def _runs(hit, row, data, offsets, starts, ends, bounds) -> list[dict]:
    """Runs of hit words of one text as spans of code points."""
    own = np.concatenate([[False], hit[bounds[row] : bounds[row + 1]], [False]])
    edge = np.flatnonzero(own[1:] != own[:-1]) + bounds[row]
    points = np.concatenate([[0], np.cumsum((data[offsets[row] : offsets[row + 1]] & 0xC0) != 0x80)])
    at = lambda byte: int(points[byte - offsets[row]])
    return [{"start": at(starts[a]), "end": at(ends[b - 1])} for a, b in zip(edge[::2], edge[1::2])]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", width: int = 13, keep: list[str] | None = None
) -> DataFrame:
    """Add to every document what it shares with the test items of ``benchmark`` (item_id, text).

    Words are compared in lower case without ASCII punctuation. A window is ``width``
    consecutive words of an item, or a whole item that is shorter. Added columns: ``n_words``;
    ``n_hit``, the words inside any occurrence of a window; ``items``, the sorted ids of items
    that occur; ``hits``, the runs of hit words as spans of characters, end exclusive.

    The windows are a broadcast hash set, and hits are verified word by word. A benchmark of
    more than ``WINDOWS_AT_ONCE`` windows is scanned for in several passes of that size.

    A null text or item has no words. Items without an id, or without words, are left out;
    items with the same id count once. Input columns named like an added one are replaced.
    An empty benchmark hits nothing.
    """
    windows = cut_lineage(item_windows(benchmark, width), "windows")
    passes = max(1, -(-windows.count() // WINDOWS_AT_ONCE))
    spark = docs.sparkSession
    if passes == 1:
        held, key = spark.sparkContext.broadcast(windows.collect()), uuid.uuid4().hex
        added = ", ".join(map(" ".join, _FOUND))
        return with_text_columns(docs, text_col, added, lambda texts: _test_set(held, key).scan(texts), keep)
    sized = windows.withColumn("part", F.pmod(F.xxhash64("hash"), F.lit(passes)))
    found = docs
    for part in range(passes):
        held, key = spark.sparkContext.broadcast(sized.where(F.col("part") == part).drop("part").collect()), uuid.uuid4().hex
        added = ", ".join(f"{name}{part} {kind}" for name, kind in _FOUND)
        found = with_text_columns(found, text_col, added, lambda texts, held=held, key=key: _test_set(held, key).scan(texts))
        found = cut_lineage(found, "pass")
    return _merge_passes(found, docs, text_col, passes, keep)


def _merge_passes(found: DataFrame, docs: DataFrame, text_col: str, passes: int, keep: list[str] | None) -> DataFrame:
    """Unite the items and the runs of several passes; overlapping runs of words become one."""
    runs = F.array_sort(F.flatten(F.array(*(f"hits{p}" for p in range(passes)))))
    joined = F.aggregate(
        runs,
        F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)"),
        lambda done, run: F.when(
            (F.size(done) > 0) & (run["start"] <= F.element_at(done, -1)["end"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["start"].alias("start"),
                                 F.greatest(F.element_at(done, -1)["end"], run["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(run))),
    )
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    count = lambda text: F.size(F.regexp_extract_all(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(word), F.lit(0)))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + count(F.substring(F.col(f"`{text_col}`"), run["start"] + 1, run["end"] - run["start"])))
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_hit", "items", "hits")]
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*(f"items{p}" for p in range(passes))))))
    out = found.withColumn("hits", joined)
    return out.select(
        *(f"`{c}`" for c in kept if keep is None or c in keep),
        F.col("n_words0").alias("n_words"), hit.alias("n_hit"), items.alias("items"), "hits",
    )


_sets: dict[str, _TestSet] = {}


def _test_set(held, key: str) -> _TestSet:
    """The broadcast windows, put in order once per Python worker; ``key`` is unique to the broadcast."""
    if key not in _sets:
        _sets.clear()
        _sets[key] = _TestSet(held.value)
    return _sets[key]


def contaminated() -> Column:
    """At least one word in twenty stands in a test item."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its contaminated documents; all others stay as they are, whatever their columns."""
    held, back = set_aside(docs, text_col)
    return back(find_contamination(held, benchmark, text_col).where(~contaminated()))


def screen_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every row of ``documents`` shares with the items of ``benchmark``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
