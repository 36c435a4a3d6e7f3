"""Passages that repeat across documents, found by comparing every run of lines."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.columns import small_side, with_text_columns
from presswork.llm.textblock import blocks, byte_class, word_spans
from presswork.session import cut_lineage

_LINE = byte_class(b"\n")
_WORD = byte_class(b" \t\n\x0b\x0c\r")

_PASSAGES = "passages array<struct<key:binary,line:int,lines:int,start:int,end:int,word:int,last_word:int>>"


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def line_passages(texts: pa.Array, min_lines: int, min_words: int) -> list[pa.Array]:
    """The shortest passages of every text: key, first line, number of lines, characters and words from and to.

    Lines are the non-empty runs between line feeds. These are all runs of ``min_lines`` lines,
    and all shorter ones of at least ``min_words`` words. Every longer passage is made up of
    them, so whether one is found does not depend on the lines around it. Keys are 128-bit
    digests of the lines; blank lines between them do not count.
    """
    firsts, keys, places = [np.zeros(1, dtype=np.int64)], [], [np.zeros((6, 0), dtype=np.int64)]
    for _, data, offsets in blocks(texts):
        starts, ends, bounds = word_spans(data, offsets, _LINE)
        raw = data.tobytes()
        lines = [_digest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
        word = word_spans(data, offsets, _WORD)[0]
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(lines))
        runs = []
        for size in range(1, min_lines + 1):
            at = np.flatnonzero(left >= size)
            if size < min_lines:
                at = at[np.searchsorted(word, ends[at + size - 1]) - np.searchsorted(word, starts[at]) >= min_words]
            runs.append(np.stack([at, np.full(len(at), size)]))
        at, size = np.concatenate(runs, axis=1)
        order = np.argsort(at, kind="stable")
        at, size = at[order], size[order]
        keys += [_digest(b"".join(lines[i : i + n])) for i, n in zip(at.tolist(), size.tolist())]
        points = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=points[1:])
        owner = np.searchsorted(bounds, at, side="right") - 1
        origin = points[offsets[owner]]
        places.append(np.stack([
            at - bounds[owner], size, points[starts[at]] - origin, points[ends[at + size - 1]] - origin,
            np.searchsorted(word, starts[at]), np.searchsorted(word, ends[at + size - 1]),
        ]))
        firsts.append(np.searchsorted(at, bounds[1:]) + firsts[-1][-1])
    passages = pa.StructArray.from_arrays(
        [pa.array(keys, type=pa.binary()), *map(pa.array, np.concatenate(places, axis=1).astype(np.int32))],
        names=["key", "line", "lines", "start", "end", "word", "last_word"],
    )
    return [pa.ListArray.from_arrays(pa.array(np.concatenate(firsts).astype(np.int32)), passages)]


def _joined(parts: str) -> Column:
    """Sorted passages, those that overlap or follow one another put together."""

    def add(done: Column, part: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        run = lambda *values: F.array(F.struct(*(v.alias(n) for v, n in zip(values, ("start", "word", "next", "end", "last_word")))))
        after = part["line"] + part["lines"]
        later = (F.greatest(last["next"], after), *(F.greatest(last[c], part[c]) for c in ("end", "last_word")))
        longer = F.concat(F.slice(done, 1, F.size(done) - 1), run(last["start"], last["word"], *later))
        follows = (F.size(done) > 0) & (part["line"] <= last["next"])
        return F.when(follows, longer).otherwise(
            F.concat(done, run(part["start"], part["word"], after, part["end"], part["last_word"]))
        )

    return F.aggregate(parts, F.from_json(F.lit("[]"), "array<struct<start:int,word:int,next:int,end:int,last_word:int>>"), add)


def repeated_passages(docs: DataFrame, id_col: str, text_col: str, min_lines: int, min_words: int) -> DataFrame:
    """Per document (``id``, ``text_hash``) its passages of ``min_words`` that stand at an earlier place, too."""
    source = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), F.xxhash64(f"`{text_col}`").alias("text_hash")
    )
    cut = lambda texts: line_passages(texts, min_lines, min_words)
    passages = cut_lineage(
        with_text_columns(source, "text", _PASSAGES, cut, ["id", "text_hash"]).select("id", "text_hash", F.inline("passages")),
        "passages",
    )
    often = passages.groupBy("key").count().where("count > 1").select("key")
    shared = cut_lineage(passages.join(often, "key", "left_semi"), "shared")
    place = F.struct(F.isnull("id").alias("no_id"), "id", "text_hash", "line")
    first = shared.groupBy("key").agg(F.min(place).alias("first"))
    again = (
        shared.join(first, "key").where(place != F.col("first"))
        .groupBy("id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("line", "lines", "start", "end", "word", "last_word"))).alias("parts"))
    )
    span = lambda r: F.struct(r["start"].alias("start"), (r["end"] - r["start"]).alias("length"))
    long = F.filter(_joined("parts"), lambda r: r["last_word"] - r["word"] >= min_words)
    return again.select("id", "text_hash", F.transform(long, span).alias("parts")).where(F.size("parts") > 0)


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_lines: int = 2,
    min_words: int = 50,
) -> DataFrame:
    """Cut passages out of every text that stand elsewhere too; the first place of each line keeps it.

    A passage is a run of whole lines with at least ``min_words`` words. It goes where its lines
    stand at an earlier place, whatever stands around them: all together, or ``min_lines`` or
    more at a time. Closing braces, list marks and other short lines that many texts share thus
    stay. Places are ordered by id, then text hash, then position. Where passages overlap, a
    line may go from the first place of one as part of another; it still stays at its own first.

    Returns ``docs`` with the shortened text and a column ``removed``, the spans cut out
    (``start`` and ``length`` in characters of the old text); null where nothing was.

    A null or empty text stays as it is. Rows of the same id and text are one document and get
    the same text. Null ids come last. An input column ``removed`` is replaced. A passage that
    very many documents share is counted before the shuffle, and its join key may be split.
    """
    parts = small_side(
        repeated_passages(docs, id_col, text_col, min_lines, min_words)
        .withColumnsRenamed({"id": "_id", "text_hash": "_hash", "parts": "_parts"}),
        200_000,
    )
    text = F.col(f"`{text_col}`")
    ends = F.transform("_parts", lambda p: p["start"] + p["length"] + 1)  # the line feed goes too
    starts = F.concat(F.array(F.lit(0)), ends)
    stops = F.concat(F.transform("_parts", lambda p: p["start"]), F.array(F.length(text)))
    left = F.zip_with(starts, stops, lambda a, b: F.substring(text, a + 1, F.greatest(b - a, F.lit(0))))
    joined = docs.join(parts, F.col(f"`{id_col}`").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash")), "left")
    short = F.when(F.isnull("_parts"), text).otherwise(F.array_join(left, ""))
    return joined.select(
        *((short.alias(c) if c == text_col else F.col(f"`{c}`")) for c in docs.columns if c.lower() != "removed"),
        F.col("_parts").alias("removed"),
    )


def shorten_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row of ``documents`` without the passages that an earlier document holds."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id",
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.aggregate("removed", F.lit(0), lambda n, p: n + p["length"]), F.lit(0)).cast("long").alias("removed_chars"),
        "text",
    )
