"""Encoding to and decoding from the ids of a byte-pair vocabulary with word ends.

The merges of many words run at once: each word has a segment tree over the ranks of its
adjacent pairs, and one numpy step merges the best pair of every word.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.columns import with_text_columns
from presswork.llm.textblock import span_hashes

_SPACE, _LETTER, _NUMBER, _OTHER, _SPECIAL = range(5)
_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
_NONE = np.int64(1) << np.int64(62)
#: Distinct words whose ids a task remembers, about 50 bytes each.
_KNOWN_WORDS = 500_000
#: Characters normalised and split at a time.
_BLOCK = 1 << 19


def _printable_bytes() -> list[str]:
    """The character by which the vocabulary writes each byte: itself if printable, else from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


@lru_cache(1)
def _character_classes() -> np.ndarray:
    table = np.full(0x110000, _OTHER, dtype=np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, every):
            table[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
    return table


class Vocabulary:
    """A ``tokenizers`` JSON file whose model is byte-pair encoding with an end-of-word suffix."""

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        names = [""] * self.size
        for name, number in [*vocab.items(), *self.special.items()]:
            names[number] = name
        self.names = pa.array(names)
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        signs = _printable_bytes()
        self.first = np.array([[vocab[c] for c in signs], [vocab[c + suffix] for c in signs]], dtype=np.int64)
        pairs = [(vocab[a], vocab[b], rank, vocab[a + b]) for rank, (a, b) in enumerate(map(_pair, model["merges"]))]
        table = np.array(pairs, dtype=np.int64).reshape(-1, 4)
        keys = table[:, 0] * self.size + table[:, 1]
        # the last of repeated pairs counts, as in a map filled in this order
        keys, last = np.unique(keys[::-1], return_index=True)
        self.pairs, self.ranks, self.merged = keys, table[::-1][last, 2], table[::-1][last, 3]
        self.by_rank = np.zeros(len(pairs), dtype=np.int64)
        self.by_rank[self.ranks] = self.merged
        self._forget()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, ``_NONE`` where no merge is known."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.ranks[at], _NONE)

    def merge_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words ``data[start:end]``, end to end, and how many each has."""
        sizes = ends - starts
        counts = np.zeros(len(sizes), dtype=np.int64)
        parts = []
        width = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
        for leaves in np.unique(width):
            group = np.flatnonzero(width == leaves)
            step = max(1, (1 << 18) // int(leaves))
            for a in range(0, len(group), step):
                rows = group[a : a + step]
                tokens = self._merge(data, starts[rows], sizes[rows], int(leaves))
                kept = tokens >= 0
                counts[rows] = kept.sum(axis=1)
                parts.append((rows, tokens[kept]))
        firsts = np.cumsum(counts) - counts
        out = np.empty(int(counts.sum()), dtype=np.int64)
        for rows, tokens in parts:
            out[_ranges(firsts[rows], counts[rows])] = tokens
        return out, counts

    def words(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First id in ``self.pool``, and number of ids, of distinct words with these sorted hashes.

        Words stay known until there are more than ``_KNOWN_WORDS``; then all are forgotten.
        """
        if len(self.known) > _KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), dtype=bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        if new.any():
            tokens, counts = self.merge_words(data, starts[new], ends[new])
            firsts = len(self.pool) + np.cumsum(counts) - counts
            self.pool = np.concatenate([self.pool, tokens.astype(np.int32)])
            self.firsts = np.insert(self.firsts, at[new], firsts)
            self.counts = np.insert(self.counts, at[new], counts)
            self.known = np.insert(self.known, at[new], hashes[new])
            at = np.searchsorted(self.known, hashes)
        return self.firsts[at], self.counts[at]

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.firsts = self.counts = np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(0, dtype=np.int32)

    def _merge(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, leaves: int) -> np.ndarray:
        """Merge words of at most ``leaves`` bytes; returns their ids in place, -1 where merged away.

        Leaf i of a tree holds ``rank * leaves + i`` for the pair that begins at i, so the least
        value at the root is the leftmost pair of the lowest rank.
        """
        n = len(starts)
        place = np.arange(leaves)
        inside = place < sizes[:, None]
        tokens = np.where(inside, self.first[0][data[np.minimum(starts[:, None] + place, len(data) - 1)]], -1)
        last = np.arange(n), sizes - 1
        tokens[last] = self.first[1][data[starts + sizes - 1]]
        if leaves == 1:
            return tokens
        after = np.where(place + 1 < sizes[:, None], place + 1, leaves)
        before = np.broadcast_to(place - 1, (n, leaves)).copy()
        tree = np.full((n, 2 * leaves), _NONE)
        rank = self.rank(tokens[:, :-1], tokens[:, 1:])
        tree[:, leaves:-1] = np.where(rank < _NONE, rank * leaves + place[:-1], _NONE)
        level = leaves
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        live = np.flatnonzero(tree[:, 1] < _NONE)
        while len(live):
            best = tree[live, 1]
            left = best % leaves
            right = after[live, left]
            tokens[live, left] = self.by_rank[best // leaves]
            tokens[live, right] = -1
            beyond = after[live, right]
            after[live, left] = beyond
            inner = beyond < leaves
            before[live[inner], beyond[inner]] = left[inner]
            self._update(tree, live, right, np.full(len(live), _NONE), leaves)
            following = np.where(inner, tokens[live, np.minimum(beyond, leaves - 1)], -1)
            self._update(tree, live, left, self._leaf(tokens[live, left], following, left, leaves), leaves)
            ahead = before[live, left]
            with_one = ahead >= 0
            rows, ahead = live[with_one], ahead[with_one]
            self._update(tree, rows, ahead, self._leaf(tokens[rows, ahead], tokens[rows, left[with_one]], ahead, leaves), leaves)
            live = live[tree[live, 1] < _NONE]
        return tokens

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, leaves: int) -> np.ndarray:
        rank = self.rank(left, right)
        return np.where(rank < _NONE, rank * leaves + at, _NONE)

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, value: np.ndarray, leaves: int) -> None:
        """Set one leaf of each tree and renew the nodes above it."""
        at = at + leaves
        tree[rows, at] = value
        while leaves > 1:
            at = at >> 1
            tree[rows, at] = np.minimum(tree[rows, 2 * at], tree[rows, 2 * at + 1])
            leaves >>= 1

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and how many each has."""
        ids, counts, row = [np.zeros(0, dtype=np.int32)], [np.zeros(0, dtype=np.int64)], 0
        while row < len(texts):
            end, size = row, 0
            while end < len(texts) and (size < _BLOCK or end == row):
                size += len(texts[end] or "")
                end += 1
            part = self._encode_block([t or "" for t in texts[row:end]])
            ids.append(part[0])
            counts.append(part[1])
            row = end
        return np.concatenate(ids), np.concatenate(counts)

    def _encode_block(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces, marks, ends, size = [], {}, [], 0
        for text in texts:
            parts = self.split_special.split(text) if self.split_special and "<" in text else [text]
            for i, part in enumerate(parts):
                if i % 2:
                    marks[size] = self.special[part]
                    pieces.append(" ")
                else:
                    pieces.append(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
                size += len(pieces[-1])
            ends.append(size)
        whole = "".join(pieces)
        if not whole:
            return np.zeros(0, dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
        kind = _character_classes()[np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        if marks:
            kind[list(marks)] = _SPECIAL
        borders = np.array([0, *ends])
        first = np.ones(len(kind), dtype=bool)
        first[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _NUMBER) | (kind[1:] == _SPECIAL)
        first[borders[borders < len(kind)]] = True
        self._split_suffixes(whole, kind, first, borders)
        heads = np.flatnonzero(first)
        tails = np.append(heads[1:], len(kind))
        word = kind[heads] != _SPACE
        heads, tails = heads[word], tails[word]
        data = np.frombuffer(whole.encode("utf-8", "surrogatepass"), dtype=np.uint8)
        at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        starts, stops = at[heads], at[tails]
        hashes, chosen, which = np.unique(span_hashes(data, starts, stops), return_index=True, return_inverse=True)
        firsts, sizes = self.words(hashes, data, starts[chosen], stops[chosen])
        counts = sizes[which]
        before = np.cumsum(counts) - counts
        ids = self.pool[_ranges(firsts[which], counts)]
        if marks:
            ids, counts = self._put_special(ids, counts, before, heads, marks)
        sums = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(sums[np.searchsorted(heads, borders)])

    @staticmethod
    def _put_special(ids, counts, before, heads, marks):
        """Special tokens stood as one blank each; put their ids there."""
        at = np.searchsorted(heads, list(marks))
        keep = np.ones(len(ids), dtype=bool)
        for i, number in zip(at, marks.values()):
            ids[before[i]] = number
            keep[before[i] + 1 : before[i] + counts[i]] = False
        counts = counts.copy()
        counts[at] = 1
        return ids[keep], counts

    @staticmethod
    def _split_suffixes(whole: str, kind: np.ndarray, first: np.ndarray, borders: np.ndarray) -> None:
        """An apostrophe that begins a word takes an English suffix such as ``'re`` with it."""
        at = whole.find("'")
        while at >= 0:
            if first[at] and kind[at] == _OTHER:
                end = int(borders[np.searchsorted(borders, at, side="right")])
                for suffix in _SUFFIXES:
                    if whole.startswith(suffix, at + 1) and at + len(suffix) < end:
                        first[at + 1 : at + 1 + len(suffix)] = False
                        if at + 1 + len(suffix) < len(first):
                            first[at + 1 + len(suffix)] = True
                        break
            at = whole.find("'", at + 1)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The names of the ids of every text, with a blank between them."""
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), pc.take(self.names, pa.array(ids))), " ")


def _ranges(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each first on, as many as its count, end to end."""
    before = np.cumsum(counts) - counts
    return np.repeat(firsts - before, counts) + np.arange(int(counts.sum()))


def _pair(merge: str | list[str]) -> list[str]:
    return merge.split(" ") if isinstance(merge, str) else merge


@lru_cache(1)
def _vocabulary(text: str) -> Vocabulary:
    return Vocabulary(text)


def _tokenizer_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_and_decode(
    docs: DataFrame, tokenizer: str, text_col: str = "text", keep: list[str] | None = None, packed: bool = False
) -> DataFrame:
    """Add to every document its token ids (``ids``) and the text that they decode to (``decoded``).

    ``ids`` is an array, or with ``packed`` the ids as little-endian unsigned 32-bit integers,
    end to end, as training data is often stored.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file with a byte-pair model and
    end-of-word suffixes. The driver reads it once and broadcasts its text (a few megabytes).
    Texts are normalised (NFC, lower case), split into runs of letters, single digits, runs of
    other signs and English suffixes; the names of special tokens stand for their ids. Each
    distinct word of a block is merged once.

    A null or empty text, or one of white space, has no ids and decodes to an empty text.
    Columns of the input named ``ids`` or ``decoded`` are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(_tokenizer_text(tokenizer))

    def code(texts: pa.Array) -> list[pa.Array]:
        vocabulary = _vocabulary(held.value)
        ids, decoded = [], []
        for row in range(0, len(texts), 256):
            found, counts = vocabulary.encode(texts.slice(row, 256).to_pylist())
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            found = found.astype("<i4")
            if packed:
                buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(found)]
                ids.append(pa.Array.from_buffers(pa.binary(), len(counts), buffers))
            else:
                ids.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(found)))
            decoded.append(vocabulary.decode(found, counts))
        join = lambda parts, kind: pa.concat_arrays(parts) if parts else pa.array([], type=kind)
        return [join(ids, pa.binary() if packed else pa.list_(pa.int32())), join(decoded, pa.string())]

    return with_text_columns(docs, text_col, f"ids {'binary' if packed else 'array<int>'}, decoded string", code, keep)


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text of every document."""
    coded = encode_and_decode(docs.select("doc_id", "text"), tokenizer, keep=["doc_id"], packed=True)
    return coded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenize_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token digests of the whole ``documents`` table."""
    return token_digests(spark.read.parquet(f"{source_dir}/documents.parquet"), default_tokenizer())
