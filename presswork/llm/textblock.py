"""Words and hashes of a block of texts, computed with numpy over the raw UTF-8 bytes.

A block holds the bytes of several texts end to end, so that one numpy call serves them
all. Every boundary character the operators use is ASCII, and UTF-8 never uses ASCII
bytes inside a longer character, so words found on bytes are words of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: A-Z to a-z, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_KEYS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def byte_class(outside: bytes) -> np.ndarray:
    """Lookup table that is True for bytes that belong to a word, False for those in ``outside``."""
    table = np.ones(256, dtype=bool)
    table[list(outside)] = False
    return table


def blocks(texts: pa.Array, size: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split an Arrow string array into blocks of about ``size`` bytes.

    Yields the first row, the bytes of the block and the offsets of its texts (one more
    than texts). A text is never split; a null text has no bytes.
    """
    if not len(texts):
        return
    texts = texts.cast(pa.large_string())
    _, raw_offsets, raw = texts.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        end = min(end, len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(1 << 20, 1 << (n - 1).bit_length())
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[start:end]``; equal bytes give equal hashes anywhere."""
    terms = _BYTE_KEYS[data]
    terms *= _power(_BASE, len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(terms, out=sums[1:])
    value = (sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts]
    return mix(value ^ ((ends - starts).astype(np.uint64) << np.uint64(48)))


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of every text (and of the end)."""
    member = np.zeros(len(data) + 1, dtype=bool)
    member[:-1] = inside[data]
    first = member.copy()
    first[1:] &= ~member[:-1]
    last = np.zeros(len(data) + 1, dtype=bool)
    last[1:] = member[:-1] & ~member[1:]
    cuts = offsets[:-1]
    first[cuts] = member[cuts]
    inner = cuts[cuts > 0]
    last[inner] = member[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words, and the number of the first window of every text.

    Window i of a text starts at its word i. A text with fewer words, but not none, has one
    window of all its words.
    """
    n = len(hashes)
    total = np.zeros(n, dtype=np.uint64)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n)
    for j in range(min(width, n)):
        factor = np.uint64(pow(_BASE, 2 * j + 3, 1 << 64))
        part = hashes[j:] * factor
        if j:
            part[left[: n - j] <= j] = 0
        total[: n - j] += part
    position = np.arange(n) - np.repeat(bounds[:-1], np.diff(bounds))
    keep = (left >= width) | (position == 0)
    number = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(keep, out=number[1:])
    return mix(total[keep]), number[bounds]


def exact_windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of exactly ``width`` words that lies within one text."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for j in range(width):
        total += hashes[j : j + n] * np.uint64(pow(_BASE, 2 * j + 3, 1 << 64))
    left = np.repeat(bounds[1:], np.diff(bounds))[:n] - np.arange(n)
    at = np.flatnonzero(left >= width)
    return at, mix(total[at])
