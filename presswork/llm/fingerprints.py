"""Fingerprints of texts that can be compared and merged whatever the lengths of the texts.

A fingerprint keeps every hash of five consecutive words that lies below a fixed share of all
hash values. Two texts keep the same of the hashes they share, so the kept ones estimate how
much of one text lies in the other even if one is a thousand times longer, and the union of
two fingerprints is the fingerprint of both texts together. Everything runs as built-in SQL
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 5
#: Share of all shingle hashes that a fingerprint keeps.
SHARE = 1 / 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column, share: float = SHARE, width: int = WIDTH) -> Column:
    """Sorted distinct hashes (``array<long>``) that stand for the whole ``text``.

    Words are what white space separates, in lower case; a text of fewer than ``width`` words is
    one shingle. If no hash is below ``share``, the least one stays, so every text with a word
    has a fingerprint. A null, empty or blank text has an empty one.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    limit = F.lit(int(2**64 * min(share, 1 - 2**-11)) - 2**63)

    def shingles(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(width))))

    def keep(hashes: Column) -> Column:
        kept = F.array_sort(F.array_distinct(F.filter(hashes, lambda h: h < limit)))
        return _let(kept, lambda k: F.when(F.size(k) > 0, k).otherwise(F.array(F.array_min(hashes))))

    nothing = F.array().cast("array<long>")
    return _let(words, lambda w: F.when(F.size(w) > 0, _let(shingles(w), keep)).otherwise(nothing))


def merge(a: Column, b: Column) -> Column:
    """The fingerprint of two texts together."""
    return F.array_sort(F.array_union(a, b))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all of both texts, 0 to 1; 1 for equal fingerprints."""
    return F.when(a == b, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` holds too, 0 to 1; an empty ``a`` lies in any text."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def as_text(hashes: Column) -> Column:
    """A fingerprint as one string: 16 hexadecimal digits a hash, in order."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def fingerprint_documents(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text as column ``name``, replacing one of that name.

    Repeated rows stay, each with its fingerprint. No row is shuffled.
    """
    return docs.withColumn(name, fingerprint(F.col(f"`{text_col}`").cast("string")))
