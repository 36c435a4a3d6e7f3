"""Fingerprints against hashes worked out one by one. All texts are made up for the tests."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from presswork.llm.fingerprints import as_text, containment, fingerprint, fingerprint_documents, merge, resemblance

ODD = [None, "", " \t\n", "one", "One  two", "a b c d e", "a b c d e f", "Ünï çödé wörds stand here too"]


def _hashes(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    found = set()
    for i in range(max(1, len(words) - 4) if words else 0):
        value = 42
        for word in words[i : i + 5]:
            value = xxhash.xxh64_intdigest(word.encode(), value)
        found.add(value - (value >> 63 << 64))
    return found


def _kept(text, share):
    hashes = _hashes(text)
    return sorted(h for h in hashes if h < int(2**64 * share) - 2**63) or sorted(hashes)[:1]


def _long(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


@pytest.mark.parametrize("share", [1 / 8, 1 / 2])
def test_fingerprint_keeps_every_hash_below_the_share(spark, share):
    texts = ODD + [_long(random.Random(1), n) for n in (7, 400, 100_000)]
    docs = spark.createDataFrame([(t, "x", 3) for t in texts], "text string, words string, hashes int")
    found = docs.select("text", fingerprint(F.col("text"), share).alias("f")).collect()
    assert all(row["f"] == _kept(row["text"], share) for row in found)


def test_estimates_are_close_and_merge(spark):
    rng = random.Random(2)
    small, large = _long(rng, 3000), _long(rng, 60_000)
    docs = spark.createDataFrame([(small, large, f"{small} {large}")], "a string, b string, both string")
    f = {c: fingerprint(F.col(c)) for c in docs.columns}
    row = docs.select(
        containment(f["a"], f["both"]).alias("inside"), resemblance(f["a"], f["both"]).alias("near"),
        resemblance(merge(f["a"], f["b"]), f["both"]).alias("merged"), resemblance(f["a"], f["b"]).alias("apart"),
    ).first()
    assert row["inside"] == 1.0 and row["apart"] == 0.0 and row["merged"] > 0.999
    assert row["near"] == pytest.approx(3000 / 63_000, abs=0.01)


def test_empty_texts_compare(spark):
    empty, some = fingerprint(F.lit(None).cast("string")), fingerprint(F.lit("a b c"))
    row = spark.range(1).select(
        resemblance(empty, empty), resemblance(empty, some), containment(empty, some), containment(some, empty), as_text(empty)
    ).first()
    assert tuple(row) == (1.0, 0.0, 1.0, 0.0, "")


def test_repeated_rows_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b", "old"), (1, "a b", "old")], "id int, body string, fingerprint string")
    found = fingerprint_documents(docs, "body")
    assert found.columns == docs.columns and [r["fingerprint"] for r in found.collect()] == [_kept("a b", 1 / 8)] * 2
    assert fingerprint_documents(docs.limit(0), "body").isEmpty()
