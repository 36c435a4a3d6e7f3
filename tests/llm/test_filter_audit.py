"""The filter interaction audit against a brute-force run of every order. All texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

from presswork.llm.filter_audit import audit_filters, failure_sets

DOCS = "doc_id long, text string, lang string, failed int, rows long, part string"
LABELS = "doc_id long, quality int, toxic int"


def _texts(rng):
    """Documents that fail every mix of filters, with copies across languages and odd rows."""
    texts = []
    for i in range(150):
        words = [f"w{rng.randrange(60 if i % 3 else 2000)}" for _ in range(rng.choice([3, 99, 100, 160]))]
        words += ["ABCDEFGHIJ"] * (i % 5 * 8) + ["a|b"] * (i % 7 == 0)
        texts.append(" \t".join(words))
    rows = [(i, rng.choice(texts[:90] + [None, "", " \n"]), rng.choice(["en", "de", None, ""])) for i in range(300)]
    return rows + rows[:5] + [(None, texts[0], "en"), (None, texts[0], "en"), (301, "Été " * 120_000, "fr")]


def _failures(rows):
    rank = lambda i: (i is None, i or 0)
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(first.get(text or "", rank(i)), rank(i))
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield i, lang or "", {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < rank(i),
        }


def _brute_force(rows, good, toxic):
    facts = list(_failures(rows))
    want, by_filter = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {p for _, p, _ in facts}:
            for step in range(1, 6):
                want[part, order, step] = Counter()
        for i, part, fails in facts:
            gone = next((s for s, f in enumerate(order, 1) if fails[f]), 6)
            if gone < 6:
                by_filter[part, order[gone - 1]] += 1
            for step, f in enumerate(order, 1):
                want[part, order, step] += Counter({
                    "kept": gone > step, "removed": gone == step, "redundant": fails[f] and gone < step,
                    "unique_fails": fails[f] and sum(fails.values()) == 1,
                    "good_lost": gone == step and i in good, "toxic_lost": gone == step and i in toxic,
                })
    for part, order, step in want:
        want[part, order, step]["shapley"] = by_filter[part, order[step - 1]]
    return want


def test_every_order_equals_brute_force(spark):
    rows = _texts(random.Random(5))
    labels = [(i, i % 2, int(i % 11 == 0)) for i in range(0, 290, 3)] + [(3, 0, 0), (None, 1, 1), (6, None, None)]
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, bad in labels if bad == 1 and i is not None}
    docs = spark.createDataFrame([(*row, 1, 1, "x") for row in rows], DOCS)
    found = audit_filters(failure_sets(docs, spark.createDataFrame(labels, LABELS))).toPandas()
    want = _brute_force(rows, good, toxic)
    assert len(found) == len(want) == 600 * 4
    for row in found.to_dict("records"):
        expected = want[row.pop("part"), row.pop("filter_order"), row.pop("step")]
        assert row == {name: expected[name] for name in row}


def test_two_filters_share_what_both_remove(spark):
    sets = spark.createDataFrame([("", 3, 5, 1, 0), ("", 3, 5, 1, 0), ("", 0, 7, 7, 7)],
                                 "part string, failed int, n_docs long, n_good long, n_toxic long")
    rows = {(r["filter_order"], r["step"]): r for r in audit_filters(sets, "XY").collect()}
    assert rows["XY", 1]["removed"] == 10 and rows["XY", 2]["redundant"] == 10
    assert {r["shapley"] for r in rows.values()} == {10} and rows["YX", 2]["kept"] == 7


def test_no_documents_give_no_rows(spark):
    sets = failure_sets(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert audit_filters(sets).isEmpty()
