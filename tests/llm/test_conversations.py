"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256
from heapq import heappop, heappush

import pytest

from presswork.llm.conversations import audit_conversations, cheapest_edits, repair_conversations

TURNS = "conv_id long, turn int, role string, text string, place string, fault string"


def _search(turns):
    """Cheapest, then ASCII-least edits by best-first search over (role initials so far, turns used)."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, letters, i, form = heappop(queue)
        if i == len(turns) and form in ("", "a"):
            return cost, letters
        if (i, form) in done:
            continue
        done.add((i, form))
        due = "a" if form == "u" else "u"
        heappush(queue, (cost + 3, letters + "I", i, due))
        if i < len(turns):
            role, fault = turns[i]
            heappush(queue, (cost + 4, letters + "D", i + 1, form))
            if fault < 2:
                heappush(queue, (cost + 3 + 3 * fault, letters + "R", i + 1, due))
                if role == due or role == "s" and form == "":
                    heappush(queue, (cost + 3 * fault, letters + "K", i + 1, role))


def _runs(turns):
    runs = []
    for symbol in turns:
        if runs and runs[-1][0] == symbol:
            runs[-1] = (symbol, runs[-1][1] + 1)
        else:
            runs.append((symbol, 1))
    return runs


@pytest.mark.parametrize("seed", range(5))
def test_edits_are_the_cheapest_and_least(seed):
    rng = random.Random(seed)
    for _ in range(400):
        turns = []
        for _ in range(rng.randrange(7)):
            turns += [(rng.choice("suat "), rng.choice([0, 0, 0, 1, 2, 3]))] * rng.choice([1, 1, 2, 5])
        assert cheapest_edits(_runs(turns)) == _search(turns)


def test_long_runs_equal_single_turns():
    runs = [(("u", 0), 1000), (("a", 1), 777), (("s", 0), 3)]
    assert cheapest_edits(runs) == cheapest_edits([(symbol, 1) for symbol, n in runs for _ in range(n)])


ODD = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Good day. "), (1, 3, "assistant", "Good day. "),
    (2, None, None, None), (2, 5, "user", "why"), (2, 5, "assistant", "So."),
    (3, None, "user", " \n"), (3, None, "", ""),
    (4, 7, "tool", "Éteint!"), (4, 9, "assistant", "Long text. " * 100_000),
]


def _expected(turns):
    turns = sorted((r for r in turns), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or " ", r[3] or " "))
    seen, symbols, kept = set(), [], []
    for _, _, role, text in turns:
        role, text = role or ("" if role == "" else " "), text if text is not None else " "
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        fault = 2 if not bare else 3 if (role, text) in seen else int(bare[-1] not in ".!?")
        seen.add((role, text))
        symbols.append((role[:1], fault))
        kept.append((role, text))
    cost, audit = _search(symbols)
    lines, form, rows = [], "", iter(kept)
    for letter in audit:
        role, text = next(rows) if letter != "I" else ("", "")
        if letter == "D":
            continue
        form = role[0] if letter == "K" else "a" if form == "u" else "u"
        lines.append((role if letter == "K" else {"u": "user", "a": "assistant"}[form], text))
    numbers = [t for _, t, _, _ in turns if t is not None]
    pairs = [a[0] + b[0] for a, b in zip(symbols, symbols[1:])]
    faults = [f for _, f in symbols]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    digest = sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
    counts = (gaps, faults.count(2), faults.count(3), faults.count(1), sum(p not in ("su", "ua", "au") for p in pairs), cost)
    return (*counts, audit, digest), lines


def test_conversations_equal_brute_force(spark):
    rng = random.Random(8)
    texts = ["Yes.", "No!", "and then", "", "Why?", "More. "]
    rows = ODD + [(10 + i, rng.randrange(12), rng.choice(["system", "user", "assistant", "user", "tool"]), rng.choice(texts))
                  for i in range(60) for _ in range(rng.randrange(1, 10))]
    turns = spark.createDataFrame([(*row, "x", "y") for row in rows], TURNS)
    by_id = defaultdict(list)
    for row in rows:
        by_id[row[0]].append(row)
    found = {r[0]: tuple(r[1:]) for r in audit_conversations(turns).collect()}
    assert found == {conv_id: _expected(own)[0] for conv_id, own in by_id.items()}
    lines = defaultdict(dict)
    for r in repair_conversations(turns).collect():
        lines[r["conv_id"]][r["turn"]] = (r["role"], r["text"])
    for conv_id, own in by_id.items():
        assert [text for _, text in sorted(lines[conv_id].items())] == _expected(own)[1]


def test_no_turns_give_no_rows(spark):
    none = spark.createDataFrame([], TURNS)
    assert audit_conversations(none).isEmpty() and repair_conversations(none).isEmpty()
