"""Operators on documents against brute force. All texts, names and credentials are made up for the tests."""

import os
import random
import re
from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from presswork.llm import bpe, decontaminate, language, line_dedup, minhash, pii, secrets

DOCS = "doc_id long, text string, source string, text_hash long, row int"


def _docs(spark, texts):
    """Rows with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}", 1, 2) for i, t in texts], DOCS)


def _words(rng, n):
    return [rng.choice("abcdefghij") + str(rng.randrange(300)) for _ in range(n)]


def _odd():
    return [(None, "x y"), (7, None), (8, ""), (9, " \n "), (9, " \n "), (10, "Ab c"), (11, "aB  c"), (10, "Ab c")]


def _near(rng):
    texts = []
    for base in range(12):
        words = _words(rng, 40)
        for copy in range(6):
            own = list(words)
            for _ in range(copy % 4):
                own[rng.randrange(40)] = "new" + str(rng.randrange(99))
            texts.append((100 + 6 * base + copy, " ".join(own)))
    return texts


def _shingles(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [512, 8])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    rows = _near(random.Random(4)) + _odd()
    sets = [_shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            a, b = label[i], label[j]
            label = [a if x == b else x for x in label]
    least = {x: min((r[0] for r, y in zip(rows, label) if y == x and r[0] is not None), default=None) for x in label}
    want = sorted((str(r[0]), len(s), least[x]) if least[x] is not None else (str(r[0]), len(s), -1) for r, s, x in zip(rows, sets, label))
    found = minhash.near_duplicates(_docs(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, -1 if r.component_id is None else r.component_id) for r in found) == want
    assert sum(r.chosen for r in found) == len(set(label))


def test_rows_repeated_whole_are_compared_once(spark, monkeypatch):
    compared = []
    link = minhash._link_blocks

    def watched(units, texts, width, percent):
        compared.append(units.join(texts, "node").groupBy("unit").count().agg(F.max("count")).first()[0])
        return link(units, texts, width, percent)

    monkeypatch.setattr(minhash, "BLOCK", 4)
    monkeypatch.setattr(minhash, "_link_blocks", watched)
    text = " ".join(_words(random.Random(5), 80))
    rows = [(1, text)] * 30 + [(2, text + " end")] * 20 + [(3, "other words")]
    found = minhash.near_duplicates(_docs(spark, rows)).collect()
    assert compared == [2]
    assert len(found) == 51 and sum(r.chosen for r in found) == 2
    assert all(r.component_id == (3 if r.doc_id == 3 else 1) for r in found)


def test_one_row_of_each_group_stays(spark):
    docs = _docs(spark, [(1, "a b c"), (2, "A b c"), (3, "other"), (1, "a b c"), (4, None)])
    left = minhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in left.collect()) == [(1, "a b c"), (3, "other"), (4, "")]
    assert minhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_are_cut_once(spark):
    rng = random.Random(1)
    passage = "\n".join(" ".join(_words(rng, 12)) for _ in range(9))
    own = ["\n".join(" ".join(_words(rng, 9)) for _ in range(3)) for _ in range(4)]
    texts = [(i, f"{o}\n{passage}\n{o[::-1]}") for i, o in enumerate(own)] + [(9, own[0][:40]), (10, None), (11, "")]
    out = {r.doc_id: r for r in line_dedup.remove_repeated_passages(_docs(spark, texts)).collect()}
    assert out[0].text == texts[0][1] and out[0].removed is None
    for i in (1, 2, 3):
        assert len(out[i].text) < len(texts[i][1]) - len(passage) / 2
        assert all(line in out[i].text for line in own[i].split("\n")[:2])
        cut = [texts[i][1][p.start : p.start + p.length] for p in out[i].removed]
        assert all(c in passage for c in cut)
    assert out[9].text == own[0][:40] and out[10].text is None and out[11].text == ""


def test_neighbours_hide_no_repeated_passage(spark):
    rng = random.Random(4)
    line = lambda n: " ".join(_words(rng, n))
    long, pair = line(60), f"{line(5)}é\n{line(4)}"
    texts = [(i, f"{line(8)}\n{(long, pair)[i % 2]}\n{line(8)}") for i in range(40)]
    texts += [(50, f"{line(8)}\n" + pair.replace("\n", "\n\n")), (51, pair.split("\n")[0]), (52, long), (None, long)]
    out = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(_docs(spark, texts), min_words=9).collect()}
    assert [out[i] for i in (0, 1, 51)] == [texts[0][1], texts[1][1], texts[41][1]]
    for i in range(2, 40):
        lines = texts[i][1].split("\n")
        assert out[i] == f"{lines[0]}\n{lines[-1]}"
    assert out[50] == texts[40][1].split("\n")[0] + "\n" and out[52] == "" and out[None] == ""


def test_short_lines_that_many_texts_share_stay(spark):
    rng = random.Random(6)
    code = lambda: f"def {_words(rng, 1)[0]}() {{\n  if (x) {{\n    return {rng.random()};\n  }}\n}}\n}}"
    passage = "\n".join(" ".join(_words(rng, 6)) for _ in range(9))
    texts = [(i, code()) for i in range(30)] + [(40, "0\n0\n0\n0"), (41, "0\n0\n0\n0")]
    texts += [(50 + i, f"{code()}\n{passage}\n{' '.join(_words(rng, 5))}") for i in range(3)]
    out = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(_docs(spark, texts)).collect()}
    assert all(out[i] == text for i, text in texts[:33])
    assert all(passage not in out[i] and out[i].startswith("def ") for i in (51, 52))


def _repeats(texts, least):
    """Characters of every text in lines that repeat earlier, by runs of equal lines of ``least`` words or more."""
    seen, cut = {}, {}
    lines = {i: t.split("\n") for i, t in texts}
    for i, own in lines.items():
        gone = set()
        for size in range(1, len(own) + 1):
            for at in range(len(own) - size + 1):
                key = tuple(own[at : at + size])
                if len(" ".join(key).split()) >= least:
                    if seen.setdefault(key, (i, at)) != (i, at):
                        gone |= set(range(at, at + size))
        cut[i] = "\n".join(line for at, line in enumerate(own) if at not in gone)
    return cut


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(9)
    shared = [[" ".join(_words(rng, rng.choice([3, 9, 30]))) for _ in range(rng.choice([2, 4, 7]))] for _ in range(6)]
    texts = []
    for i in range(60):
        lines = [" ".join(_words(rng, 12)) for _ in range(6)]
        at = rng.randrange(7)
        texts.append((i, "\n".join(lines[:at] + rng.choice(shared) + lines[at:])))
    out = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(_docs(spark, texts), min_words=25).collect()}
    want = _repeats(texts, 25)
    assert {i: t.strip("\n") for i, t in out.items()} == {i: t.strip("\n") for i, t in want.items()}


def test_contamination_counts_words(spark):
    item = " ".join(f"w{i}" for i in range(20))
    bench = spark.createDataFrame([("a", item), ("b", "Short one"), ("c", None), (None, "x"), ("a", item)], "item_id string, text string")
    texts = [(1, "zz " + " ".join(f"W{i}," for i in range(3, 17)) + " zz"), (2, "a SHORT, one é"), (3, "w1 w2 w3"), (4, None), (5, "")]
    found = {r.doc_id: r for r in decontaminate.find_contamination(_docs(spark, texts), bench).collect()}
    assert [(found[i].n_words, found[i].n_hit, found[i]["items"]) for i in range(1, 6)] == [
        (16, 14, ["a"]), (4, 2, ["b"]), (3, 0, []), (0, 0, []), (0, 0, [])]
    assert texts[1][1][found[2].hits[0].start : found[2].hits[0].end] == "SHORT, one"
    left = decontaminate.remove_contaminated(_docs(spark, texts), bench)
    assert sorted(r.doc_id for r in left.collect()) == [3, 4, 5]
    assert decontaminate.find_contamination(_docs(spark, texts), bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_each_broadcast_is_scanned_for_its_own_windows():
    rows = [Row(item=f"i{n}", hash=n, size=1, words=f"w{n}") for n in range(40)]
    found = []
    for n, row in enumerate(rows):
        held = SimpleNamespace(value=[row])
        found.append(decontaminate._test_set(held, f"pass {n}"))
        del held  # frees the list, so that the next one may get its address
    assert [list(test_set.items) for test_set in found] == [[(n, f"w{n}")] for n in range(40)]


def test_tokens_equal_the_tokenizers_library(spark):
    rng = random.Random(0)
    signs = "abc'strevmld 12.,!?\n éßñÉΣςﬁ́ⅷ²日<|>"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(70))) for _ in range(400)]
    texts += [None, "", "  ", "it's 'S I'LL x''re", "a<|endoftext|>'s b", "x" * 3000, "ΑΣ İ ١٢"]
    path = bpe.default_tokenizer()
    library = Tokenizer.from_file(path)
    rows = bpe.encode_and_decode(_docs(spark, list(enumerate(texts))), path).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert list(row.ids) == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    parts = {"aa": ["tion", "the", "ing", "er"], "bb": ["ción", "ez", "rr", "que"], "cc": ["sch", "ü", "keit", "pf"]}
    text = lambda k: " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(60))
    model = language.train_language_model(spark.createDataFrame([(text(k), k) for k in parts for _ in range(40)] + [("x", None)], "text string, lang string"))
    tests = [(i, text(k)) for i, k in enumerate([*parts] * 20)] + [(90, None), (91, "12 ?"), (92, "")]
    got = {r.doc_id: r for r in language.identify_language(_docs(spark, tests), model).collect()}
    assert sum(got[i].lang_pred == k for i, k in enumerate([*parts] * 20)) >= 58
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (90, 91, 92))
    assert all(0 <= r.score <= 1 for r in got.values())


def test_documents_stay_where_none_has_a_language_label(spark):
    docs = _docs(spark, [(1, "clean text"), (2, "12 ?"), (3, None), (4, "é")]).withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 4]


CLASHING = "doc_id long, text string, score string, n_words string, items string, removed string, lang_pred string, n_hit string, spans string"


def test_stages_keep_all_columns_and_their_values(spark, tmp_path):
    """Each stage but the last gives the columns it got, also where they are named like its own."""
    rng = random.Random(2)
    item = " ".join(_words(rng, 30))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    passage = "\n".join(" ".join(_words(rng, 12)) for _ in range(6))
    texts = [" ".join(_words(rng, 40)) for _ in range(4)]
    texts += [texts[0], f"{texts[1]} {item}", f"{texts[2]} x\n{passage}", f"own words {passage}\n{passage}", "123 456", None]
    docs = spark.createDataFrame([(i, t, *"abcdefg") for i, t in enumerate(texts)], CLASHING)
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns, name
        rows = found.collect()
        assert rows and all(tuple(r)[2:] == tuple("abcdefg") for r in rows), name
        left[name] = {r.doc_id for r in rows}
        assert stage(spark, docs.limit(0), str(tmp_path)).isEmpty()
    everything = set(range(len(texts)))
    assert everything - left["language"] == {8, 9} and everything - left["near duplicates"] == {4}
    assert everything - left["test sets"] == {5}
    tokens = dict(corpus_pipeline.STAGES)["tokens"](spark, docs.withColumn("source", F.lit("s")), str(tmp_path))
    assert tokens.count() == len(texts)


def test_secrets_and_their_owners(spark):
    shared = "token: abcdefghijkl0"  # made up
    texts = [(i, f"é {shared}") for i in range(4)] + [(5, "secret=token: abcdefghijklmn AKIA" + "B" * 16), (6, "0123456789abcdef" * 2), (7, None), (8, "password: short")]
    found = {r.doc_id: r.found for r in secrets.scan_secrets(_docs(spark, texts)).collect()}
    assert [(s.kind, s.start, s.end, s.n_repositories, s.n_owners, s.verdict) for s in found[0]] == [("assign", 2, 22, 4, 3, "example")]
    assert [(s.kind, s.verdict) for s in found[5]] == [("access", "live")]
    assert [(s.kind, s.start, s.end) for s in found[6]] == [("hex", 0, 32)]
    assert found[7] == found[8] == []


def test_patterns_of_personal_data_equal_plain_expressions():
    def plain(text):
        digits = lambda m: [int(c) for c in m[0] if c.isdigit()][::-1]
        luhn = lambda d: (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0
        return sorted(
            [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
            + [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) < 256 for p in m[0].split("."))]
            + [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
            + [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15])

    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choice("ab1234567890  ..@@-+()é") for _ in range(rng.randrange(70)))
        assert pii.pattern_spans(text) == plain(text)


def test_numbers_of_any_length_are_read():
    text = "0" * 5000 + ".1.2.3 " + "9" * 5000 + ".1.2.3 1." + "0" * 5000 + "255.0.0"
    assert [text[a:b][-7:] for a, kind, b in pii.pattern_spans(text) if kind == 1] == ["0.1.2.3", "255.0.0"]


def test_the_character_model_learns_its_labels(spark):
    rng = random.Random(5)
    phone = lambda: f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"  # made up
    text = lambda: " ".join(_words(rng, 12)) + " " + phone() + " " + " ".join(_words(rng, 12))
    model = pii.train_tagger(_docs(spark, [(i, text()) for i in range(120)]))
    tests = [text() for _ in range(40)]
    hits = sum(pii.pattern_spans(t)[0] in found for t, found in zip(tests, pii.model_spans(tests, model)))
    assert hits >= 32
    rows = pii.find_personal_data(_docs(spark, [(1, tests[0]), (2, None), (3, "")]), model).orderBy("doc_id").collect()
    assert rows[0].base[0].kind == "phone" and rows[1].base == rows[1].spans == rows[2].spans == []
