"""Operators on vectors, pages and links against brute force. All rows are made up for the tests."""

import random
import time

import numpy as np
import pytest

from presswork.llm import components, embedding_dedup, fixity, html


def test_components_of_chains_and_stars(spark):
    rng = random.Random(0)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(30)] + [(200, 200), (None, 5)]
    rng.shuffle(links)
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    got = {r.node: r.component for r in found.collect()}
    assert got == {i: 0 for i in range(61)} | {100 + i: 100 for i in range(30)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block", [4096, 40])
def test_vector_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 16))
    vectors = np.concatenate([c + rng.normal(scale=0.28, size=(25, 16)) for c in centres] + [rng.normal(size=(40, 16)), centres[:1], centres[:1]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    label = np.arange(len(unit))
    for _ in range(len(unit)):
        label = np.minimum(label, np.where(near, label, len(unit)).min(axis=1))
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0]), (906, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    got = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    want = {(i, int(n.sum()), int(x)) for i, (n, x) in enumerate(zip(near, label))}
    want |= {(i, 0, i) for i in range(900, 905)} | {(905, 1, 905), (906, 1, 905)}
    assert {(r.vec_id, r.n_links, r.component_id) for r in got} == want


def test_main_text_of_pages(spark):
    menu = "<nav><ul><li><a href=a>Home</a></ul></nav>"
    article = "<article><h1>A &amp; b</h1><p>One\n two <b>three</b><br>four<p>five<div class='comments'><p>I agree</div></article>"
    labelled = [f"<html><body>{menu}{article}<footer>words in a foot</footer></body></html>"] * 3
    costs = html.fit_tag_costs(labelled)
    assert html.main_text(labelled[0], costs) == "A & b\n\nOne two three four\n\nfive"
    plain = f"<body>{menu}<div><p>{'long text ' * 30}<p>and more of it here</div><div class=ad>buy</div><form>name</form>"
    rows = spark.createDataFrame([(1, plain), (2, None), (3, ""), (4, "<p"), (5, "just text")], "page_id int, html string")
    got = {r.page_id: r.text for r in html.extract_main_text(rows, costs).collect()}
    assert got == {1: ("long text " * 30).strip() + "\n\nand more of it here", 2: "", 3: "", 4: "", 5: "just text"}


def test_articles_keep_text_behind_tags_that_also_stand_outside():
    body = (
        f"<div><p>Short start</div><div><p>{'word ' * 200}</div><ul><li>one<li>two</ul>"
        f"<table><tr><td>cell</table><div><p>{'last ' * 15}</div>"
    )
    outside = "<div><div></div><ul></ul><table><tr><td></table></div>"
    page = lambda mark: f"<body><div>{outside}<div><{mark}>{body}</{mark}></div>{outside * 3}</div><footer>foot</footer></body>"
    costs = html.fit_tag_costs([page("article")] * 3)
    want = "\n\n".join(["Short start", ("word " * 200).strip(), "one", "two", "cell", ("last " * 15).strip()])
    assert html.main_text(page("article"), costs) == want
    assert html.main_text(page("section"), costs) == want
    beside = page("article").replace("<footer>", "<div>beside the article</div><footer>")
    assert html.main_text(beside, html.fit_tag_costs([beside])) == want


def test_names_and_quotes_that_only_look_like_page_parts():
    costs = html.fit_tag_costs(["<body><nav>menu</nav><article><h1>A</h1><p>words in it</article><div>beside</div>"] * 3)
    page = (
        '<body><article><section id="related-work"><p class="notice-period">One month <a title="1 > 0">is</a> usual'
        "</section><p it's=odd>Kept<div class='related-posts'>More</div><div id=cookieNotice>Agree</div><p class=\"share\">Tell</article>"
    )
    assert html.main_text(page, costs) == "One month is usual\n\nKept"
    assert html.main_text(page.replace("article>", "div>"), costs) == "One month is usual\n\nKept"


def test_scores_choose_among_marked_articles():
    """Short cards that are marked as articles, too, stay out; the long article is whole to its last word."""
    tags = "<div><ul><li></ul></div>" * 5
    costs = html.fit_tag_costs([f"<body>{tags}<article><p>{'word ' * 50}</article>{tags}<div>{'other ' * 9}</div>"] * 3)
    page = f"<body><article><p>{'long ' * 99}{tags}<p>end</article>{tags}<article><p>next story</article>"
    assert html.main_text(page, costs) == ("long " * 99).strip() + "\n\nend"
    assert html.main_text(page, dict.fromkeys(costs, 0)).endswith("next story")


def test_open_tags_take_linear_time():
    def seconds(n):
        start = time.process_time()
        html.page_tokens("<b></i>" * n + "<a title='" * n)
        return time.process_time() - start

    seconds(1000)
    assert seconds(80_000) < 40 * seconds(8_000) + 0.5


def test_audit_finds_each_damaged_record(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://a/{i}", "é" * (i * 37 % 5000)) for i in range(2500)] + [(None, None, None), (7, "u", None)], "page_id long, url string, html string")
    records = fixity.archive_pages(pages)
    rows = {(r.archive, r.offset): r.page_id for r in records.collect()}
    spoiled = records.where("page_id is null or page_id <> 1234").selectExpr(
        "archive", "offset", "if(page_id in (3, 2100), concat(record, '!'), record) as record")
    found = {(rows[r.archive, r.offset], r.fault) for r in fixity.audit_replicas(records, spoiled).collect()}
    assert found == {(3, "altered"), (2100, "altered"), (1234, "missing")}
    assert fixity.audit_replicas(records, records).count() == 0
    fixity.write_archives(records.where("archive = 2"), str(tmp_path / "warc"))
    data = b"".join(p.read_bytes() for p in sorted((tmp_path / "warc" / "archive=2").glob("part-*")))
    assert all(data[offset:].startswith(b"WARC/1.1\r\n") for archive, offset in rows if archive == 2)


def test_a_lost_record_is_one_fault(spark):
    """A replica written without a record moves all later ones, which are no faults."""
    pages = spark.createDataFrame([(i, f"http://a/{i}", "x" * (i * 37 % 900)) for i in range(900)] + [(5, "http://a/5", None)] * 3,
                                  "page_id long, url string, html string")
    records = fixity.archive_pages(pages)
    lost = records.where("page_id = 450").first()
    found = fixity.audit_replicas(records, fixity.archive_pages(pages.where("page_id <> 450"))).collect()
    assert [(r.archive, r.offset, r.fault) for r in found] == [(lost.archive, lost.offset, "missing")]
    back = fixity.audit_replicas(fixity.archive_pages(pages.where("page_id <> 450")), records).collect()
    assert [(r.offset, r.fault) for r in back] == [(lost.offset, "added")]
    assert fixity.audit_replicas(records, records.limit(0)).count() == 903
