"""Main text of web pages: the contiguous stretch of a page whose words outweigh its tags most."""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.columns import with_text_columns
from presswork.llm.models import lowest_draws

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    # a > in a quoted value doesn't end the tag
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Words in a class, id or role that mark an element as no part of the article,
_ASIDE = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "replies", "reply", "respond", "share", "sidebar", "social", "sponsored",
}
#: and those that may stand beside them in one name; with any other word the name means something else.
_HOLDERS = {
    "area", "articles", "bar", "block", "bottom", "box", "buttons", "container", "form", "inner", "left", "links", "list",
    "main", "outer", "page", "post", "posts", "right", "section", "site", "slot", "top", "widget", "wrap", "wrapper",
}
_DROPPED = {"nav", "aside", "footer", "form", "button", "select", "head", "dialog", "menu"}
_LANDMARKS = {"article", "main"}
_EMPTY = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
_BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
} | _DROPPED
#: A start tag of these also ends a paragraph or item that was left open.
_SELF_CLOSING = {"p", "li", "td", "th", "tr", "dd", "dt", "option"}


def _aside(attributes: str) -> bool:
    """Whether a class, id or role names a part of the page that belongs to no article."""
    for value in _NAMED.findall(attributes):
        for name in value.strip("\"'").split():
            words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower()))
            if words & _ASIDE and words <= _ASIDE | _HOLDERS:
                return True
    return False


def page_tokens(page: str, by_name: bool = True) -> list[tuple[str, str, int]]:
    """Texts and tags of a page in order: tag name (empty for text), text, and number of the marked article around it.

    An article is marked by an outermost ``article`` or ``main`` element; 0 is outside of all.

    What stands in menus, forms and other elements that are never part of an article is left out,
    ``by_name`` also elements whose class, id or role says so.
    """
    out: list[tuple[str, str, int]] = []
    open_tags: list[tuple[str, bool]] = []
    open_names = Counter()
    at = dropped = landmarks = articles = 0

    def text(end: int) -> None:
        if end > at and not dropped:
            out.append(("", page[at:end], articles if landmarks else 0))

    def close() -> str:
        nonlocal dropped, landmarks
        name, aside = open_tags.pop()
        open_names[name] -= 1
        dropped -= aside
        landmarks -= name in _LANDMARKS
        return name

    for found in _TOKEN.finditer(page):
        text(found.start())
        at = found.end()
        if found[3] is None:
            continue
        name = found[3].lower()
        if found[2]:
            if not dropped:
                out.append(("/" + name, "", articles if landmarks else 0))
            # an end tag closes its element and all inside it; without one it means nothing
            while open_names[name] and close() != name:
                pass
            continue
        if name in _SELF_CLOSING and open_tags and open_tags[-1][0] == name:
            close()
        aside = name in _DROPPED or by_name and name not in ("html", "body", "main", "article") and _aside(found[4])
        aside |= name == "header" and not landmarks
        if name not in _EMPTY:
            open_tags.append((name, aside))
            open_names[name] += 1
            dropped += aside
            articles += name in _LANDMARKS and not landmarks
            landmarks += name in _LANDMARKS
        if not dropped:
            out.append((name, "", articles if landmarks and name not in _LANDMARKS else 0))
    text(len(page))
    return out


def fit_tag_costs(pages: list[str]) -> dict[str, float]:
    """What crossing each tag costs, in words, learned from pages that mark their article.

    A tag costs in proportion to how seldom it stands inside an article; one that never does
    costs twice the longest run of words that was seen outside. Then costs are lowered until
    every article given is worth keeping whole, down to its first and last words, however
    often its tags stand elsewhere too. ``*`` is for unknown tags.
    """
    inside, total, longest, articles = Counter(), Counter(), 10, []
    for page in pages:
        tokens = page_tokens(page, by_name=False)  # not every site names its page parts
        if not any(name in _LANDMARKS for name, _, _ in tokens):
            continue
        for name, text, marked in tokens:
            if name:
                total[name] += 1
                inside[name] += marked > 0 and name.lstrip("/") not in _LANDMARKS
            elif not marked:
                longest = max(longest, len(text.split()))
        articles.append([
            (name, len(text.split())) for name, text, marked in tokens if marked and name.lstrip("/") not in _LANDMARKS])
    costs = {name: 0.1 + 2 * longest * (1 - inside[name] / n) for name, n in total.items()}
    for article in articles:
        _keep_whole(article, costs)
        _keep_whole(article[::-1], costs)
    return costs | {"*": 0.25}


def _keep_whole(article: list[tuple[str, int]], costs: dict[str, float]) -> None:
    """Lower ``costs`` so that no first part of ``article`` has fewer words than its tags cost."""
    words, crossed = 0, Counter()
    for name, n in article:
        if name and words:
            crossed[name] += 1
        elif n:
            price = sum(costs[tag] * times for tag, times in crossed.items())
            if price >= words > 0:
                for tag in crossed:
                    costs[tag] *= 0.9 * words / price
            words += n


def main_text(page: str, costs: dict[str, float]) -> str:
    """Text blocks of the stretch with the highest sum of words less tag costs.

    If it takes words from marked articles, those articles are the text, from end to end.
    """
    tokens = page_tokens(page)
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, (name, text, _) in enumerate(tokens):
        total += -costs.get(name, costs["*"]) if name else len(text.split())
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)
    chosen = {article for name, text, article in tokens[slice(*region)] if article and not name and text.strip()}
    if chosen:
        tokens = [(name, text if name or article in chosen else " ", article) for name, text, article in tokens]
    else:
        tokens = tokens[slice(*region)]
    blocks, current = [], []
    for name, text, _ in [*tokens, ("p", "", 0)]:
        if not name:
            current.append(text)
        elif name == "br":
            current.append(" ")
        elif name.lstrip("/") in _BLOCKS:
            blocks.append(" ".join(html.unescape("".join(current)).split()))
            current = []
    return "\n\n".join(filter(None, blocks))


def train_tag_costs(pages: DataFrame, html_col: str = "html", limit: int = 500) -> dict[str, float]:
    """Tag costs from at most ``limit`` pages with an article or main element, those of the lowest hashes."""
    page = F.col(f"`{html_col}`")
    rows = pages.where(page.rlike("<(article|main)[ >]")).select(page.alias("page"), F.xxhash64(page).alias("draw"))
    return fit_tag_costs([r.page for r in lowest_draws(rows, pages.count(), limit)])


def extract_main_text(
    pages: DataFrame, costs: dict[str, float], html_col: str = "html", keep: list[str] | None = None
) -> DataFrame:
    """Add the main text of every page as column ``text``, replacing one of that name.

    Words count for a stretch and tags against it, by ``costs``; one scan over a page finds
    the best contiguous stretch. Where that lies in an article that the page marks, the whole
    article is taken and words outside are left out.
    Menus, forms, notices, adverts and reader comments are left out inside it, too. Character
    references are decoded, white space in a block becomes one blank, and blocks are joined by
    an empty line. Broken and cut-off markup is read as far as it goes.

    A page that is null, empty or without text gives an empty text.
    """
    extract = lambda texts: [pa.array([main_text(page or "", costs) for page in texts.to_pylist()], type=pa.string())]
    return with_text_columns(pages, html_col, "text string", extract, keep)


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    found = extract_main_text(pages, train_tag_costs(pages), keep=["page_id", "url"])
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
