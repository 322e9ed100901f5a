"""Main text of web pages by shallow features of their text blocks.

A page is flattened into blocks of text.  Each block has its number of words,
its share of words in links, those of the blocks before and after it, and what
encloses it.  A decision tree, trained on the small labelled table below,
tells the blocks of the article from menus, adverts, notices and the like.

* A null or empty page, or one without an article, has the text ``""``.
* Pages that are cut off or have unclosed elements are read as far as they go.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from pricelab.llm import rows

#: Elements without an end tag; elements within a line of text; elements whose text is never shown as such.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s",
          "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
UNSEEN = {"head", "noscript", "script", "select", "style", "svg", "template", "textarea", "title"}
#: Elements, and words in class, id or role, that mark what surrounds an article.
AROUND = {"aside", "button", "dialog", "footer", "form", "header", "menu", "nav"}
AROUND_WORDS = {"ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
                "cookies", "disqus", "footer", "header", "menu", "nav", "navigation", "newsletter", "notice", "popup", "promo", "related",
                "reply", "replies", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Those of them that hold other articles than the page's own.  Other marked wrappers may hold the page's article.
OTHERS = AROUND - {"form"}
OTHERS_WORDS = {"ad", "ads", "advert", "advertisement", "comment", "comments", "disqus", "promo", "related", "reply", "replies", "sponsor", "sponsored"}
#: Words that a marked name may have beside: ``site-footer`` and ``ad-box-left`` are marked, ``share-price`` isn't.
LAYOUT_WORDS = {"area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "col", "column", "container", "content", "form", "frame",
                "global", "group", "holder", "icons", "inner", "item", "items", "left", "links", "list", "main", "message", "modal", "module", "outer",
                "overlay", "page", "panel", "posts", "primary", "right", "row", "secondary", "section", "signup", "site", "slot", "stories", "sub",
                "thread", "top", "unit", "wrap", "wrapper"}
#: Elements that can stand in a head; any other one ends it, as the end tag may be left out.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}

#: What is open outside any element.
NOTHING = ("", 0, 0, 0, 0)

#: Blocks of made-up pages, in page order: + for those of the article.
LABELLED = """
<nav><ul><li><a>- Home</a></li><li><a>- World news</a></li><li><a>- Contact</a></li></ul></nav><div class="ad">- Buy two and pay for one in all our shops this week only.</div>
<article><h1>+ A quiet harbour town</h1><p>+ The ferry comes twice a day and most people walk down to meet it, whatever the weather does.</p><p>+ Nobody hurries.</p>
<div class="share"><a>- Share</a> this</div><p>+ In winter the boats lie on the beach, and <a>the old harbour master</a> paints them one after another.</p></article>
<div class="comments"><p>- I was there last year and the ferry was late each time, but the people were kind.</p></div><footer>- All rights reserved.</footer>
<header><h2>- The Evening Paper</h2><p>- News that people read on their way home, every day since the paper was founded.</p></header><div class="cookie">- We use cookies to count our readers.</div>
<main><h1>+ Bread</h1><p>+ Flour, water, salt.</p><p>+ Mix them and leave the dough alone for a night in a cool place, then bake it hot.</p><aside><p>- More recipes with flour from our kitchen and from our readers.</p></aside></main>
<form><p>- Leave your address and we will write to you about new recipes every week.</p></form><footer><p>- Printed with care by a small team in the old town, who would like to hear from you.</p></footer>
<div><a>- Start</a> <a>- Products</a> <a>- Prices</a></div><div><p>+ Our workshop repairs clocks of any age, and we are glad to look at yours before you decide.</p><p>+ Most repairs take about two weeks, since some parts must be made by hand from brass.</p></div>
<div><a>- Terms</a></div><div><a>- Imprint</a></div><div><a>- Older posts about clocks</a></div><div>- Tel. 555</div>
<article><h1><a>+ A bridge is closed</a></h1><p>+ The old bridge over the canal stays closed until the spring, when its beams will be replaced.</p></article>
<article><p>+ Three walks lead out of the village, and each of them takes about an hour at an easy pace.</p><p><a>+ The walk to the mill</a></p><p>+ It follows the stream and then climbs through a small wood until the sails come into view.</p><p>+ Bring water.</p></article>
<article><p><a>+ The walk to the chapel</a></p><p>+ It is the shortest.</p><p><a>+ The walk to the lake</a></p><ul><li><a>+ Its north shore</a></li><li><a>+ Its south shore</a></li><li>+ Both can be reached by bus, which leaves from the market every hour until six in the evening.</li></ul><p><a>+ A map of all walks</a></p></article>
<div><a>- Contact us</a></div><div><p>+ The library opens at nine on weekdays, and readers may borrow up to ten books for a month.</p><p>+ Please return them.</p></div><div><a>- Back to the top</a></div>
<div><p><a>- All notes</a></p><p>+ The well in the yard has been cleaned, and its water can be used for the gardens again from today.</p><p>+ Thank you.</p></div>
<article><header><h1>- Section: travel</h1></header><p>+ Short.</p></article><div class="sidebar"><p>- Weather for the next five days in the whole region, with wind and rain by the hour.</p></div><article><h2>+ Notes</h2><footer>- Filed under travel</footer></article>
"""


def marked(names: str, words: set[str]) -> bool:
    """Whether one of the names is made of ``words`` and words of layout."""
    for name in names.lower().split():
        parts = {part for part in re.split(r"[^a-z]+", name) if part}
        if parts & words and parts <= AROUND_WORDS | LAYOUT_WORDS:
            return True
    return False


class Blocks(HTMLParser):
    """Text blocks of a page as (text, words, words in links, around, article)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int, int]] = []
        self.open: list[tuple[str, int, int, int, int]] = []  # tag, around (2 where other articles are), article, unseen, in a link
        self.opened: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, around, article, _, _ = self.open[-1] if self.open else NOTHING
            self.blocks.append((text, len(text.split()), self.linked, int(around > 0), article))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
        if tag == "body" or (self.open and self.open[-1][0] == "head" and tag not in IN_HEAD):
            self.close_to("head")
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag == "p":
            self.close_to("p", {"article", "aside", "blockquote", "body", "div", "footer", "header", "li", "main", "section", "td"})
        _, around, article, unseen, linked = self.open[-1] if self.open else NOTHING
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        if tag == "main" or (tag == "article" and around < 2):
            around = 0
        elif tag not in ("html", "body", "article"):
            around = max(around, 2 * (tag in OTHERS or marked(names, OTHERS_WORDS)), int(tag in AROUND or marked(names, AROUND_WORDS)))
        self.open.append((tag, around, int(article or tag in ("article", "main")), int(unseen or tag in UNSEEN), int(linked or tag == "a")))
        self.opened[tag] += 1

    def close_to(self, tag, barriers=frozenset()) -> None:
        """Close the innermost ``tag`` and what is open within it."""
        if not self.opened[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.opened.subtract(name for name, *_ in self.open[i:])
                del self.open[i:]
                return
            if self.open[i][0] in barriers:
                return

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        self.close_to(tag)

    def handle_data(self, data):
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.close_to("head")
        if not (self.open and self.open[-1][3]):
            self.parts.append(data)
            if self.open and self.open[-1][4]:
                self.linked += len(data.split())


def features(blocks: list[tuple[str, int, int, int, int]]) -> list[tuple[float, ...]]:
    """Words and link density of each block and its neighbours, then whether it
    is in something around the article, and in the article."""
    shape = [(0.0, 0.0), *((float(words), min(1.0, linked / words)) for _, words, linked, _, _ in blocks), (0.0, 0.0)]
    return [(*shape[i + 1], *shape[i], *shape[i + 2], float(b[3]), float(b[4])) for i, b in enumerate(blocks)]


def train(table: list[tuple[tuple[float, ...], bool]], depth: int = 6):
    """A decision tree over (features, label) rows by Gini impurity: a label,
    or (feature, limit, tree up to the limit, tree above)."""
    kept = sum(label for _, label in table)
    if depth == 0 or kept in (0, len(table)):
        return 2 * kept > len(table)

    def impurity(part):
        good = sum(label for _, label in part)
        return good * (len(part) - good) / len(part)

    best = None
    for f in range(len(table[0][0]) - 1, -1, -1):
        values = sorted({x[f] for x, _ in table})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            left, right = [r for r in table if r[0][f] <= limit], [r for r in table if r[0][f] > limit]
            cost = impurity(left) + impurity(right)
            if best is None or cost < best[0] - 1e-9:
                best = (cost, f, limit, left, right)
    if best is None:
        return 2 * kept > len(table)
    _, f, limit, left, right = best
    return f, limit, train(left, depth - 1), train(right, depth - 1)


def labelled_table() -> list[tuple[tuple[float, ...], bool]]:
    blocks = Blocks(LABELLED).blocks
    return [(x, b[0].startswith("+")) for x, b in zip(features(blocks), blocks)]


def is_main(tree, x: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        f, limit, low, high = tree
        tree = low if x[f] <= limit else high
    return tree


def main_text(html: str | None, tree) -> str:
    """The main blocks of a page, one in each line."""
    blocks = Blocks(html or "").blocks
    return "\n".join(b[0] for b, x in zip(blocks, features(blocks)) if is_main(tree, x))


def extract(pages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of every page and its main ``text``."""
    tree = train(labelled_table())

    def make():
        return lambda pages: [[main_text(html, tree) for html in pages]]

    return rows.map_texts(pages, keep, "html", [("text", "string", pa.string())], make)
