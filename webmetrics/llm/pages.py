"""Main text of web pages: boosted trees judge every element, and the tree of elements settles what they disagree on.

A page is read into a tree of elements. Each gets features of its tag, attributes, subtree, depth and siblings, and
gradient-boosted trees, fitted by Spark on generated pages, say how likely it holds main text. The best consistent
choice then runs from the top down: inside main text only a part can be cut out, and nothing inside such a part counts.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Generated pages to learn from.
TRAINING_PAGES = 240
#: Pages whose elements are judged at once.
PAGES_AT_ONCE = 200

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may stand in a head. Any other one ends it, as its end tag can be left out.
HEAD_TAGS = frozenset("head base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that hold no text to read.
SILENT = frozenset("head script style noscript template svg math iframe object select textarea button title".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split()
)
MAIN_TAGS, SIDE_TAGS = frozenset(("article", "main")), frozenset(("nav", "header", "footer", "aside", "form", "menu", "dialog"))
#: Words in classes, ids and roles that speak for and against main text.
MAIN_WORDS = frozenset("article content main post entry story body text prose page".split())
SIDE_WORDS = frozenset(
    """ad ads advert advertisement sponsor sponsored promo banner nav navigation navbar menu breadcrumb breadcrumbs header
    masthead topbar footer bottom copyright sidebar aside widget related recommended share social newsletter subscribe signup
    login search form cookie cookies consent notice alert popup modal comment comments reply replies disqus respond tags pagination pager""".split()
)
FIELDS = frozenset(("input", "select", "textarea"))
#: Elements that end when one of the same group starts beside them.
SIBLINGS = {tag: group for group in (("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("option",)) for tag in group}
HOLDERS = frozenset("ul ol dl table tbody thead tfoot tr".split())
#: A form with more than this share of a page's text, and as many characters to each field, wraps the page.
WRAPPING_SHARE, WRAPPING_CHARS = 0.5, 200


class Page(HTMLParser):
    """Elements of a page in page order and its text, cut where elements or blocks begin and end."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.words, self.parents, self.marks = ["html"], [frozenset()], [-1], [None]
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        self.open, self.counts, self.block, self.silent = [0], Counter(), 0, 0
        self.fields = Counter()  # to fill in, by form
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.counts["head"] and (tag == "body" or self.tags[self.open[-1]] == "head" and tag not in HEAD_TAGS):
            self.leave({"head"}, frozenset(("template",)))
        if tag not in INLINE:
            self.block += 1
            if self.counts["p"]:
                self.leave({"p"}, HOLDERS)
        if tag in SIBLINGS:
            self.leave(set(SIBLINGS[tag]), HOLDERS - {tag})
        if tag in FIELDS and self.counts["form"] and ("type", "hidden") not in attrs:
            self.fields[next(i for i in reversed(self.open) if self.tags[i] == "form")] += 1
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        self.tags.append(tag)
        self.words.append(frozenset(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower())))
        self.parents.append(self.open[-1])
        self.marks.append(dict(attrs).get("data-main"))
        self.open.append(len(self.tags) - 1)
        self.counts[tag] += 1
        self.silent += tag in SILENT

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        if self.counts[tag]:
            self.leave({tag}, frozenset())

    def leave(self, tags: set[str], holders: frozenset[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``holders`` stands in between."""
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[i]]
            if tag in tags:
                for ended in self.open[i:]:
                    self.counts[self.tags[ended]] -= 1
                    self.silent -= self.tags[ended] in SILENT
                del self.open[i:]
                return
            if tag in holders:
                return

    def handle_data(self, data: str) -> None:
        if self.tags[self.open[-1]] == "head" and data.strip():
            self.leave({"head"}, frozenset())
        if not self.silent:
            self.texts.append((self.open[-1], self.block, data))

    def features(self) -> np.ndarray:
        """A row per element."""
        n, parents = len(self.tags), self.parents
        chars, linked, stops, elements, paragraphs = np.zeros((5, n))
        for at, _, text in self.texts:
            size = len(text.strip())
            chars[at] += size
            stops[at] += text.count(". ") + text.count(",") + text.endswith(".")
        elements += 1
        children = [[] for _ in range(n)]
        for i in range(n - 1, 0, -1):
            if self.tags[i] == "a":
                linked[i] = chars[i]
            paragraphs[i] += self.tags[i] == "p"
            for total in (chars, linked, stops, elements, paragraphs):
                total[parents[i]] += total[i]
            children[parents[i]].append(i)
        rows = np.zeros((n, 19))
        for i, (tag, words) in enumerate(zip(self.tags, self.words)):
            up = parents[i]
            above = rows[up] if i else np.zeros(19)
            main, side = tag in MAIN_TAGS or bool(words & MAIN_WORDS), tag in SIDE_TAGS or bool(words & SIDE_WORDS)
            if tag == "form" and chars[i] > max(WRAPPING_SHARE * chars[0], WRAPPING_CHARS * (self.fields[i] + 1)):
                side = bool(words & SIDE_WORDS - {"form"})
            beside = len(children[up]) if i else 1
            rows[i] = (
                main, side, above[0] or above[2], above[1] or above[3], tag[0] == "h" and tag[1:].isdigit(), tag == "p",
                tag in ("li", "ul", "ol"), tag in INLINE, above[8] + 1, np.log1p(chars[i]), linked[i] / (chars[i] + 1),
                chars[i] / elements[i], stops[i] / (chars[i] + 1), paragraphs[i], chars[i] / (chars[0] + 1), beside,
                i / n, chars[i] / (chars[up] + 1), elements[i] / n,
            )  # fmt: off
        return rows

    def choose(self, odds: np.ndarray) -> list[bool]:
        """Which elements hold main text, given the log odds of each.

        An element is above main text, in it, or cut from it. Main text may begin below an element above it, and a cut
        may begin inside main text; both then hold for all that is inside.
        """
        n = len(odds)
        above, inside, out = (-odds).tolist(), odds.tolist(), (-odds).tolist()
        for i in range(n - 1, 0, -1):
            up = self.parents[i]
            above[up] += max(above[i], inside[i])
            inside[up] += max(inside[i], out[i])
            out[up] += out[i]
        state = [inside[0] > above[0]]
        cut = [False] * n
        for i in range(1, n):
            up = self.parents[i]
            cut[i] = cut[up] or state[up] and out[i] > inside[i]
            state.append(not cut[i] and (state[up] or inside[i] > above[i]))
        return state

    def text(self, chosen: list[bool]) -> str:
        blocks: dict[int, list[str]] = {}
        for element, block, text in self.texts:
            if chosen[element]:
                blocks.setdefault(block, []).append(text)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n\n".join(line for line in lines if line)


def training_page(rng: random.Random) -> str:
    """A generated page. ``data-main`` says of its parts whether they are main text."""

    def said(least: int, most: int) -> str:
        words = ("".join(rng.choices("aeioubdfglmnprst", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most)))
        return re.sub(r"(\w+) (\w+) (\w+) (\w+)", r"\1 \2, \3 \4.", " ".join(words)).capitalize() + "."

    def links(n: int) -> str:
        items = "".join(f'<li><a href="/{i}">{said(1, 3)}</a></li>' for i in range(n))
        return f"<ul>{items}</ul>"

    def part(tags: str, names: str, inside: str, main: int = 0) -> str:
        tag, name = rng.choice(tags.split()), rng.choice(names.split())
        named = f' {rng.choice(("class", "id"))}="{name}"' if tag in ("div", "section", "ul") or rng.random() < 0.3 else ""
        return f'<{tag}{named} data-main="{main}">{inside}</{tag}>'

    def paragraphs(least: int, most: int) -> str:
        return "".join(f"<p>{said(4, 90)}</p>" for _ in range(rng.randint(least, most)))

    advert = lambda: part("div aside", "ad ads advert sponsored promo banner", said(4, 30))
    body = [f"<h1>{said(3, 9)}</h1>", paragraphs(1, 4)]
    for extra in (
        f"<h2>{said(2, 6)}</h2>{paragraphs(1, 3)}",
        f"<ul>{''.join(f'<li>{said(4, 20)}</li>' for _ in range(rng.randint(2, 6)))}</ul>",
        f"<blockquote><p>{said(8, 40)}</p></blockquote>",
        f"<table><tr><td>{said(1, 4)}</td><td>{said(1, 4)}</td></tr></table>",
        f"<div>{paragraphs(1, 2)}</div>",
        f"<p><b>{said(3, 20)}</b><br>{said(3, 20)}</p>",
        advert(),
        part("div ul", "share social tags", links(3)),
        part("div form", "newsletter subscribe", f"<p>{said(4, 15)}</p><input name=m>"),
    ):
        if rng.random() < 0.4:
            body.append(extra)
    comments = "".join(f'<div class="{rng.choice(("comment", "reply"))}"><p>{said(5, 60)}</p></div>' for _ in range(rng.randint(1, 6)))
    comments = part("section div", "comments replies respond", f"<h3>{said(1, 3)}</h3>{comments}")
    if rng.random() < 0.2:
        body.append(comments)
    article = part("article main div section", "content post entry article-body story main-text", "".join(body), 1)
    before = [
        part("header div", "header masthead topbar", f"<h2>{said(1, 4)}</h2><p>{said(2, 12)}</p>"),
        part("nav div ul", "nav menu navbar breadcrumbs", links(rng.randint(3, 12))),
        advert(),
        part("div section", "cookie-consent notice alert popup", f"<p>{said(6, 40)}</p>"),
        part("aside div", "sidebar widget related", f"<h3>{said(1, 4)}</h3>{links(4)}<p>{said(5, 40)}</p>"),
    ]
    after = [comments, *before[2:], part("footer div", "footer copyright bottom", f"<p>{said(4, 30)}</p>{links(3)}")]
    chosen = [[x for x in side if rng.random() < 0.6] for side in (before, after)]
    page = "".join((*chosen[0], article, *chosen[1]))
    return f"<html><body>{f'<div class="page">{page}</div>' if rng.random() < 0.4 else page}</body></html>"


def fit_trees(spark: SparkSession) -> tuple[list[tuple[np.ndarray, ...]], list[float]]:
    """Boosted trees as arrays of features (below 0: a leaf), thresholds, values and children, with their weights."""
    rng, rows = random.Random(7), []
    for _ in range(TRAINING_PAGES):
        page, main = Page(training_page(rng)), [0]
        for mark, up in zip(page.marks[1:], page.parents[1:]):
            main.append(int(mark) if mark else main[up])
        rows += zip(page.features().tolist(), map(float, main))
    known = spark.createDataFrame(rows, "row array<double>, label double").coalesce(1)
    known = known.select(array_to_vector("row").alias("features"), "label")
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7).fit(known)

    def arrays(tree) -> tuple[np.ndarray, ...]:
        nodes, waiting = [], [tree._call_java("rootNode")]
        while len(nodes) < len(waiting):
            node = waiting[len(nodes)]
            if node.subtreeDepth():
                nodes.append((node.split().featureIndex(), node.split().threshold(), 0.0, len(waiting)))
                waiting += [node.leftChild(), node.rightChild()]
            else:
                nodes.append((-1, 0.0, node.prediction(), 0))
        return tuple(map(np.array, zip(*nodes)))

    return [arrays(tree) for tree in model.trees], list(model.treeWeights)


def log_odds(trees: tuple[list[tuple[np.ndarray, ...]], list[float]], rows: np.ndarray) -> np.ndarray:
    total = np.zeros(len(rows))
    for (feature, threshold, value, left), weight in zip(*trees):
        at = np.zeros(len(rows), int)
        while (inner := feature[at] >= 0).any():
            right = rows[np.arange(len(rows)), feature[at]] > threshold[at]
            at = np.where(inner, left[at] + right, at)
        total += weight * value[at]
    return 2 * total


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column of ``pages`` by ``text``, the page's main text.

    Blocks are separated by an empty line; white space inside a block is one space. Menus, headers, footers, sidebars,
    notices, adverts, forms and readers' comments are left out, but not the text of a page that one form wraps. A page
    without main text, or whose ``html`` is null or empty, gets an empty text. Every row gives one row, repeated ones
    too; an empty table gives none. If another column is called ``text``, the new one comes last.
    """
    trees = fit_trees(pages.sparkSession)

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = []
            for at in range(0, len(batch), PAGES_AT_ONCE):
                read = [Page(html or "") for html in batch[at : at + PAGES_AT_ONCE]]
                odds = log_odds(trees, np.concatenate([page.features() for page in read]))
                ends = np.cumsum([len(page.tags) for page in read])
                texts += [page.text(page.choose(own)) for page, own in zip(read, np.split(odds, ends[:-1]))]
            yield pd.Series(texts, dtype=object)

    return pages.select(*(F.col(f"`{c}`") for c in pages.columns if c != "html"), main_text("html").alias("text"))


def run_extract_main_text(spark, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
