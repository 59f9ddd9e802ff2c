"""Main text of web pages by boosted trees over DOM nodes.

Each block-level node is described by its tag, the words of its attributes,
depth, text and link density of its subtree, its place among its siblings and
the kinds of its ancestors.
Boosted trees give the odds that it belongs to the article. Decoding then picks the most likely
set of nodes in which nothing is kept below a dropped node.

The trees are trained on page layouts drawn at random from the building blocks
of common sites, whose parts are known. Null and empty pages give an empty text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costshare.llm.trees import BoostedTrees
from costshare.sources.tables import read_table

INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    # Formulas are read as part of their paragraph.
    "math semantics annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts "
    "mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("script style template noscript head title svg canvas iframe object audio video select datalist".split())
# An open element of the first kind ends where one of the second begins, unless one of the third lies between.
ENDS = [
    ({"p"}, set("address article aside blockquote center details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()), {"table", "button"}),
    ({"li"}, {"li"}, {"ul", "ol", "menu"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
    ({"td", "th"}, {"td", "th", "tr", "tbody", "tfoot"}, {"table"}),
    ({"tr"}, {"tr", "tbody", "tfoot"}, {"table"}),
    ({"head"}, {"body"}, set()),
]

# Words in class, id and role values, by what they usually announce.
NAMES = {
    "text": "article content post entry story main body text blog news page",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs toc pagination pager tabs",
    "frame": "header footer masthead copyright legal top bottom bar topbar toolbar",
    "side": "sidebar side aside rail widget related recommended more popular trending",
    "notice": "cookie cookies consent notice banner popup modal overlay alert gdpr privacy message",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion partner affiliate",
    "talk": "comment comments reply replies discussion respond disqus thread reviews feedback",
    "form": "form search login signup subscribe subscription newsletter share sharing social follow contact",
}
KINDS = list(NAMES)
GROUP_OF = {word: i for i, words in enumerate(NAMES.values()) for word in words.split()}
TAGS = ["p", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "ul", "ol", "li", "table", "h1", "h2", "h3", "blockquote", "pre", "figure", "body"]
TAG_GROUPS = {"nav": "menu", "header": "frame", "footer": "frame", "aside": "side", "form": "form", "article": "text", "main": "text"}
ATTRIBUTE_WORD = re.compile(r"[a-z]+")
TRAINING_PAGES = 700


class Node:
    __slots__ = ("tag", "parent", "depth", "names", "children", "place", "alike", "own", "linked", "chars", "links", "nodes", "paragraphs")

    def __init__(self, tag: str, parent: int, depth: int, names: set[int]):
        self.tag, self.parent, self.depth, self.names = tag, parent, depth, names
        self.children = self.place = self.alike = self.own = self.linked = self.chars = self.links = self.paragraphs = 0
        self.nodes = 1


class PageTree(HTMLParser):
    """Block-level nodes of a page in page order, and the text blocks between their borders."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("root", -1, 0, set())]
        self.open = [0]
        self.blocks: list[tuple[int, str]] = []
        self.parts: list[str] = []
        self.unseen = self.link = 0
        self.feed(html)
        self.close()
        self._end_block()
        self._sum_up()

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.nodes[self.open[-1]].own += len(text)
            self.blocks.append((self.open[-1], text))

    def _pop_to(self, depth: int) -> None:
        self._end_block()
        for node in self.open[depth:]:
            self.unseen -= self.nodes[node].tag in UNSEEN
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            self.link = tag == "a" or self.link
            if tag == "br":
                self.parts.append(" ")
            return
        self._end_block()
        for ended, starts, borders in ENDS:
            if tag in starts:
                for depth in range(len(self.open) - 1, 0, -1):
                    held = self.nodes[self.open[depth]].tag
                    if held in borders:
                        break
                    if held in ended:
                        self._pop_to(depth)
                        break
        if tag in VOID:
            return
        words = ATTRIBUTE_WORD.findall(" ".join(v for k, v in attrs if v and k in ("class", "id", "role", "aria-label")).lower())
        parent = self.open[-1]
        self.nodes.append(Node(tag, parent, len(self.open), {GROUP_OF[w] for w in words if w in GROUP_OF}))
        self.open.append(len(self.nodes) - 1)
        self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.link = self.link and tag != "a"
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.nodes[self.open[depth]].tag == tag:
                self._pop_to(depth)
                break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.link:
                self.nodes[self.open[-1]].linked += len(data)

    def _sum_up(self) -> None:
        same: dict[tuple[int, str], int] = {}
        for n in self.nodes[1:]:
            up = self.nodes[n.parent]
            n.place, up.children = up.children, up.children + 1
            same[n.parent, n.tag] = same.get((n.parent, n.tag), 0) + 1
        for n in reversed(self.nodes):
            n.chars, n.links = n.chars + n.own, n.links + n.linked
            n.alike = same.get((n.parent, n.tag), 1)
            if n.parent >= 0:
                up = self.nodes[n.parent]
                up.chars, up.links, up.nodes = up.chars + n.chars, up.links + n.links, up.nodes + n.nodes
                up.paragraphs += n.paragraphs + (n.tag == "p")

    def features(self) -> np.ndarray:
        rows, above = [], []
        for n in self.nodes:
            up = self.nodes[max(n.parent, 0)]
            # Nearest named ancestor of each kind, as 1 for the parent and less further up.
            near = [0.7 * x for x in above[n.parent]] if rows else [0.0] * len(NAMES)
            for g in up.names:
                near[g] = 1.0
            if up.tag in TAG_GROUPS:
                near[KINDS.index(TAG_GROUPS[up.tag])] = 1.0
            above.append(near)
            tag, groups = [0] * len(TAGS), [0] * len(NAMES)
            if n.tag in TAGS:
                tag[TAGS.index(n.tag)] = 1
            for g in n.names:
                groups[g] = 1
            rows.append([
                n.depth, n.chars, n.chars / n.nodes, n.links / (n.chars + 1), n.own, n.paragraphs, n.children,
                n.place / (up.children or 1), up.children, n.alike, n.chars / (up.chars + 1), *groups, *tag, *near,
            ])
        return np.array(rows, dtype=float)


def decode(tree: PageTree, odds: np.ndarray) -> np.ndarray:
    """Which nodes to keep: the likeliest choice with no kept node below a dropped one."""
    keep, drop = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    parents = [n.parent for n in tree.nodes]
    for i in range(len(parents) - 1, 0, -1):
        keep[parents[i]] += max(keep[i], drop[i])
        drop[parents[i]] += drop[i]
    kept = np.ones(len(parents), bool)
    for i in range(1, len(parents)):
        kept[i] = kept[parents[i]] and keep[i] >= drop[i]
    return kept


def random_page(rng: random.Random) -> str:
    """A made-up page; ``data-main`` tells for each part whether it is article text."""
    words = lambda low, high: " ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))
    sentence = lambda: words(4, 90).capitalize() + "."
    pick = rng.choice

    def part(tag: str, names: str, inner: str, main: int) -> str:
        name = pick([names.split()[0], pick(names.split()), pick(names.split()) + "-" + pick(["box", "wrap", "1", "area", "list"])]) if names else ""
        label = f' {pick(["class", "id"])}="{name}"' if name and rng.random() < 0.85 else ""
        return f'<{tag}{label} data-main="{main}">{inner}</{tag}>'

    links = lambda: "<ul>" + "".join(f'<li><a href="/x">{words(1, 5)}</a></li>' for _ in range(rng.randint(2, 12))) + "</ul>"
    prose = lambda: "".join(f"<p>{sentence()}</p>" for _ in range(rng.randint(1, 4)))

    def extra(inside: bool) -> str:
        kind = pick(["menu", "side", "notice", "advert", "talk", "talk", "form"] + ([] if inside else ["frame", "frame"]))
        tag = {"menu": "nav", "side": "aside", "form": "form", "talk": "section"}.get(kind, "div") if rng.random() < 0.5 else pick(["div", "section", "div"])
        inner = {
            "menu": links, "side": lambda: f"<h3>{words(1, 3)}</h3>" + pick([links, prose])(), "notice": lambda: pick([sentence, prose])() + "<button>ok</button>",
            "advert": lambda: pick([sentence, prose, lambda: f'<a href="/y">{words(3, 12)}</a>'])(),
            "talk": lambda: f"<h3>{words(1, 2)}</h3>" + "".join(part(pick(["div", "li", "article"]), "comment reply", f"<b>{words(1, 2)}</b>" + prose(), 0) for _ in range(rng.randint(1, 6))),
            "form": lambda: f"<label>{words(1, 4)}</label><input><p>{words(3, 15)}</p><button>{words(1, 2)}</button>",
            "frame": lambda: pick([links, sentence, prose])(),
        }[kind]()
        return part(tag, NAMES[kind], inner, 0)

    def block() -> str:
        return pick([
            lambda: f"<p>{sentence()}</p>", lambda: f"<p>{sentence()}</p>", lambda: f"<p>{sentence()}<br>{sentence()}</p>", lambda: f"<p>{words(1, 4)}</p>",
            lambda: f"<h2>{words(1, 8)}</h2>", lambda: "<ul>" + "".join(f"<li>{words(1, 25)}</li>" for _ in range(rng.randint(2, 7))) + "</ul>",
            lambda: f"<blockquote><p>{sentence()}</p></blockquote>", lambda: f"<pre>{words(3, 30)}</pre>", lambda: f'<p>{sentence()} <a href="/z">{words(1, 5)}</a> {words(1, 9)}</p>',
            lambda: f"<table><tr><td>{words(1, 4)}</td><td>{words(1, 4)}</td></tr></table>", lambda: f"<figure><img><figcaption>{words(2, 12)}</figcaption></figure>",
        ])()

    inner = [f"<h1>{words(1, 14)}</h1>"] * (rng.random() < 0.9) + [block() for _ in range(rng.randint(0, pick([1, 4, 25])))]
    inner = inner or [f"<p>{sentence()}</p>"]
    for _ in range(pick([0, 0, 1, 2])):
        inner.insert(rng.randint(1, len(inner)), extra(True))
    article = part(pick(["article", "article", "div", "main", "section"]), NAMES["text"], "".join(inner), 1)
    around = [article]
    for _ in range(rng.randint(0, 6)):
        around.insert(rng.randint(0, len(around)), pick([
            lambda: extra(False), lambda: f'<nav data-main="0">{links()}</nav>', lambda: f'<footer data-main="0">{sentence()}</footer>',
            lambda: f'<header data-main="0">{pick([links, sentence])()}</header>', lambda: f'<aside data-main="0">{pick([links, prose])()}</aside>',
        ])())
    page = "".join(around)
    for _ in range(rng.randint(0, 2)):
        page = f'<div{pick(["", " class=wrapper", " id=page", " class=container"])}>{page}</div>'
    return f"<html><head><title>{words(1, 5)}</title></head><body>{page}</body></html>"


class _LabelledTree(PageTree):
    """A made-up page with the answer for every node, inherited from the nearest labelled part."""

    def __init__(self, html: str):
        self.answers = [1]
        super().__init__(html)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        before = len(self.nodes)
        super().handle_starttag(tag, attrs)
        if len(self.nodes) > before:
            inherited = self.answers[self.nodes[-1].parent]
            self.answers.append(int(dict(attrs).get("data-main", inherited)))


def train_page_trees(pages: int = TRAINING_PAGES, seed: int = 5) -> BoostedTrees:
    """Trees fitted on ``pages`` made-up pages."""
    rng = random.Random(seed)
    trees = [_LabelledTree(random_page(rng)) for _ in range(pages)]
    return BoostedTrees().fit(np.concatenate([t.features() for t in trees]), np.concatenate([t.answers for t in trees]).astype(float))


def main_text(html: str | None, model: BoostedTrees) -> str:
    """The article's text blocks, joined by an empty line."""
    return main_texts([html], model)[0]


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """``main_text`` of many pages, with one pass of the trees over all their nodes."""
    parsed = [PageTree(html or "") for html in pages]
    if not parsed:
        return []
    odds = model.margin(np.concatenate([t.features() for t in parsed]))
    texts, at = [], 0
    for tree in parsed:
        kept = decode(tree, odds[at : at + len(tree.nodes)])
        at += len(tree.nodes)
        texts.append("\n\n".join(text for node, text in tree.blocks if kept[node]))
    return texts


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each in ``into``; an existing column of that name is replaced."""
    model = train_page_trees()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([text for at in range(0, len(batch), 200) for text in main_texts(batch.iloc[at : at + 200].tolist(), model)], dtype=object)

    return pages.withColumn(into, extract(F.col(html)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
