"""Main text of web pages, chosen by boosted trees over the nodes of the page.

Every block element, and every inline one with a class, id or role, gets a score from gradient-boosted trees: how likely it is
kept if its parent is, judged by tag, attribute words, depth, text and link
density of the subtree, and its siblings. A node can only be kept with all its
ancestors, so the best consistent choice is computed from the leaves up; a menu
inside an article, or an article inside a menu, can't contradict its parent.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

BLOCK_TAGS = ("address article aside blockquote body button dd details dialog div dl dt fieldset figcaption figure footer form "
              "h1 h2 h3 h4 h5 h6 head header hr html iframe label legend li main menu nav ol option p pre section select summary "
              "table tbody td textarea tfoot th thead title tr ul").split()
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW_TAGS = ("script", "style", "template", "noscript", "svg")
#: What an opening tag closes when it is still open.
CLOSES = {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"), "td": ("td", "th", "p"),
          "th": ("td", "th", "p"), "option": ("option",), "body": ("head", "title")}
#: Words in class, id and role that tell what an element is for.
ATTRIBUTE_WORDS = ("ad ads adsbygoogle advert advertisement article banner body breadcrumb comment comments consent content contentinfo cookie "
                   "copyright entry footer form header login main menu meta modal nav navbar navigation newsletter notice popup post "
                   "promo related reply search share sidebar social sponsored story subscribe text toolbar widget").split()
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)>|<[!?][^>]*>",
                  re.S)
_ATTRIBUTE = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Stands for the tag of every inline element.
INLINE = "*"
_FEATURE = {name: i for i, name in enumerate([*BLOCK_TAGS, INLINE, *(f".{w}" for w in ATTRIBUTE_WORDS)])}
N_FEATURES = len(_FEATURE) + 14

TRAINING_PAGES, ROUNDS, DEPTH, RATE = 600, 60, 3, 0.4


class Node(NamedTuple):
    tag: str
    words: frozenset[str]
    parent: int
    depth: int


def attribute_words(attributes: str) -> frozenset[str]:
    """The words in class, id and role."""
    return frozenset(w for a in _ATTRIBUTE.findall(attributes) for w in re.split(r"[^a-z]+", a.lower()) if w)


def parse(page: str) -> tuple[list[Node], list[tuple[int, int, str, bool]]]:
    """Elements in page order, and pieces of text as (node, block number, raw text, inside a link).

    Elements are blocks, and inline ones that a class, id or role tells apart. Text
    pieces with one block number stand on one line. Missing end tags are
    supplied; an element left open ends with its parent. As in browsers, the body
    opens with the first text or block outside the head if its tag is missing, and
    what follows its end tag still belongs to it.
    """
    nodes, pieces = [Node("html", frozenset(), -1, 0)], []
    stack, block, links, at = [0], 0, 0, 0
    inline: list[tuple[str, int, bool]] = []  # open inline elements: tag, length of the stack before, whether a node

    def open_node(tag: str, words: frozenset[str]) -> None:
        nodes.append(Node(tag, words, stack[-1], len(stack)))
        stack.append(len(nodes) - 1)

    def close_to(length: int) -> None:
        del stack[length:]
        while inline and inline[-1][1] + inline[-1][2] > length:
            inline.pop()

    def open_body() -> None:
        if nodes[stack[-1]].tag in ("html", "head"):
            nodes.append(Node("body", frozenset(), 0, 1))
            stack[1:] = [len(nodes) - 1]
            inline.clear()

    while at < len(page):
        m = _TAG.search(page, at)
        if (end := m.start() if m else len(page)) > at:
            if not page[at:end].isspace():
                open_body()
            pieces.append((stack[-1], block, page[at:end], links > 0))
        if not m:
            break
        at = m.end()
        name = (m[2] or m[5] or "").lower()
        closing, attributes = m[1] or m[4], m[3] or m[6] or ""
        if not name:
            continue
        if name in RAW_TAGS:
            if not closing and not attributes.endswith("/"):
                end_tag = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = end_tag.end() if end_tag else len(page)
        elif name == "br":
            pieces.append((stack[-1], block, " ", False))
        elif name not in _FEATURE:
            if name == "a":
                links = 0 if closing else 1
            if closing:
                i = next((i for i in range(len(inline) - 1, -1, -1) if inline[i][0] == name), None)
                if i is not None:
                    length = next((length for _, length, is_node in inline[i:] if is_node), len(stack))
                    del inline[i:]
                    close_to(length)
            elif name not in VOID_TAGS and not attributes.endswith("/"):
                words = attribute_words(attributes)
                if words:
                    open_body()
                inline.append((name, len(stack), bool(words)))
                if words:
                    open_node(INLINE, words)
        else:
            block += 1
            if closing:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if nodes[stack[i]].tag == name), None)
                if depth:
                    close_to(depth + (name == "body"))
            elif name not in VOID_TAGS and name != "html" and not (name == "body" and any(nodes[i].tag == "body" for i in stack)):
                if name not in ("head", "title", "body"):
                    open_body()
                # A paragraph ends where another block starts, with the inline elements in it.
                while nodes[stack[above := next(i for i in range(len(stack) - 1, -1, -1) if nodes[stack[i]].tag != INLINE)]].tag in CLOSES.get(name, ("p",)):
                    close_to(above)
                open_node(name, attribute_words(attributes))
    return nodes, pieces


def node_features(nodes: list[Node], pieces: list[tuple[int, int, str, bool]]) -> np.ndarray:
    """One row of yes-or-no features for each node."""
    n = len(nodes)
    text, linked, children = [0] * n, [0] * n, [0] * n
    inside = [int(node.tag != INLINE) for node in nodes]
    for node, _, s, link in pieces:
        size = len(s.strip())
        text[node] += size
        linked[node] += size * link
    same: dict[tuple[int, str], int] = {}
    for i in range(n - 1, 0, -1):
        up = nodes[i].parent
        text[up] += text[i]
        linked[up] += linked[i]
        inside[up] += inside[i]
        children[up] += nodes[i].tag != INLINE
        same[up, nodes[i].tag] = same.get((up, nodes[i].tag), 0) + 1
    out = np.zeros((n, N_FEATURES), np.uint8)
    base = len(_FEATURE)
    for i, node in enumerate(nodes):
        row = out[i]
        row[_FEATURE[node.tag]] = 1
        for w in node.words:
            if (k := _FEATURE.get("." + w)) is not None:
                row[k] = 1
        density, links, siblings = text[i] / max(inside[i], 1), linked[i] / max(text[i], 1), same.get((node.parent, node.tag), 1)
        row[base:] = (links > 0.3, links > 0.7, density > 10, density > 40, density > 120, text[i] > 0, text[i] > 100, text[i] > 500,
                      node.depth > 2, node.depth > 4, node.depth > 7, siblings > 1, siblings > 4, children[i] > 3)
    return out


def fit_trees(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Boost trees of a fixed depth on yes-or-no features: split features and leaf values of each tree."""
    splits, leaves = np.zeros((ROUNDS, 2**DEPTH - 1), np.int64), np.zeros((ROUNDS, 2**DEPTH))
    score, x_float = np.zeros(len(y)), x.astype(np.float64)
    for t in range(ROUNDS):
        p = 1 / (1 + np.exp(-score))
        g, h, at = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for node in range(2**DEPTH - 1):
            rows = at == node
            gain = lambda a, b: a**2 / (b + 1)
            on_g, on_h = g[rows] @ x_float[rows], h[rows] @ x_float[rows]
            all_g, all_h = g[rows].sum(), h[rows].sum()
            splits[t, node] = np.argmax(gain(on_g, on_h) + gain(all_g - on_g, all_h - on_h))
            at[rows] = 2 * node + 1 + x[rows, splits[t, node]]
        leaf = at - (2**DEPTH - 1)
        leaves[t] = RATE * np.bincount(leaf, g, 2**DEPTH) / (np.bincount(leaf, h, 2**DEPTH) + 1)
        score += leaves[t][leaf]
    return splits, leaves


def tree_scores(trees: tuple[np.ndarray, np.ndarray], x: np.ndarray) -> np.ndarray:
    score = np.zeros(len(x))
    for split, leaf in zip(*trees):
        at = np.zeros(len(x), np.int64)
        for _ in range(DEPTH):
            at = 2 * at + 1 + x[np.arange(len(x)), split[at]]
        score += leaf[at - (2**DEPTH - 1)]
    return score


def kept_nodes(nodes: list[Node], score: np.ndarray) -> list[bool]:
    """The likeliest choice in which every kept node's parent is kept.

    A score is the log-odds of keeping a node whose parent is kept, so what lies
    below a dropped node adds nothing to either side. Inline elements have no say in
    whether their block is kept, and the body always is.
    """
    keep_log, drop_log = (-np.logaddexp(0, -score)).tolist(), (-np.logaddexp(0, score)).tolist()
    for i in range(len(nodes) - 1, 0, -1):
        if nodes[i].tag == "body":
            drop_log[i] = -np.inf
        elif nodes[i].tag != INLINE:
            keep_log[nodes[i].parent] += max(keep_log[i], drop_log[i])
    keep = [True] * len(nodes)  # the page itself
    for i in range(1, len(nodes)):
        keep[i] = keep_log[i] > drop_log[i] and keep[nodes[i].parent]
    return keep


def _labelled_page(rng: random.Random) -> str:
    """A made-up page; elements that hold main text or parts of it carry the attribute ``data-keep``."""
    size = rng.choice([0.1, 0.3, 1, 1])  # some pages are short all through
    text = lambda n: " ".join("".join(rng.choices("aeionrst", k=rng.randint(1, 9))) for _ in range(rng.randint(1, max(3, round(n * size)))))
    link = lambda: f'<a href="/{text(1)}">{text(3)}</a>'
    named = lambda *names: f'{rng.choice(["class", "id"])}="{rng.choice(names)}{rng.choice(["", "", " box", "-wrap", "-1"])}"'
    menu = lambda: "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(rng.randint(2, 9))) + "</ul>"
    lines = lambda: "".join(f"<p>{text(40)}</p>" for _ in range(rng.randint(1, 3)))
    junk = {
        "nav": lambda: rng.choice([f"<nav>{menu()}</nav>", f'<div {named("menu", "navbar", "navigation", "nav", "breadcrumb", "toolbar")}>{menu()}</div>']),
        "header": lambda: rng.choice([f"<header><p>{text(8)}</p>{menu()}</header>", f'<div {named("header", "banner", "login")}>{text(9)}</div>']),
        "footer": lambda: rng.choice([f"<footer>{text(30)}</footer>", f'<div {named("footer", "copyright", "contentinfo")}>{text(30)}</div>']),
        "side": lambda: rng.choice([f"<aside>{lines()}</aside>", f'<div {named("sidebar", "widget", "related", "promo", "newsletter", "subscribe")}>{lines()}</div>']),
        "ad": lambda: f'<div {named("ad", "ads", "advert", "advertisement", "sponsored", "banner", "promo")}>{text(40)}</div>',
        "notice": lambda: f'<{(t := rng.choice(["div", "section", "p", "dialog"]))} {named("cookie", "notice", "consent", "popup", "modal", "cookie-notice")}>{text(30)}</{t}>',
        "form": lambda: rng.choice([f"<form><label>{text(4)}</label><button>{text(2)}</button><p>{text(9)}</p></form>",
                                    f'<div {named("search", "login", "form")}><form>{text(5)}</form></div>']),
        "comments": lambda: rng.choice([f'<section {named("comments", "comment", "reply")}><h3>{text(3)}</h3>{lines()}</section>',
                                        f'<div {named("comments", "comment-list")}>' + "".join(
                                            f'<{(t := rng.choice(["div", "article", "li"]))} class="comment">{lines()}</{t}>' for _ in range(rng.randint(1, 5))) + "</div>"]),
        "share": lambda: f'<div {named("share", "social", "meta")}>{link()} {link()}</div>',
    }
    within = lambda: rng.choice([  # inline parts: adverts and share links, and others that belong to the text
        lambda: f'<{(t := rng.choice(["span", "ins", "a", "b"]))} {named("ad", "ads", "adsbygoogle", "advert", "advertisement", "sponsored", "promo")}>{text(20)}</{t}>',
        lambda: f'<span {named("share", "social", "popup", "subscribe", "newsletter")}>{rng.choice([link(), text(6)])}</span>',
        *[lambda: f'<{(t := rng.choice(["span", "a", "em", "i", "b", "code"]))} {named("text", "term", "link", "name", "story", "entry", "content", "main")} data-keep>{text(12)}</{t}>'] * 3])()
    some = lambda n: "".join(junk[k]() for k in rng.choices(list(junk), k=rng.randint(0, n)))
    k = " data-keep"
    block = lambda: rng.choice([
        f"<p{k}>{text(90)}</p>", f"<p{k}>{text(4)}</p>", f"<p{k}>{text(700)}</p>", f"<p{k}><b>{text(300)}</p>", f"<p{k}><b>{text(30)}<br>{text(20)}</p>", f"<h2{k}>{text(8)}</h2>", f"<blockquote{k}><p{k}>{text(40)}</p></blockquote>",
        f"<ul{k}>" + "".join(f"<li{k}>{text(15)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>", f"<pre{k}>{text(30)}</pre>", f"<div{k}>{text(60)}</div>",
        f"<table{k}><tr{k}><td{k}>{text(5)}</td><td{k}>{text(5)}</td></tr></table>", f"<p{k}>{text(30)} {link()} {text(20)}</p>",
        f"<p{k}>{text(30)} {within()} {text(20)}</p>", f"<p{k}>{text(60)} {within()} {text(5)} {within()} {within()}</p>", f"<li{k}>{within()} {within()} {text(9)}</li>", f"<figure{k}><figcaption{k}>{text(9)}</figcaption></figure>"])
    body = f"<h1{k}>{text(9)}</h1>" + "".join(block() + (some(1) if rng.random() < 0.15 else "") for _ in range(rng.randint(1, 9)))
    shell = rng.choice([f"<article{k}>%s</article>", f"<main{k}>%s</main>", f"<main{k}><article{k}>%s</article></main>", f"<section{k}>%s</section>",
                        f'<div {named("content", "article", "post", "entry", "story", "main", "body", "text")}{k}>%s</div>',
                        f'<div {named("content", "main")}{k}><article{k}>%s</article></div>'])
    return (f"<html><head><title>{text(9)}</title></head><body{k}>{junk['nav']() if rng.random() < 0.7 else ''}{some(3)}"
            f"{shell % (body + some(1))}{some(3)}{junk['footer']() if rng.random() < 0.7 else ''}</body></html>")


def train_page_model(pages: int = TRAINING_PAGES, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Fit the trees to ``pages`` made-up pages: to all nodes in kept parents, labelled kept or dropped."""
    rng, x, y = random.Random(seed), [], []
    for _ in range(pages):
        page = _labelled_page(rng)
        marked = re.sub(r"<([a-z0-9]+)([^>]*?) data-keep", r'<\1\2 role="keepmark"', page)
        nodes, pieces = parse(marked)
        kept = [i == 0 or "keepmark" in n.words for i, n in enumerate(nodes)]
        asked = [i for i in range(1, len(nodes)) if kept[nodes[i].parent]]
        x.append(node_features(nodes, pieces)[asked])
        y += [kept[i] for i in asked]
    return fit_trees(np.concatenate(x), np.array(y, np.float64))


def page_texts(pages: list[str | None], trees: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """The main text of each page, one line for each block; empty for null and empty pages."""
    parsed = [parse(p or "") for p in pages]
    if not parsed:
        return []
    scores = np.split(tree_scores(trees, np.concatenate([node_features(*p) for p in parsed])), np.cumsum([len(p[0]) for p in parsed])[:-1])
    out = []
    for (nodes, pieces), score in zip(parsed, scores):
        keep, blocks = kept_nodes(nodes, score), {}
        for node, block, s, _ in pieces:
            if keep[node]:
                blocks.setdefault(block, []).append(s)
        lines = [" ".join(html.unescape("".join(b)).split()) for b in blocks.values()]
        out.append("\n".join(x for x in lines if x))
    return out


def extract_main_text(pages: DataFrame, trees: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Add ``text`` and its length ``n_chars`` to every row of ``pages`` (html), replacing columns of these names."""
    texts = F.pandas_udf(lambda pages: pd.Series(page_texts(pages.tolist(), trees), dtype="object"), "string")
    return pages.withColumn("text", texts("html")).withColumn("n_chars", F.char_length("text").cast("bigint"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all stored pages."""
    return extract_main_text(read_table(spark, data_dir, "pages"), train_page_model()).select("page_id", "url", "text", "n_chars")
