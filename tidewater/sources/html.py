"""Listing extraction from stored HTML pages.

Cards are nested (a description must be the direct child of its box, and a
decoy description may sit deeper in the same box), which regular expressions
cannot express, so list pages go through a small event parser run per Arrow
batch with ``mapInPandas``; Spark partitions the pages and every page is parsed
whole. Flat lookups (one attribute of one element) stay as ``regexp_extract``.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CARD_SCHEMA = ("page_id bigint, place_id bigint, position int, title string, score_text string, "
               "href string, desc string")
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class _CardParser(HTMLParser):
    """Collects hotel cards: title, score, link and the box's direct-child description."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, set[str]]] = []
        self.cards: list[dict] = []
        self.card_depth: int | None = None
        self.capture: list | None = None
        self.capture_depth: int | None = None

    def _classes(self, attrs) -> set[str]:
        for k, v in attrs:
            if k == "class" and v:
                return set(v.split())
        return set()

    def handle_starttag(self, tag, attrs):
        classes = self._classes(attrs)
        parent = self.stack[-1] if self.stack else ("", set())
        if tag in _VOID:
            return
        self.stack.append((tag, classes))
        depth = len(self.stack)
        if tag == "div" and "hc-card" in classes:
            self.card_depth = depth
            self.cards.append({"title": None, "score": None, "href": None, "desc": None})
            return
        if self.card_depth is None:
            return
        card = self.cards[-1]
        if tag == "div" and "hc-title" in classes and card["title"] is None:
            self._start_capture("title", depth)
        elif tag == "div" and "hc-score" in classes and card["score"] is None:
            self._start_capture("score", depth)
        elif tag == "a" and "hc-link" in classes and card["href"] is None:
            card["href"] = dict(attrs).get("href")
        elif (tag == "div" and "hc-desc" in classes and parent[0] == "div" and "hc-desc-box" in parent[1]
              and card["desc"] is None):
            self._start_capture("desc", depth)

    def _start_capture(self, field: str, depth: int) -> None:
        self.capture = [field, []]
        self.capture_depth = depth

    def handle_endtag(self, tag):
        if tag in _VOID:
            return
        # close up to the matching open tag; an end tag with no open match is ignored
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                while len(self.stack) > i:
                    self._pop()
                return

    def _pop(self) -> None:
        depth = len(self.stack)
        if self.capture is not None and self.capture_depth == depth:
            field, parts = self.capture
            self.cards[-1][field] = "".join(parts).strip()
            self.capture = None
            self.capture_depth = None
        if self.card_depth == depth:
            self.card_depth = None
        self.stack.pop()

    def handle_data(self, data):
        if self.capture is not None:
            self.capture[1].append(data)

    def close(self):
        super().close()
        while self.stack:
            self._pop()


def parse_cards(html: str) -> list[dict]:
    """Cards of one list page, in document order."""
    parser = _CardParser()
    parser.feed(html or "")
    parser.close()
    return parser.cards


def _cards_batches(batches):
    for pdf in batches:
        rows = []
        for page_id, place_id, html in zip(pdf["page_id"], pdf["place_id"], pdf["html"]):
            for pos, card in enumerate(parse_cards(html)):
                rows.append((page_id, place_id, pos, card["title"], card["score"], card["href"], card["desc"]))
        yield pd.DataFrame(rows, columns=["page_id", "place_id", "position", "title", "score_text", "href", "desc"])


def extract_cards(pages: DataFrame) -> DataFrame:
    """One row per card of each page: (page_id, place_id, position, title, score_text, href, desc)."""
    return pages.select("page_id", "place_id", "html").mapInPandas(_cards_batches, CARD_SCHEMA)


def attribute_of_element(html: Column, element_id: str, attribute: str) -> Column:
    """Value of ``attribute`` on the first element whose id is ``element_id`` ('' when absent)."""
    tag = F.regexp_extract(html, r'(<[a-zA-Z][^>]*\bid\s*=\s*"' + element_id + r'"[^>]*>)', 1)
    return F.regexp_extract(tag, r'\b' + attribute + r'\s*=\s*"([^"]*)"', 1)
