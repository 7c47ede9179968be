"""Line-first cleaning of documents by quality rules.

Every line is judged on its own by rules on punctuation, navigation and
boilerplate. Failing lines are removed; a document that loses too much of its
text that way is rejected whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import words
from tidewater.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: A document is rejected if failing lines hold more than this share of its word characters.
MAX_LOST_SHARE = 0.5

#: Punctuation rules: a share of a line's words at most.
MAX_SYMBOL_WORDS = 0.3
MAX_SHOUTED_WORDS = 0.5
#: Repetition: so many of a line's words may equal the word before them.
MAX_STUTTERED_WORDS = 0.4
#: Navigation rules: a separator stands between menu entries; a menu has so many at least, for each word.
SEPARATORS = re.compile(r"(?:^|\s)[|>»•·/](?=\s|$)")
MAX_SEPARATORS_PER_WORD = 0.2
#: Boilerplate: short lines that hold one of these phrases and little else.
BOILERPLATE = re.compile(
    r"accept (?:all )?cookies|all rights reserved|click here|enable javascript|log ?in to continue|privacy policy"
    r"|read more|share (?:this|on)|sign up|skip to (?:main )?content|subscribe (?:now|to)|terms of (?:use|service)", re.I)
BOILERPLATE_WORDS = 12
_SYMBOL_WORD = re.compile(r"[#*$%&<>]{2}|[!?]{2}")


def repeated_words(tokens: list[bytes], size: int = REPEAT_WORDS) -> int:
    """How many words lie in a window of ``size`` words that is found twice or more in the text."""
    n = len(tokens) - size + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(t, len(number)) for t in tokens), np.int64, len(tokens))
    span = 1
    while span < size:  # number the windows of doubled length by their two halves
        step = min(span, size - span)
        ids = np.unique(ids[:-step] * len(tokens) + ids[step:], return_inverse=True)[1]
        span += step
    found = np.flatnonzero(np.bincount(ids)[ids] > 1)
    change = np.zeros(len(tokens) + 1, np.int64)
    np.add.at(change, found, 1)
    np.add.at(change, found + size, -1)
    return int(np.count_nonzero(np.cumsum(change)[:-1]))


def line_fails(line: str) -> str | None:
    """The rule that a line breaks: ``punctuation``, ``repetition``, ``navigation`` or ``boilerplate``; None if it is fine."""
    tokens = line.split()
    n = len(tokens)
    if not n:
        return None
    if (any(c in line for c in "#*$%&<>!?") and sum(map(bool, map(_SYMBOL_WORD.search, tokens))) > MAX_SYMBOL_WORDS * n):
        return "punctuation"
    if n > 2 and line.isupper() and sum(len(t) > 1 for t in tokens) > MAX_SHOUTED_WORDS * n:
        return "punctuation"
    if n > 4 and sum(map(eq, tokens, tokens[1:])) > MAX_STUTTERED_WORDS * n:
        return "repetition"
    if any(c in line for c in "|>»•·/") and len(SEPARATORS.findall(line)) > MAX_SEPARATORS_PER_WORD * n:
        return "navigation"
    if n <= BOILERPLATE_WORDS and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def judge(text: str | None) -> tuple:
    """Counts and verdict for one text; see ``clean_documents``."""
    text = text or ""
    tokens = words(text)
    n_words = len(tokens)
    word_chars = len(text) - sum(text.count(c) for c in " \t\n\v\f\r")
    n_symbols = sum(text.count(c) for c in SYMBOLS)
    seen: set[str] = set()
    n_dup, lost, good = 0, 0, []
    for line in text.split("\n"):
        if not line.strip(" \t\v\f\r"):
            good.append(line)
            continue
        n_dup += line in seen
        seen.add(line)
        if line_fails(line):
            lost += len(line) - sum(line.count(c) for c in " \t\v\f\r")
        else:
            good.append(line)
    n_repeat = repeated_words(tokens)
    failed = n_words < MIN_WORDS or 100 * n_repeat > MAX_REPEATED_PERCENT * n_words
    kept = not failed and lost <= MAX_LOST_SHARE * word_chars
    return n_words, word_chars, n_symbols, n_dup, n_repeat, failed, kept, lost, "\n".join(good)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars"]


def clean_documents(docs: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text) and give its text without the failing lines.

    Returns doc_id, the counts of the original text, ``base_failed`` (too few
    words or too many repeated ones), ``kept``, ``lost_chars`` (word characters in
    failing lines) and ``clean_text``. A null text counts as empty and is not kept.
    Repeated rows are judged alike; an empty table gives an empty table.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = pd.DataFrame([judge(t) for t in pdf["text"]], columns=[*COUNTS, "clean_text"])
            out.insert(0, "doc_id", pdf["doc_id"])
            yield out

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        run, "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
             "n_repeat_words bigint, base_failed boolean, kept boolean, lost_chars bigint, clean_text string")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and rule verdicts of all documents, without the cleaned texts."""
    return clean_documents(read_table(spark, data_dir, "documents")).drop("clean_text")
