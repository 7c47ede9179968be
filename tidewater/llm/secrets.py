"""Secrets in texts: fixed patterns, and random-looking strings told by character Markov models.

Two first-order Markov models of characters, one of random strings and one of
ordinary identifiers, are fitted to labelled samples. A string, or a part of it,
whose log-likelihood is much higher under the first is reported as a secret,
beside what the fixed patterns find.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import small_batches, text_blocks
from tidewater.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: A string or a part of one is looked at from this many characters on, if it has letters.
MIN_STRING = 16
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % MIN_STRING)
SEPARATORS = "+/_=-"
_IDENTIFIER = re.compile(r"[A-Za-z0-9+/_=-]{3,}")
#: Log-likelihood ratio from which a string is a secret: random is e^12 times as likely.
MIN_RATIO = 12.0
#: Made random strings that their model is fitted to.
TRAINING_STRINGS = 6000
#: Characters of text whose strings are held at a time while they are counted.
COUNTED_CHARS = 300_000


def _codes(strings: list[str]) -> np.ndarray:
    """Alphabet positions of all strings, each led by the start sign."""
    table = np.full(256, len(ALPHABET), np.int64)
    table[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(len(ALPHABET))
    return table[np.frombuffer(("\n" + "\n".join(strings)).encode("ascii", "replace"), np.uint8)]


def pair_counts(strings: list[str]) -> np.ndarray:
    """How often each character follows each other one, or the start, in ``strings``; the end counts as the next start."""
    size = len(ALPHABET) + 1
    codes = _codes([*strings, ""] if strings else [])
    return np.bincount(codes[:-1] * size + codes[1:], minlength=size * size).reshape(size, size)


def log_ratio(random_counts: np.ndarray, ordinary_counts: np.ndarray) -> np.ndarray:
    """Per character pair, the log of how much likelier random strings have it.

    A tenth of each model is an even spread, so a pair that the samples lack says little on its own.
    """
    a, b = (np.log(0.9 * (c + 1e-9) / (c + 1e-9).sum(1, keepdims=True) + 0.1 / len(c)) for c in (random_counts, ordinary_counts))
    return a - b


def random_strings(n: int, seed: int = 7) -> list[str]:
    """Random strings over the alphabets that keys are written in: hexadecimal, capitals, letters and digits, base64."""
    rng = random.Random(seed)
    kinds = ["0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", ALPHABET[:62], ALPHABET[:64], ALPHABET[:62] + "_-"]
    return ["".join(rng.choices(kinds[i % len(kinds)], k=rng.randint(16, 64))) for i in range(n)]


def compound_names(names: list[str]) -> Iterator[str]:
    """Identifiers as programs have them, made of every three successive words of a text."""
    for i, (a, b, c) in enumerate(zip(names[::3], names[1::3], names[2::3])):
        yield (f"{a}_{b}_{c}_{i % 100}".lower(), f"{a.title()}{b.title()}{c.title()}{i % 10}", f"{a}-{b}/{c}-{i % 3000}".lower())[i % 3]


def ordinary_counts(docs: DataFrame) -> np.ndarray:
    """Character pairs in the ordinary strings of all documents: all that no fixed pattern matches."""
    size = len(ALPHABET) + 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size * size, np.int64)
        for pdf in batches:
            for block in text_blocks(pdf["text"].tolist(), COUNTED_CHARS):
                found = [_IDENTIFIER.findall(_HEX.sub(" ", _ACCESS.sub(" ", _ASSIGN.sub(" ", t or "")))) for t in block]
                total += pair_counts([s for names in found for s in chain(names, compound_names(names))]).ravel()
        yield pd.DataFrame({"pair": np.flatnonzero(total), "n": total[total > 0]})

    # One number for each pair of characters comes to Spark's driver.
    with small_batches(docs.sparkSession):
        sums = docs.select("text").mapInPandas(run, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size * size, np.int64)
    counts[sums["pair"]] = sums["n"]
    return counts.reshape(size, size)


def random_parts(s: str, ratio: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of what looks random in ``s``: the whole, or else its likeliest parts up to the next separators.

    Ordinary words joined to a key, as in a path, so can't outweigh it.
    """
    codes = _codes([s])
    score = ratio[codes[:-1], codes[1:]]
    if score.sum() >= MIN_RATIO:
        return [(0, len(s))]
    found, todo = [], [(0, len(s))]
    while todo:
        low, high = todo.pop()
        if high - low < MIN_STRING:
            continue
        total = np.append(0, np.cumsum(score[low:high]))
        rise = total - np.minimum.accumulate(total)
        end = int(rise.argmax())
        if rise[end] < MIN_RATIO:
            continue
        start, end = low + int(total[:end].argmin()), low + end
        while start > low and s[start - 1] not in SEPARATORS:
            start -= 1
        while end < high and s[end] not in SEPARATORS:
            end += 1
        if end - start >= MIN_STRING and re.search("[A-Za-z]", s[start:end]):
            found.append((start, end))
        todo += [(low, start), (end, high)]
    return found


def find_secrets(text: str | None, ratio: np.ndarray) -> list[tuple[int, int, int, int]]:
    """All secrets of a text as (start, kind's place in KINDS, end, start of the secret value), sorted."""
    text = text or ""
    found = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS) or not lower.isascii():
        found += [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text)]
    strings = []
    for m in _STRING.finditer(text):  # a long hexadecimal number is part of such a string
        s, at = m.group(), m.start()
        found += [(at + h.start(), 2, at + h.end(), at + h.start()) for h in _HEX.finditer(s)]
        strings.append((at, m.end()))
    fixed, passed = sorted((a, b) for a, _, b, _ in found), 0
    for at, stop in strings:  # what the fixed patterns leave of each string; both lists are in order
        while passed < len(fixed) and fixed[passed][1] <= at:
            passed += 1
        inside = fixed[passed:bisect_left(fixed, (stop,))]
        for a, b in [*((a, b) for a, b in inside if at < b), (stop, stop)]:
            if a - at >= MIN_STRING and re.search("[A-Za-z]", text[at:a]):
                found += [(at + x, 3, at + y, at + x) for x, y in random_parts(text[at:a], ratio)]
            at = max(at, b)
    return sorted(found)


def _spans(found: list[tuple[int, int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b, _ in found)


def scan_secrets(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """Find the secrets in every row of ``docs`` (doc_id, text).

    Returns doc_id, the number of each kind, ``base_sha256`` over the spans of the
    fixed patterns, and ``spans`` (kind:start:end in characters, end exclusive).
    Null and empty texts have none; repeated rows are scanned alike.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for doc_id, text in zip(pdf["doc_id"], pdf["text"]):
                found = find_secrets(text, ratio)
                kinds = [k for _, k, _, _ in found]
                base = _spans([f for f in found if f[1] < 3])
                rows.append((doc_id, *map(kinds.count, range(4)), hashlib.sha256(base.encode()).hexdigest(), _spans(found)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        run, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, n_random bigint, base_sha256 string, spans string")


def mask_secrets(docs: DataFrame, ratio: np.ndarray, mask: str = "[secret]") -> DataFrame:
    """Replace each secret value in ``text`` by ``mask``; null texts stay null and other columns pass through."""

    def masked(text: str | None) -> str | None:
        at, out = 0, []
        for _, _, end, start in sorted(find_secrets(text, ratio), key=lambda f: f[3]):
            if end > at:
                out += [text[at:start], mask] if start >= at else []
                at = end
        return "".join(out) + text[at:] if out else text

    mask_all = F.pandas_udf(lambda texts: texts.map(masked, na_action="ignore"), "string")
    return docs.withColumn("text", mask_all("text"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents, the ordinary strings learned from the documents themselves."""
    docs = read_table(spark, data_dir, "documents")
    return scan_secrets(docs, log_ratio(pair_counts(random_strings(TRAINING_STRINGS)), ordinary_counts(docs)))
