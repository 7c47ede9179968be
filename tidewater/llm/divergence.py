"""How far the wording of each source of a language lies from its other sources, and which terms set it apart.

Counts are shuffled with a 64-bit digest in place of each term, packed by language
and range of digests. The text of the terms is stored aside and aggregated once, as
the least and the greatest term of each digest: where the two differ, the digest
stands for several terms, and the count is made again with digests of their own for
these. Only terms that are returned get their text back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewater.llm.common import stored
from tidewater.sources.tables import read_table

MIN_DOCUMENTS = 3
TOP_TERMS = 200
#: Documents for each range of digests, so that the counts of a range fit a task.
RANGE_DOCUMENTS = 5000
#: Terms a task reads before it sends its counts, and shares it compares at a time.
HELD_TERMS, BLOCK_SHARES = 2_000_000, 1 << 18
#: a-z for A-Z, a space for all other ASCII but letters.
_LETTERS = bytes(c | 32 if chr(c).isalpha() else 32 for c in range(128)) + bytes(range(128, 256))
_COUNTS = "term array<int>, source array<int>, n array<bigint>"
_SENT = f"lang string, range bigint, sources array<string>, digests array<bigint>, terms array<string>, docs array<int>, {_COUNTS}"
_KEPT = f"lang string, sources array<string>, totals array<bigint>, digests array<bigint>, {_COUNTS}"


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and any signs beyond ASCII, as UTF-8; A-Z are taken for a-z."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def term_digest(term: bytes, seed: int = 0) -> int:
    """64-bit digest of a term, signed as Spark's bigint."""
    return ((xxh64_intdigest(term, seed) + (1 << 63)) % (1 << 64)) - (1 << 63)


def _numbers() -> dict:
    """A dict that gives each new key the next number."""
    class Numbers(dict):
        def __missing__(self, key):
            self[key] = n = len(self)
            return n
    return Numbers()


def _packed(groups: dict, names: dict, held: list[np.ndarray], digest: Callable[[bytes], int], ranges: int) -> Iterator[tuple]:
    """The counts held by a task, one row for each language and range of digests."""
    key, docs = np.unique(np.concatenate([np.unique(k) for k in held]), return_counts=True)
    n = np.unique(np.concatenate(held), return_counts=True)[1]
    group, term = key >> 32, key & 0xFFFFFFFF
    words, digests = list(names), np.fromiter(map(digest, names), np.int64, len(names))
    langs = _numbers()
    lang = np.array([langs[g[0]] for g in groups])[group]
    part = (digests.view(np.uint64) % np.uint64(ranges)).astype(np.int64)[term]
    order = np.lexsort((term, part, lang))
    cuts = np.flatnonzero(np.diff(lang[order] * ranges + part[order])) + 1
    sources, lang_names = [g[1] for g in groups], list(langs)
    for at in np.split(order, cuts):
        own, own_term = np.unique(term[at], return_inverse=True)
        used, own_source = np.unique(group[at], return_inverse=True)
        yield (lang_names[lang[at[0]]], part[at[0]], [sources[g] for g in used], digests[own],
               [words[t].decode("utf-8", "surrogatepass") for t in own], docs[at], own_term, own_source, n[at])


def count_terms(docs: DataFrame, digest: Callable[[bytes], int], ranges: int) -> DataFrame:
    """Occurrences ``n`` of each term in each source and the documents ``docs`` that have it, as counted by each task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups, names, held, size = _numbers(), _numbers(), [], 0
        columns = [c.split()[0] for c in _SENT.split(", ")]
        for pdf in batches:
            for lang, source, text in zip(pdf["lang"], pdf["source"], pdf["text"]):
                if found := terms(text):
                    held.append(np.fromiter(map(names.__getitem__, found), np.int64, len(found)) + (groups[lang, source] << 32))
                    size += len(found)
                if size >= HELD_TERMS:
                    yield pd.DataFrame(_packed(groups, names, held, digest, ranges), columns=columns)
                    groups, names, held, size = _numbers(), _numbers(), [], 0
        if held:
            yield pd.DataFrame(_packed(groups, names, held, digest, ranges), columns=columns)

    return docs.select("lang", "source", "text").mapInPandas(run, _SENT)


def _kept_terms(min_documents: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Adds up the counts of one language and range, and keeps terms of at least ``min_documents`` documents."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        names = _numbers()
        source = np.concatenate([np.array([names[s] for s in x])[i] for x, i in zip(pdf["sources"], pdf["source"])])
        digests, term = np.unique(np.concatenate([x[i] for x, i in zip(pdf["digests"], pdf["term"])]), return_inverse=True)
        docs = np.bincount(term, np.concatenate(pdf["docs"].to_list()), len(digests))
        cells, cell = np.unique(term * len(names) + source, return_inverse=True)
        n = np.zeros(len(cells), np.int64)
        np.add.at(n, cell, np.concatenate(pdf["n"].to_list()))
        keep = docs >= min_documents
        here = keep[cells // len(names)]
        term, source, n = (np.cumsum(keep) - 1)[cells // len(names)][here], (cells % len(names))[here], n[here]
        totals = np.zeros(len(names), np.int64)
        np.add.at(totals, source, n)
        return pd.DataFrame([(pdf["lang"][0], list(names), totals, digests[keep], term, source, n)],
                            columns=[c.split()[0] for c in _KEPT.split(", ")])

    return run


def share(count: np.ndarray, below: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 1) / below) by long division, exact for ``below`` up to 9 * 10^15."""
    rest, out = count + 1, 0
    for _ in range(3):
        out, rest = out * 1000 + rest * 1000 // below, rest * 1000 % below
    return out + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / q)"""
    return (p - q) ** 2 // q


def _compared(top: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Parts of the distance between sources, and for each source the terms that may be among its ``top`` ones."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs: dict[str, tuple[list, np.ndarray]] = {}
        for pdf in batches:
            for r in pdf.itertuples():
                names, size = list(r.all_sources), len(r.all_sources)
                below, lang_below = r.all_totals + r.size, r.all_totals.sum() + r.size
                total = pairs.setdefault(r.lang, (names, np.zeros((size, size), np.int64)))[1]
                place = {s: i for i, s in enumerate(names)}
                source = np.array([place[s] for s in r.sources], np.int64)[r.source]
                step = max(1, BLOCK_SHARES // size)
                ahead = []
                for start in range(0, len(r.digests), step):
                    a, b = np.searchsorted(r.term, [start, start + step])
                    n = np.zeros((min(step, len(r.digests) - start), size), np.int64)
                    n[r.term[a:b] - start, source[a:b]] = r.n[a:b]
                    p, q = share(n, below), share(n.sum(1, keepdims=True), lang_below)
                    for i in range(size):
                        total[i] += distance(p[:, i:i + 1], p).sum(0)
                    t, s = np.nonzero((n > 0) & (p > q))
                    ahead.append(np.stack([s, distance(p[t, s], q[t, 0]), r.digests[start + t]]))
                s, value, digest = np.concatenate(ahead, 1)
                order = np.lexsort((-value, s))
                s, value, digest = s[order], value[order], digest[order]
                last = np.minimum(np.searchsorted(s, s) + top, np.searchsorted(s, s, "right")) - 1
                own = value >= value[last]  # with all that tie with the last one
                yield pd.DataFrame({"lang": r.lang, "source": np.array(names, object)[s[own]], "item": None, "digest": digest[own], "value": value[own]})
        for lang, (names, total) in pairs.items():
            for i, name in enumerate(names):
                yield pd.DataFrame({"lang": lang, "source": name, "item": names, "digest": None, "value": total[i]})

    return run


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS,
                  digest: Callable[[bytes], int] = term_digest) -> DataFrame:
    """Compare the term shares of all sources of ``docs`` (lang, source, text) within their language.

    Terms in fewer than ``min_documents`` documents of a language don't count. Shares
    are smoothed by one occurrence. Part ``pair`` has the distance of a source to
    each other one (``item``); part ``term`` the ``top`` terms that a source uses
    more than its language does. Returns (lang, source, part, item, value, rank);
    equal values are ranked by item. Null lang, source and text count as empty;
    repeated rows are documents of their own; other columns are not read. A source
    without terms still has its pairs. No rows give no rows. A task holds one
    number for each pair of sources of a language, as many as are returned.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    ranges, own, names = 1 + docs.count() // RANGE_DOCUMENTS, {}, None
    while names is None or own:
        sent = stored(count_terms(docs, digest, ranges), "term-counts")
        names = stored(sent.select(F.explode(F.arrays_zip("digests", "terms")).alias("t")).groupBy(F.col("t.digests").alias("digest")).agg(
            F.min("t.terms").alias("term"), F.max("t.terms").alias("last")), "term-names")
        # About one pair of terms in 2^64 shares a digest, so hardly any term is collected here.
        shared = sent.select(F.explode(F.arrays_zip("digests", "terms")).alias("t")).select("t.*").join(
            names.where("term < last").select(F.col("digest").alias("digests")), "digests").select("terms").distinct()
        own = {r[0].encode("utf-8", "surrogatepass"): len(own) for r in shared.collect()}
        digest = _split(digest, own)

    kept = stored(sent.drop("terms").groupBy("lang", "range").applyInPandas(_kept_terms(min_documents), _KEPT), "kept-terms")
    totals = kept.select("lang", F.explode(F.arrays_zip("sources", "totals")).alias("s")).groupBy("lang", F.col("s.sources").alias("source")).agg(
        F.sum("s.totals").alias("total"))
    sources = docs.select("lang", "source").distinct()
    groups = sources.join(totals, ["lang", "source"], "left").groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("s"))
    langs = groups.join(kept.groupBy("lang").agg(F.sum(F.size("digests")).alias("size")), "lang").select(
        "lang", F.col("s.source").alias("all_sources"), F.col("s.total").alias("all_totals"), "size")
    found = stored(kept.drop("totals").where(F.size("digests") > 0).join(stored(langs, "sources"), "lang").mapInPandas(
        _compared(top), "lang string, source string, item string, digest bigint, value bigint"), "compared")

    pairs = sources.join(sources.withColumnRenamed("source", "item"), "lang").where("source <> item").withColumn("value", F.lit(0).cast("bigint"))
    pairs = pairs.unionByName(found.where("item <> source").drop("digest")).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    ahead = found.where("digest IS NOT NULL").drop("item").withColumn("at", F.rank().over(best)).where(F.col("at") <= top)
    named = ahead.join(names.select("digest", F.col("term").alias("item")), "digest")
    return _ranked(pairs, "pair").unionByName(_ranked(named, "term").where(F.col("rank") <= top))


def _split(digest: Callable[[bytes], int], own: dict[bytes, int]) -> Callable[[bytes], int]:
    """``digest``, but with a new seed for the terms in ``own``."""
    return (lambda t: term_digest(t, 1 + own[t]) if t in own else digest(t)) if own else digest


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances and telling terms of all sources of the table ``documents``."""
    return audit_sources(read_table(spark, data_dir, "documents"))
