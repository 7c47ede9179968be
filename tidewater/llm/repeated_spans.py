"""Word sequences that occur more than once in a corpus, found through super-k-mers.

A window is a fixed number of consecutive words. Its minimiser is the least hash
among the short word groups inside it. Consecutive windows with one minimiser are
sent as a single packed string to the bucket of that minimiser, so equal windows
meet in one bucket while most words travel about three times and not once for
every window. A bucket sorts the hashes of its windows, compares neighbours with
equal hashes word for word, and reports the ranges of words to remove. A bucket
that a common phrase makes too large is divided by the hashes of whole windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewater.llm.common import stored, words
from tidewater.sources.tables import read_table

WINDOW_WORDS = 35
MINIMISER_WORDS = 4
#: Text handled at a time, packed strings a task gathers before it sends them, and a bucket's packed text, in bytes.
BLOCK_BYTES, SEND_BYTES, BUCKET_BYTES = 2 << 20, 24 << 20, 24 << 20
#: Packed text from which a bucket is divided, in bytes.
LARGEST_BUCKET = 2 * BUCKET_BYTES
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``text``; equal spans have equal hashes."""
    total = np.append(np.uint64(0), np.cumsum((np.frombuffer(text, np.uint8) + np.uint64(1)) * _powers(_FACTOR, len(text))[:-1], dtype=np.uint64))
    h = (total[ends] - total[starts]) * _powers(_INVERSE, len(text))[starts]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of a text whose words are parted by single spaces or line ends."""
    codes = np.frombuffer(text, np.uint8)
    gaps = np.flatnonzero((codes == 32) | (codes == 10))
    return np.append(0, gaps + 1), np.append(gaps, len(text))


def super_kmers(texts: list[list[bytes]], window: int, group: int = MINIMISER_WORDS):
    """Cut texts into runs of windows with one minimiser: (text number, first word, minimiser, packed words) of each."""
    keep = [i for i, t in enumerate(texts) if len(t) >= window]
    if not keep:
        return
    joined = b"\n".join([b" ".join(texts[i]) for i in keep])
    starts, ends = _word_bounds(joined)
    sizes = np.array([len(texts[i]) for i in keep])
    group = min(group, window)
    least = span_hashes(joined, starts[:len(starts) - group + 1], ends[group - 1:])
    reach, width = 1, window - group + 1  # minimum over ``width`` hashes by doubling
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    text = np.repeat(np.arange(len(keep)), sizes)
    first = np.cumsum(sizes) - sizes
    inside = np.arange(len(least)) <= (first + sizes - window)[text[:len(least)]]
    at = np.flatnonzero(inside)
    new = np.flatnonzero(np.append(True, (least[at][1:] != least[at][:-1]) | (text[at][1:] != text[at][:-1])))
    heads, tails = at[new], at[np.append(new[1:], len(at)) - 1] + window - 1
    for t, w, m, a, b in zip(text[heads].tolist(), (heads - first[text[heads]]).tolist(), least[heads].tolist(),
                             starts[heads].tolist(), ends[tails].tolist()):
        yield keep[t], w, m, joined[a:b]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, int]]:
    """Distinct texts, with how often each occurs, in blocks of about BLOCK_BYTES."""
    block, size = {}, 0
    for pdf in batches:
        for text in pdf["text"]:
            if text:
                size += 0 if text in block else len(text)
                block[text] = block.get(text, 0) + 1
                if size >= BLOCK_BYTES:
                    yield block
                    block, size = {}, 0
    if block:
        yield block


def _packed(batches: Iterator[pd.DataFrame], window: int) -> Iterator[tuple[dict, list]]:
    """Packed strings with their owner, the text and word they start at, and ranges known to be repeated.

    What a task sees twice is repeated for certain: it goes out once without an
    owner, and its ranges are sent as known. A passage in very many documents
    so reaches its bucket once for each task and not for each document.
    """
    packed, known, size = {}, [], 0
    for block in _blocks(batches):
        keys = [hashlib.md5(t.encode("utf-8", "surrogatepass")).hexdigest() for t in block]
        tokens = [words(t) for t in block]
        known += [(k, 0, len(t)) for k, t, n in zip(keys, tokens, block.values()) if n > 1 and len(t) >= window]
        copied = {i for i, n in enumerate(block.values()) if n > 1}
        for i, start, minimiser, s in super_kmers(tokens, window):
            length = s.count(b" ") + 1
            if (minimiser, s) in packed:
                before = packed[minimiser, s]
                known += [(keys[i], start, start + length)] + ([(*before, before[1] + length)] if before else [])
                packed[minimiser, s] = None
            else:
                packed[minimiser, s] = None if i in copied else (keys[i], start)
                size += len(s)
        if size >= SEND_BYTES or len(known) >= 200_000:
            yield packed, known
            packed, known, size = {}, [], 0
    yield packed, known


def _large_buckets(docs: DataFrame, window: int, buckets: int, largest: int) -> dict[int, int]:
    """Buckets of more than ``largest`` bytes, and in how many parts their single windows are as small."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for packed, _ in _packed(batches, window):
            sizes: dict[int, list[int]] = {}
            for m, s in packed:
                n, total = s.count(b" ") + 1, sizes.setdefault(m % buckets, [0, 0])
                total[0] += len(s)
                total[1] += len(s) * window * (n - window + 1) // n
            yield pd.DataFrame([(b, *x) for b, x in sizes.items()], columns=["bucket", "bytes", "window_bytes"])

    sizes = docs.select("text").mapInPandas(run, "bucket bigint, bytes bigint, window_bytes bigint")
    large = sizes.groupBy("bucket").agg(F.sum("bytes").alias("bytes"), F.sum("window_bytes").alias("window_bytes")).where(F.col("bytes") > largest)
    return {r["bucket"]: r["window_bytes"] // largest + 1 for r in large.collect()}


def _send(docs: DataFrame, window: int, buckets: int, large: dict[int, int]) -> DataFrame:
    """Packed strings by bucket and part: zstd-compressed lines and, per line, the text and word it starts at.

    Strings of ``large`` buckets are cut into their windows, and the hash of a whole
    window chooses its part: equal windows still meet, others with one minimiser part.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for packed, known in _packed(batches, window):
            by_bucket: dict[tuple[int, int], list] = {}
            for (m, s), owner in packed.items():
                bucket = m % buckets
                if bucket not in large:
                    by_bucket.setdefault((bucket, 0), []).append((s, *(owner or ("", 0))))
                    continue
                tokens = s.split(b" ")
                for i in range(len(tokens) - window + 1):
                    w = b" ".join(tokens[i:i + window])
                    by_bucket.setdefault((bucket, xxh64_intdigest(w) % large[bucket]), []).append((w, *((owner[0], owner[1] + i) if owner else ("", 0))))
            rows = [(*b, zstandard.compress(b"\n".join([x[0] for x in got]), 1), [x[1] for x in got], [x[2] for x in got], None)
                    for b, got in by_bucket.items()]
            if known:
                rows.append((int(known[0][0][:12], 16) % buckets, 0, None, [k[0] for k in known], [k[1] for k in known], [k[2] for k in known]))
            yield pd.DataFrame(rows, columns=["bucket", "part", "lines", "texts", "starts", "ends"])

    return docs.select("text").mapInPandas(
        run, "bucket bigint, part bigint, lines binary, texts array<string>, starts array<bigint>, ends array<bigint>")


def repeated_in_bucket(lines: list[bytes], owned: np.ndarray, window: int) -> Iterator[tuple[int, int, int]]:
    """(line, first word, end word) of the windows that occur twice or more among ``lines``, joined where they touch.

    Lines that are not ``owned`` are known to be repeated: their windows count twice and are not reported.
    """
    hashes, line_of, word_of, offset = [], [], [], 0
    cuts = [0]
    for i, s in enumerate(lines):  # blocks keep the hash tables small
        offset += len(s)
        if offset >= BLOCK_BYTES or i == len(lines) - 1:
            cuts.append(i + 1)
            offset = 0
    spans = []
    for lo, hi in zip(cuts, cuts[1:]):
        joined = b"\n".join(lines[lo:hi])
        starts, ends = _word_bounds(joined)
        sizes = np.array([s.count(b" ") + 1 for s in lines[lo:hi]])
        line = np.repeat(np.arange(hi - lo), sizes)
        first = np.cumsum(sizes) - sizes
        at = np.flatnonzero(np.arange(len(starts)) <= (first + sizes - window)[line])
        hashes.append(span_hashes(joined, starts[at], ends[at + window - 1]))
        line_of.append(line[at] + lo)
        word_of.append(at - first[line[at]])
        base = np.cumsum([0] + [len(s) + 1 for s in lines[lo:hi]])[line[at]]
        spans.append(np.stack([starts[at] - base, ends[at + window - 1] - base], 1))
    if not hashes:
        return
    hashes, line_of, word_of, spans = (np.concatenate(x) for x in (hashes, line_of, word_of, spans))
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    alike = order[np.append(same, False) | np.append(False, same) | ~owned[line_of[order]]]
    seen: dict[bytes, int] = {}
    slices = [lines[i][a:b] for i, (a, b) in zip(line_of[alike].tolist(), spans[alike].tolist())]
    for i, s in zip(line_of[alike].tolist(), slices):
        seen[s] = seen.get(s, 0) + (1 if owned[i] else 2)
    found = alike[[seen[s] > 1 for s in slices]] if len(alike) else alike
    found = found[owned[line_of[found]]]
    if not len(found):
        return
    found = found[np.lexsort((word_of[found], line_of[found]))]
    line, word = line_of[found], word_of[found]
    new = np.flatnonzero(np.append(True, (line[1:] != line[:-1]) | (word[1:] != word[:-1] + 1)))
    last = np.append(new[1:], len(found)) - 1
    yield from zip(line[new].tolist(), word[new].tolist(), (word[last] + window).tolist())


def repeated_ranges(docs: DataFrame, window: int = WINDOW_WORDS, largest: int = LARGEST_BUCKET) -> DataFrame:
    """Ranges of words that repeated windows cover: (text_md5, start, end), one or more rows for each such text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 4 * size // BUCKET_BYTES + 8  # grows with the corpus, so a bucket doesn't

    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        out, lines, texts, starts = [], [], [], []
        for r in pdf.itertuples():
            if r.lines is None:
                out += zip(r.texts, r.starts, r.ends)
            else:
                lines += zstandard.decompress(r.lines).split(b"\n")
                texts += list(r.texts)
                starts += list(r.starts)
        owned = np.array([t != "" for t in texts], bool)
        out += [(texts[i], starts[i] + a, starts[i] + b) for i, a, b in repeated_in_bucket(lines, owned, window)]
        return pd.DataFrame(out, columns=["text_md5", "start", "end"])

    sent = _send(docs, window, buckets, _large_buckets(docs, window, buckets, largest))
    return sent.groupBy("bucket", "part").applyInPandas(count, "text_md5 string, start bigint, end bigint")


def remove_repeated(docs: DataFrame, window: int = WINDOW_WORDS, largest: int = LARGEST_BUCKET) -> DataFrame:
    """Remove every word that a repeated window covers from every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_removed and ``kept_text``, the other words joined by
    one space. A window is repeated if its words also start anywhere else, in the
    same text too; copies of a text so remove each other. Texts with fewer words
    than a window, empty and null ones lose nothing.
    """
    ranges = stored(repeated_ranges(docs, window, largest).groupBy("text_md5").agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")), "repeated-ranges")
    keyed = docs.select(F.col("doc_id").cast("bigint"), "text", F.md5(F.col("text").cast("binary")).alias("text_md5"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for doc_id, text, ranges in zip(pdf["doc_id"], pdf["text"], pdf["ranges"]):
                tokens = words(text)
                kept, at = [], 0
                for start, end in sorted((r["start"], r["end"]) for r in ranges) if ranges is not None else ():
                    kept += tokens[at:start]
                    at = max(at, end)
                kept += tokens[at:]
                rows.append((doc_id, len(tokens), len(tokens) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_text"])

    return keyed.join(ranges, "text_md5", "left").select("doc_id", "text", "ranges").mapInPandas(
        run, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document, with a digest of what is kept."""
    found = remove_repeated(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
