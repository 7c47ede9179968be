"""Near-duplicate documents by SimHash, found through deletion variants of fingerprint segments.

A fingerprint is cut into so few segments that two fingerprints within the
distance have one segment differing in at most one bit. Each fingerprint is
indexed under every segment with each of its bits left out in turn: two segments
that differ in at most one bit then share a key. Fingerprints that share a key
are compared bit for bit, so no link within the distance is missed and none
beyond it is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewater.llm.common import stored, words
from tidewater.llm.components import component_labels
from tidewater.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 for a text without words.

    A-Z count as a-z. Shingles are joined by spaces and hashed with XXH64; a text
    with fewer words is one shingle. A bit is set if over half the hashes set it.
    """
    tokens = [w.lower() for w in words(text)]
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    spans = zip((ends - lengths).tolist(), ends.tolist()[min(shingle_words, len(tokens)) - 1:])
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 65_536):
        counts += np.unpackbits(hashes[i:i + 65_536].view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "fingerprint": np.array(
                [fingerprint(t, shingle_words) for t in pdf["text"]], np.int64)})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(run, "doc_id bigint, fingerprint bigint")


def _spanning(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """As few of the links (a, b) as keep the same fingerprints connected."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    out = []
    for x, y in zip(a.tolist(), b.tolist()):
        rx, ry = root(x), root(y)
        if rx != ry:
            parent[rx] = ry
            out.append((x, y))
    return out


def _links(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links between rows with equal keys; ``keys`` is sorted. Step n compares each row with the n-th after it."""
    found = []
    rows, step = np.arange(len(keys)), 0
    while len(rows):
        step += 1
        rows = rows[rows + step < len(keys)]
        rows = rows[keys[rows] == keys[rows + step]]
        near = rows[np.bitwise_count((prints[rows] ^ prints[rows + step]).view(np.uint64)) <= max_distance]
        if len(near):
            found += _spanning(prints[near], prints[near + step])
    return _spanning(*np.array(found, np.int64).T) if found else []


def near_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all of ``distinct`` fingerprints within ``max_distance`` bits.

    Links that would close a circle within one batch are left out, so a dense
    group gives about as many links as fingerprints.
    """
    parts = max_distance // 2 + 1  # the fewest segments of which one differs in at most one bit
    bounds = [BITS * i // parts for i in range(parts + 1)]
    variants = [F.struct(F.lit(bit).alias("bit"), (F.shiftrightunsigned("fingerprint", low)
                                                   .bitwiseAND((1 << (high - low)) - 1)
                                                   .bitwiseAND(~(1 << (bit - low)))).alias("rest"))
                for low, high in zip(bounds, bounds[1:]) for bit in range(low, high)]
    keyed = distinct.select("fingerprint", F.explode(F.array(*variants)).alias("v")).select(
        F.xxhash64("v.bit", "v.rest").alias("key"), "fingerprint")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for pdf in batches:
            keys, prints = np.append(keys, pdf["key"].to_numpy()), np.append(prints, pdf["fingerprint"].to_numpy())
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last key may go on in the next batch
            yield pd.DataFrame(_links(keys[:whole], prints[:whole], max_distance), columns=["a", "b"], dtype="int64")
            keys, prints = keys[whole:], prints[whole:]
        yield pd.DataFrame(_links(keys, prints, max_distance), columns=["a", "b"], dtype="int64")

    return keyed.repartition("key").sortWithinPartitions("key").mapInPandas(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs`` (doc_id, text).

    Copies are folded into their one fingerprint before any comparison. Returns
    (doc_id, fingerprint bigint, component_id): the smallest doc_id that links of
    at most ``max_distance`` bits reach. Null, empty and blank texts share the
    fingerprint 0. Rows with a null doc_id are kept; they take the smallest doc_id
    of their group, or null if it has none. No rows give no rows.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    groups = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    labels = component_labels(near_fingerprints(groups, max_distance))
    labelled = stored(groups.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label")), "labels")
    smallest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return prints.join(labelled.join(smallest, "label").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
