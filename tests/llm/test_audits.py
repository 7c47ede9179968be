"""Source comparison, conversation repair and mergeable fingerprints against brute force, with nulls, blanks and repeated rows."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import conversations, divergence, sketches


def _compared_by_hand(rows: list[tuple], least: int, top: int) -> Counter:
    langs = defaultdict(list)
    for lang, source, text, *_ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        langs[lang or ""].append((source or "", ["".join(c.lower() if c < "\x80" else c for c in t) for t in found]))
    out = []
    for lang, docs in langs.items():
        in_docs = Counter(t for _, ts in docs for t in set(ts))
        kept = {t for t, n in in_docs.items() if n >= least}
        counts = {s: Counter(t for x, ts in docs if x == s for t in ts if t in kept) for s, _ in docs}
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (c.total() + len(kept)) for t in kept}
        own, whole = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        far = lambda p, q: (p - q) ** 2 // q
        for s, p in own.items():
            pairs = sorted((-sum(far(p[t], q[t]) for t in kept), x.encode()) for x, q in own.items() if x != s)
            ahead = sorted((-far(p[t], whole[t]), t.encode()) for t in kept if counts[s][t] and p[t] > whole[t])[:top]
            for part, found in (("pair", pairs), ("term", ahead)):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return Counter(out)


@pytest.fixture(scope="module")
def sourced() -> list[tuple]:
    """Made-up texts of few words, so that values tie; one source holds a third of the rows, one has no terms."""
    rng = random.Random(2)
    vocabulary = ["The", "the", "sea", "tide", "Über", "über", "日本", "don't", "x", "mast", "oar", "fog"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", "c", None]), " ".join(rng.choices(vocabulary, k=rng.randint(0, 9))), i, "x")
            for i in range(90)]
    return [*rows, rows[0], rows[0], ("en", "empty", None, 1, "x"), ("en", "blank", " 12 !", 1, "x"), ("fr", "alone", "mot", 1, "x"), ("en", "a", "sea " * 5000, 2, None)]


@pytest.mark.parametrize("digest", [divergence.term_digest, len], ids=["digests", "shared digests"])
def test_sources_are_compared_exactly(spark, sourced, digest):
    docs = spark.createDataFrame(sourced, "lang string, source string, text string, value int, item string").repartition(5)
    got = divergence.audit_sources(docs, top=4, digest=digest)
    assert Counter(map(tuple, got.collect())) == _compared_by_hand(sourced, 3, 4)
    assert divergence.audit_sources(docs.limit(0), digest=digest).count() == 0


def _repaired_by_hand(rows: list[tuple]) -> Counter:
    """Cheapest edits by Dijkstra's search over (cost, edits)."""
    follows, names = {"": "su", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        convs[conv].append((turn, " " if role is None else role, " " if text is None else text))
    out = []
    for conv, turns in convs.items():
        turns.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        seen, faults = set(), []
        for _, role, text in turns:
            end = text.strip(" \t\n\v\f\r")[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
            seen.add((role, text))
        queue, done = [(0, "", 0, "", ())], set()
        while True:
            cost, edits, i, last, lines = heapq.heappop(queue)
            if i == len(turns) and last in ("", "a"):
                break
            if (i, last) in done:
                continue
            done.add((i, last))
            new = follows[last][-1]
            heapq.heappush(queue, (cost + 3, edits + "I", i, new, (*lines, f"{names[new]}:")))
            if i < len(turns):
                role, text = turns[i][1:]
                heapq.heappush(queue, (cost + 4, edits + "D", i + 1, last, lines))
                if faults[i] in ("", "truncated"):
                    cut = 3 * (faults[i] == "truncated")
                    if role[:1] and role[0] in follows[last]:
                        heapq.heappush(queue, (cost + cut, edits + "K", i + 1, role[0], (*lines, f"{role}:{text}")))
                    heapq.heappush(queue, (cost + cut + 3, edits + "R", i + 1, new, (*lines, f"{names[new]}:{text}")))
        numbers, n = {t for t, *_ in turns if t is not None}, Counter(faults)
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        out.append((conv, gaps, n["blank"], n["duplicate"], n["truncated"], illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()))
    return Counter(out)


def test_conversations_are_repaired_at_least_cost(spark, monkeypatch):
    """Turns made up for the test, most of them faulty; one conversation is far longer than a block."""
    rng = random.Random(7)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "", "tool", None], ["Yes.", "No!", "What now?", "cut off", "", " \n", None, "Wait. "]
    rows = [(conv, turn, rng.choice(roles), f"{turn} {text}" if (text := rng.choice(texts)) and rng.random() < 0.7 else text)
            for conv, size in [(None, 4), (5, 150), *((i, rng.randint(1, 9)) for i in range(10, 70))] for turn in range(size) if rng.random() < 0.9]
    rows += [(2**60 + 1, None, "user", "Hi."), (2**60 + 1, None, "user", "Hi."), (2**60 + 1, 3, "assistant", "Hello." * 40_000), (2**60, 1, "system", "Only rules.")]
    data = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").withColumns({"block": F.lit(1), "audit": F.lit("x")}).repartition(4)
    monkeypatch.setattr(conversations, "BLOCK_TURNS", 8)
    audits, repaired = conversations.repair_conversations(data)
    hashes = {r["conv_id"]: r["sha256"] for r in repaired.where("sha256 IS NOT NULL").collect()}
    assert Counter((*r, hashes[r["conv_id"]]) for r in audits.collect()) == _repaired_by_hand(rows)
    for part in conversations.repair_conversations(data.limit(0)):
        assert part.count() == 0


def test_fingerprints_estimate_what_texts_share(spark):
    rng = random.Random(3)
    tokens = [f"w{rng.randrange(10**6)}" for _ in range(30_000)]
    whole, part, other = " ".join(tokens), " ".join(tokens[9000:12_000]), " ".join(reversed(tokens))
    half = " ".join(tokens[:2000] + [t + "x" for t in tokens[:2000]])
    rows = [(whole, part), (half, whole), (whole, other), (whole, whole.replace(" ", "\n")), (None, ""), ("one two", "one  two"), (None, "one"), ("one", "two")]
    data = spark.createDataFrame([(*r, "clash") for r in rows], "a string, b string, fa string")
    found = sketches.with_fingerprints(data, {"a": "fa", "b": "fb"}).select(
        "fa", "fb", sketches.containment("fa", "fb").alias("c"), sketches.merged("fa", "fb").alias("m"), sketches.as_text("fb").alias("t")).collect()
    shares = [r["c"] for r in found]
    assert np.allclose(shares[:3], [1, 0.5, 0], atol=0.08) and shares[3:] == [1, 1, 1, 0, 0]
    assert found[3]["fa"] == found[3]["fb"] == found[0]["m"] and len(found[1]["m"]) == len({*found[1]["fa"], *found[1]["fb"]})
    assert found[4]["t"] == "" and len(found[5]["t"]) == 16
    assert sketches.with_fingerprints(data.limit(0), {"a": "fa"}).count() == 0
