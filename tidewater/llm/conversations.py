"""Faults in conversations, and the cheapest edits that give every conversation turns in order.

The roles of a repaired conversation are an optional system turn and then user and
assistant in turn, or nothing at all. The edits are searched by iterative
deepening: depth first in ASCII order of the edits (D delete, I insert, K keep,
R change the role) under a cost bound that grows until a path is accepted. A table
holds what failed states cost at least.

Rows are ordered by range, so a long conversation is spread over many tasks, and
packed in blocks of a limited number of turns. Each block is searched for every
role that may come before and after it; the blocks of a conversation then join to
the same edits that one search over all of it would find.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored

#: Turns searched at once.
BLOCK_TURNS = 32
DELETE, INSERT, CHANGE_ROLE, KEEP_CUT = 4, 3, 3, 3
#: What a conversation may be after some turns: empty, or ending in a system, user or assistant turn.
STATES, ACCEPTED = ("", "s", "u", "a"), ("", "a")
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLE = {"u": "user", "a": "assistant"}
_BLANKS = " \t\n\x0b\x0c\r"
_BLOCK = "conv_id string, block bigint, initials string, faults string, first_turn string, last_turn string, distinct_turns bigint"


@lru_cache(maxsize=1 << 16)
def cheapest_edits(initials: str, faults: str, before: str, after: str) -> tuple[int, str] | None:
    """Least cost, and the first edits in ASCII order that have it, to lead from state ``before`` to ``after``.

    ``initials`` are the first letters of the roles, ``faults`` say for each turn
    whether it must go (``x``), was cut off (``c``) or is sound (``-``). None if
    ``after`` can't be reached.
    """
    least = [0]  # cost of the turns from i on, whatever their order
    for role, fault in zip(reversed(initials), reversed(faults)):
        keep = KEEP_CUT * (fault == "c") + CHANGE_ROLE * (role not in "sua")
        least.append(least[-1] + (DELETE if fault == "x" else min(DELETE, keep)))
    least.reverse()
    failed: dict[tuple[int, str], int] = {}

    def steps(i: int, state: str) -> Iterator[tuple[str, int, int, str]]:
        new = _FOLLOWS[state][-1]
        if i < len(initials):
            yield "D", DELETE, i + 1, state
        yield "I", INSERT, i, new
        if i < len(initials) and faults[i] != "x":
            cut = KEEP_CUT * (faults[i] == "c")
            if initials[i] in _FOLLOWS[state]:
                yield "K", cut, i + 1, initials[i]
            yield "R", cut + CHANGE_ROLE, i + 1, new

    def search(i: int, state: str, budget: int) -> tuple[str | None, int]:
        """The edits from here on, or None and what they cost at least."""
        if i == len(initials) and state == after:
            return "", 0
        bound = failed.get((i, state), max(least[i], 1 if i == len(initials) else 0))
        if bound > budget:
            return None, bound
        lowest = 1 << 60
        for edit, cost, j, new in steps(i, state):
            if cost + least[j] > budget:
                lowest = min(lowest, cost + failed.get((j, new), least[j]))
                continue
            edits, needed = search(j, new, budget - cost)
            if edits is not None:
                return edit + edits, 0
            lowest = min(lowest, cost + needed)
        failed[i, state] = lowest
        return None, lowest

    if after in ("", "s") and before not in ("", after):
        return None
    if after == "s" and before == "" and not any(r == "s" and f != "x" for r, f in zip(initials, faults)):
        return None
    bound = least[0]
    while True:
        edits, needed = search(0, before, bound)
        if edits is not None:
            return bound, edits
        bound = needed


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows as blocks of one conversation each; blocks are numbered in the order of the rows."""
    number = TaskContext.get().partitionId() << 32
    held: list[tuple] = []

    def block() -> tuple:
        conv, turns, roles, texts = held[0][0], *zip(*[r[1:] for r in held])
        ends = [t.rstrip(_BLANKS)[-1:] for t in texts]
        return (conv, number, "".join(r[:1] or "?" for r in roles), "".join("x" if not e else "-" if e in ".!?" else "c" for e in ends),
                next((t for t in turns if t is not None), None), turns[-1], len(set(turns) - {None}), roles, texts)

    for pdf in batches:
        out = []
        for row in zip(pdf["conv_id"], pdf["turn"], pdf["role"], pdf["text"]):
            if held and (row[0] != held[0][0] or len(held) == BLOCK_TURNS):
                out.append(block())
                number, held = number + 1, []
            held.append(row)
        yield pd.DataFrame(out, columns=[*[c.split()[0] for c in _BLOCK.split(", ")], "roles", "texts"])
    if held:
        yield pd.DataFrame([block()], columns=[*[c.split()[0] for c in _BLOCK.split(", ")], "roles", "texts"])


class _Audit:
    """Counts and cheapest edits of one conversation, joined from its blocks."""

    def __init__(self, conv_id: str | None):
        self.conv_id, self.best, self.last_role, self.first_turn, self.last_turn = conv_id, {"": (0, "")}, "", None, None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, r) -> None:
        new = set([] if r.new is None else r.new)
        faults = "".join("x" if i not in new else f for i, f in enumerate(r.faults))
        self.blank += r.faults.count("x")
        self.duplicate += faults.count("x") - r.faults.count("x")
        self.truncated += faults.count("c")
        roles = self.last_role + r.initials
        self.illegal += sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        self.last_role = roles[-1]
        if r.first_turn is not None:
            self.turns += r.distinct_turns - (self.last_turn == r.first_turn)
            self.first_turn, self.last_turn = self.first_turn or r.first_turn, r.last_turn
        best: dict[str, tuple[int, str]] = {}
        for after in STATES:
            for before, (cost, edits) in self.best.items():
                if found := cheapest_edits(r.initials, faults, before, after):
                    option = cost + found[0], edits + found[1]
                    best[after] = min(best.get(after, option), option)
        self.best = best

    def row(self) -> tuple:
        gaps = int(self.last_turn) - int(self.first_turn) + 1 - self.turns if self.turns else 0
        cost, edits = min(self.best[s] for s in ACCEPTED if s in self.best)
        return self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, edits


_AUDIT = "conv_id string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _audits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Audits from the blocks of whole conversations in order."""
    columns, now = [c.split()[0] for c in _AUDIT.split(", ")], None
    for pdf in batches:
        out = []
        for r in pdf.itertuples():
            if now is None or now.conv_id != r.conv_id:
                out += [now.row()] if now else []
                now = _Audit(r.conv_id)
            now.add(r)
        yield pd.DataFrame(out, columns=columns)
    if now:
        yield pd.DataFrame([now.row()], columns=columns)


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repaired turns of each block. The first row of a conversation is its audit, without texts."""
    edits, at, last, digest, first = "", 0, "", hashlib.sha256(), True
    for pdf in batches:
        out = []
        for conv, block, audit, roles, texts in zip(*[pdf[c] for c in ("conv_id", "block", "audit", "roles", "texts")]):
            if audit is not None:
                edits, at, last, digest, first = audit, 0, "", hashlib.sha256(), True
                continue
            turns = []
            for role, text in zip(roles, texts):
                while edits[at] == "I":
                    last = _FOLLOWS[last][-1]
                    turns.append((_ROLE[last], ""))
                    at += 1
                if edits[at] != "D":
                    last = role[:1] if edits[at] == "K" else _FOLLOWS[last][-1]
                    turns.append((role if edits[at] == "K" else _ROLE[last], text))
                at += 1
            if edits[at:].strip("I") == "":  # nothing but inserts is left: this was the last block
                for _ in edits[at:]:
                    last = _FOLLOWS[last][-1]
                    turns.append((_ROLE[last], ""))
                at = len(edits)
            for role, text in turns:
                digest.update(("" if first else "\n").encode() + f"{role}:{text}".encode("utf-8", "surrogatepass"))
                first = False
            out.append((conv, block, [r for r, _ in turns], [t for _, t in turns], digest.hexdigest() if at == len(edits) else None))
        yield pd.DataFrame(out, columns=["conv_id", "block", "roles", "texts", "sha256"])


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audit and repair the conversations of ``rows`` (conv_id, turn, role, text).

    Turns are taken in order of ``turn``, nulls first; rows of one turn by role and
    then by a hash of the text. Null roles and texts count as one space, rows with a
    null conv_id as one conversation. A turn is blank, or a duplicate (role and text
    were there before), or truncated (no end of sentence). Blank and duplicate turns
    are deleted. Repeated rows are duplicates; other columns are not read.

    Returns two tables. Audits: one row for each conversation with the missing turn
    numbers (``gaps``), the number of faults, pairs of roles that can't follow each
    other (``illegal``), the ``cost`` and the edits (``audit``). Repaired turns: one
    row for each block with arrays ``roles`` and ``texts``; the last one of a
    conversation has the ``sha256`` of all its lines ``role:text``. No rows give none.
    """
    id_type = rows.schema["conv_id"].dataType
    space = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    rows = rows.select(F.col("conv_id").cast("string"), "turn", space("role"), space("text"))
    # The last key parts equal rows, which one range could otherwise hold by the million.
    order = ["conv_id", "turn", "role", F.xxhash64("text"), F.monotonically_increasing_id()]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("turn", F.col("turn").cast("string"))
    blocks = stored(ordered.mapInPandas(_packed, f"{_BLOCK}, roles array<string>, texts array<string>"), "turn-blocks")

    turns = blocks.select("conv_id", "block", F.posexplode(F.arrays_zip("roles", "texts")).alias("i", "t"))
    new = turns.groupBy("conv_id", "t.roles", F.md5("t.texts")).agg(F.min(F.struct("block", "i")).alias("first")).groupBy("first.block").agg(
        F.collect_list("first.i").alias("new"))
    # Short rows, long searches: a stated number of partitions is not merged by size.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    light = blocks.drop("roles", "texts").join(new, "block", "left").repartition(tasks, "conv_id").sortWithinPartitions("conv_id", "block")
    audits = stored(light.mapInPandas(_audits, _AUDIT), "audits")

    no_turns = F.lit(None).cast("array<string>")
    both = blocks.select("conv_id", "block", F.lit(None).cast("string").alias("audit"), "roles", "texts").unionByName(
        audits.select("conv_id", F.lit(-1).cast("bigint").alias("block"), "audit", no_turns.alias("roles"), no_turns.alias("texts")))
    repaired = both.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInPandas(
        _repaired, "conv_id string, block bigint, roles array<string>, texts array<string>, sha256 string")
    typed = F.col("conv_id").cast(id_type)
    return audits.withColumn("conv_id", typed), repaired.withColumn("conv_id", typed)
