"""Byte-pair encoding with a SentencePiece model, run as vectorised merge rounds.

The model file supplies the pieces and their scores; the merging is done here on
flat numpy arrays that hold the symbols of many words at once. Each round finds
the best-ranked pair of every word with one segmented minimum, merges it
everywhere it occurs from left to right, and closes the gaps, until no word has
a pair left. A word is a run of spaces with the characters up to the next space:
no piece spans such a border, so words are independent and each distinct word is
encoded once per task. The result equals the sentencepiece library's encoding.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.common import text_blocks
from tidewater.sources.tables import read_table

SPACE = "▁"
NO_RANK = np.int32(2**31 - 1)
#: Pairs are looked up in a table of 2 ** SLOT_BITS slots, scattered by this odd factor.
SLOT_BITS, SCATTER = 20, np.uint64(0x9E3779B97F4A7C15)
#: Distinct words a task remembers before it starts afresh.
CACHED_WORDS = 150_000


class PieceVocabulary:
    """The pieces of a model as arrays: symbols, mergeable pairs and their ranks.

    Built on Spark's driver from the model file and sent to the tasks, which
    need neither the file nor the library.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_file=model_file)
        size = sp.get_piece_size()
        pieces = [sp.id_to_piece(i) for i in range(size)]
        special = [sp.is_control(i) or sp.is_unknown(i) for i in range(size)]
        normal = {p: i for i, p in enumerate(pieces) if not special[i] and not sp.is_byte(i) and not sp.is_unused(i)}
        self.begin, self.end = sp.bos_id(), sp.eos_id()
        self.first_byte = sp.piece_to_id("<0x00>")
        self.texts = [b"" if special[i] else bytes([int(p[3:5], 16)]) if sp.is_byte(i)
                      else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        # Symbols are the piece ids, then the characters that occur only inside longer pieces.
        alphabet = sorted({c for p in normal for c in p} - normal.keys())
        symbol = normal | {c: size + i for i, c in enumerate(alphabet)}
        self.size, self.unknown = size, size + len(alphabet)
        self.of_char = np.full(0x110000, self.unknown, np.int32)
        for c, s in symbol.items():
            if len(c) == 1:
                self.of_char[ord(c)] = s
        scores = {p: sp.get_score(i) for p, i in normal.items()}
        ranks = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = [(symbol[p[:k]], symbol[p[k:]], i, ranks[scores[p]]) for p, i in normal.items()
                 for k in range(1, len(p)) if p[:k] in symbol and p[k:] in symbol]
        left, right, merged, rank = (np.array(x, np.int64) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 4
        order = np.argsort(left * (self.unknown + 1) + right)
        self.keys = np.append((left * (self.unknown + 1) + right)[order], -1)
        self.merged, self.rank = merged[order].astype(np.int32), np.append(rank[order], NO_RANK).astype(np.int32)
        slot = (self.keys[:-1].view(np.uint64) * SCATTER) >> np.uint64(64 - SLOT_BITS)
        self.slots = np.full(1 << SLOT_BITS, len(order), np.int32)
        self.slots[slot] = np.arange(len(order))
        crowded = np.flatnonzero(self.slots[slot] != np.arange(len(order)))
        self.crowded, self.crowded_at = np.append(self.keys[crowded], 2**62), np.append(crowded, len(order)).astype(np.int32)
        # After such a merge a pair beside it may rank as high, and then goes before the places further right.
        own = np.full(self.unknown + 1, NO_RANK, np.int64)
        own[merged] = rank
        self.may_react = np.zeros(len(ranks) + 1, bool)
        for part in (left, right):
            self.may_react[own[part][(own[part] != NO_RANK) & (rank <= own[part])]] = True
        by_rank = np.unique(np.stack([rank, merged]), axis=1)[0] if pairs else np.zeros(0, np.int64)
        self.may_react[by_rank[1:][by_rank[1:] == by_rank[:-1]]] = True
        # Characters that stand side by side in no piece are never joined, so long words fall apart there.
        self.side_by_side = np.unique(np.array([symbol[a] * (self.unknown + 1) + symbol[b] for p in normal for a, b in zip(p, p[1:])
                                                if a in symbol and b in symbol] + [2**62], np.int64))
        self.lines_apart = not any("\n" in p for p in normal)

        self.runs = re.compile(f"\n[^{SPACE}\n]*|{SPACE}+[^{SPACE}\n]*" if self.lines_apart else f"{SPACE}+[^{SPACE}]*")

    def _split(self, text: str | None) -> list[str]:
        """Cut a text into words: each has a space before it that is left out, or starts with a line end."""
        if not text:
            return []
        if "  " in text or text[0] == " " or SPACE in text:
            return [w[w[0] == SPACE:] for w in self.runs.findall(SPACE + text.replace(" ", SPACE))]
        return (text.replace("\n", " \n") if self.lines_apart else text).split(" ")

    def _pairs(self, left: np.ndarray, right: np.ndarray, same_word: np.ndarray) -> np.ndarray:
        """Where each pair stands in the table of merges; the last place means that it can't merge."""
        key = left.astype(np.int64) * (self.unknown + 1) + right
        slot = self.slots[(key.view(np.uint64) * SCATTER) >> np.uint64(64 - SLOT_BITS)]
        lost = self.keys[slot] != key
        if lost.any():  # no such pair, or one of the few whose slot another pair has
            rest = np.flatnonzero(lost)
            at = np.searchsorted(self.crowded, key[rest])
            slot[rest] = np.where(self.crowded[at] == key[rest], self.crowded_at[at], len(self.rank) - 1)
        return np.where(same_word, slot, len(self.rank) - 1)

    def _before_reactions(self, hit: np.ndarray, word: np.ndarray, sym: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """Which places can merge at once: those up to the first of each word whose merge makes a pair that ranks as high."""
        rank, merged, last = self.rank[pair[hit]], self.merged[pair[hit]], len(sym) - 1
        before, after = np.maximum(hit - 1, 0), np.minimum(hit + 2, last)
        left = sym[before]
        joined = np.flatnonzero(np.diff(hit) == 2) + 1  # the place to the left has merged by then
        left[joined] = merged[joined - 1]
        reacts = (self.rank[self._pairs(left, merged, (word[before] == word[hit]) & (hit > 0))] <= rank) | (
            self.rank[self._pairs(merged, sym[after], (word[after] == word[hit]) & (hit + 2 <= last))] <= rank)
        earlier = np.cumsum(reacts) - reacts
        first = np.append(True, word[hit][1:] != word[hit][:-1])
        return earlier == earlier[first][np.cumsum(first) - 1]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The piece ids of each word, as little-endian unsigned 32-bit integers."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        in_word = np.repeat(np.arange(len(words), dtype=np.int32), np.fromiter(map(len, words), np.int64, len(words)))
        sym = self.of_char[codes]
        unknown = np.unique(in_word[sym == self.unknown])
        chars = sym[:-1].astype(np.int64) * (self.unknown + 1) + sym[1:]
        apart = (self.side_by_side[np.searchsorted(self.side_by_side, chars)] != chars) | (in_word[1:] != in_word[:-1])
        starts = np.flatnonzero(np.append(True, apart)) if len(sym) else np.zeros(0, np.int64)
        part_word = in_word[starts]
        word = np.repeat(np.arange(len(starts), dtype=np.int32), np.diff(np.append(starts, len(sym))))  # the part of a word
        pair = np.append(self._pairs(sym[:-1], sym[1:], word[1:] == word[:-1]), len(self.rank) - 1)[: len(sym)]
        done = []
        while len(sym):
            rank = self.rank[pair]
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(sym))))
            keep = best != NO_RANK
            if not keep.all():
                done.append((word[~keep], sym[~keep], codes[~keep]))
            hit = np.flatnonzero((rank == best) & keep)
            if not len(hit):
                break
            # Of touching places every second one merges, counted from the left.
            new_run = np.append(True, np.diff(hit) != 1)
            run_start = hit[new_run][np.cumsum(new_run) - 1]
            hit = hit[(hit - run_start) % 2 == 0]
            if self.may_react[rank[hit]].any():
                hit = hit[self._before_reactions(hit, word, sym, pair)]
            sym[hit] = self.merged[pair[hit]]
            keep[hit + 1] = False
            hit = np.cumsum(keep)[hit] - 1
            word, sym, codes, pair = word[keep], sym[keep], codes[keep], pair[keep]
            # Only the pairs on either side of a merged symbol are new.
            near = np.concatenate([hit, hit[hit > 0] - 1])
            after = np.minimum(near + 1, len(sym) - 1)
            pair[near] = self._pairs(sym[near], sym[after], (word[near] == word[after]) & (after > near))
        if not done:
            return [b""] * len(words)
        word, sym, codes = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        word, sym, codes = part_word[word[order]], sym[order], codes[order]
        ends = np.searchsorted(word, np.arange(len(words) + 1)) * 4
        flat = sym.astype("<u4").tobytes()
        out = [flat[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        loose = np.unique(np.concatenate([unknown, word[sym >= self.size]]))
        for w in loose.tolist():  # characters without a piece are spelled in bytes
            a, b = ends[w] // 4, ends[w + 1] // 4
            ids = [i for s, c in zip(sym[a:b].tolist(), codes[a:b].tolist()) for i in (
                (s,) if s < self.size else [self.first_byte + x for x in chr(c).encode("utf-8", "surrogatepass")])]
            out[w] = np.array(ids, "<u4").tobytes()
        return out

    def encode(self, texts: list[str | None], known: dict[str, bytes]) -> list[bytes]:
        """The ids of whole texts with begin and end ids; ``known`` carries encoded words from call to call."""
        return [ids for block in text_blocks(texts) for ids in self._encode_block(block, known)]

    def _encode_block(self, texts: list[str | None], known: dict[str, bytes]) -> list[bytes]:
        parts = [self._split(t) for t in texts]
        if len(known) > CACHED_WORDS:
            known.clear()
        new = list(set().union(*parts).difference(known))
        if new:
            known.update(zip(new, self.encode_words([w if self.lines_apart and w[:1] == "\n" else SPACE + w for w in new])))
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.begin, self.end))
        return [begin + b"".join(map(known.__getitem__, p)) + end for p in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that form no character become U+FFFD."""
        texts = self.texts
        out = b"".join([texts[i] for i in ids.tolist()])
        inner = ids[(ids != self.begin) & (ids != self.end)]
        if len(inner) and not self.first_byte <= inner[0] < self.first_byte + 256 and out[:1] == b" ":
            out = out[1:]  # the space that encoding put in front
        return out.decode("utf-8", "replace")


def encode_documents(docs: DataFrame, vocabulary: PieceVocabulary, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``piece_ids`` (array of int) and ``n_tokens``; null and empty texts give begin and end only.

    All other columns pass through, so repeated rows and rows with null keys are kept as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rest = [f for f in docs.schema.fields if f.name not in (text, "piece_ids", "n_tokens")]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, bytes] = {}
        for pdf in batches:
            at = 0
            for block in text_blocks(pdf[text].tolist()):  # small results leave the task before the next are made
                ids = [np.frombuffer(b, "<i4") for b in shared.value.encode(block, known)]
                yield pdf.iloc[at:at + len(ids)][[f.name for f in rest]].assign(piece_ids=ids, n_tokens=[len(x) for x in ids])
                at += len(ids)

    return docs.select(*[f"`{f.name}`" for f in rest], text).mapInPandas(
        run, f"{fields + ', ' if fields else ''}piece_ids array<int>, n_tokens bigint")


def decode_documents(docs: DataFrame, vocabulary: PieceVocabulary, ids: str = "piece_ids") -> DataFrame:
    """Replace ``ids`` by the decoded ``text``; a null sequence gives an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rest = [f for f in docs.schema.fields if f.name not in (ids, "text")]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = [shared.value.decode(np.asarray([] if x is None else x, np.int64)) for x in pdf[ids]]
            yield pdf[[f.name for f in rest]].assign(text=texts)

    return docs.select(*[f"`{f.name}`" for f in rest], ids).mapInPandas(run, f"{fields + ', ' if fields else ''}text string")


def piece_digests(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Per document: the number of ids and digests of its ids and of the text decoded from them.

    Encodes and decodes in one pass, so neither the ids nor the decoded text are moved.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocab, known = shared.value, {}
        for pdf in batches:
            out = []
            for doc_id, ids in zip(pdf["doc_id"], vocab.encode(pdf["text"].tolist(), known)):
                text = vocab.decode(np.frombuffer(ids, "<u4"))
                out.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                            hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()))
            yield pd.DataFrame(out, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode every document with the model, decode it again, and return counts and digests.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    import os

    vocabulary = PieceVocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return piece_digests(read_table(spark, data_dir, "documents"), vocabulary)
