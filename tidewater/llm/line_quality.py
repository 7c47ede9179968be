"""Document quality from a linear-chain conditional random field over lines.

Each line of a text is good or bad. The model weighs features of the line and of
the lines beside it, and how labels follow each other. Forward-backward gives
every line its probability of being good; their mean, weighted by line length,
is the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import stable_sample, text_blocks
from tidewater.sources.tables import read_table

#: Labelled documents the model is fitted on, at most.
TRAINING_ROWS = 6000
STEPS, RATE, RIDGE = 250, 0.1, 1e-4
#: A class of characters counts in full from one in so many characters of a line.
FULL_SHARE = 12
_CLASSES = ["#*$%&<>{}\\^~", "|", "!?", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", " \t"]
_OWN = len(_CLASSES) + 5
N_FEATURES = 3 * _OWN + 3


class LineModel(NamedTuple):
    weights: np.ndarray  # of the features, towards "good"
    follow: np.ndarray  # score of label j after label i; 0 is bad, 1 is good


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of all texts, each line's length in characters, and the lines per text.

    A line is known by its shares of character classes, by its length, by how
    many of its words repeat the word before, and by whether it stood earlier in
    the text; then the same for the line before and the line after.
    """
    lines = [(t or "").split("\n") for t in texts]
    counts = np.fromiter(map(len, lines), np.int64, len(lines))
    flat = [x for doc in lines for x in doc]
    own = np.zeros((len(flat), _OWN), np.float32)
    if not flat:
        return np.zeros((0, N_FEATURES), np.float32), np.zeros(0), counts
    raw = [x.encode("utf-8", "replace") for x in flat]
    codes = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    sizes = np.fromiter(map(len, raw), np.int64, len(raw)) + 1
    starts = np.cumsum(sizes) - sizes
    for i, chars in enumerate(_CLASSES):
        table = np.zeros(256, np.uint8)
        table[list(chars.encode())] = 1
        own[:, i] = np.minimum(1, FULL_SHARE * np.add.reduceat(table[codes], starts, dtype=np.int64) / sizes)
    length = np.fromiter(map(len, flat), np.float64, len(flat))
    tokens = [x.split() for x in flat]
    n = np.fromiter(map(len, tokens), np.float64, len(flat))
    own[:, -5] = np.fromiter((sum(map(eq, t, t[1:])) for t in tokens), np.float64, len(flat)) / np.maximum(n, 1)
    own[:, -4] = np.log1p(n) / 5
    own[:, -3] = n < 4
    own[:, -2] = np.fromiter((x in seen or seen.add(x) or False for doc in lines for seen in [set()] for x in doc), bool, len(flat))
    own[:, -1] = n == 0
    first = np.cumsum(counts) - counts
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    no_before, no_after = np.zeros((2, len(flat), 1), np.float32)
    no_before[first], no_after[first + counts - 1] = 1, 1
    before[first], after[first + counts - 1] = 0, 0
    return np.hstack([own, before, after, no_before, no_after, np.ones_like(no_before)]), length, counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward_backward(model: LineModel, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and each text's expected label pairs (n, 2, 2).

    All texts advance together, one line a step; texts with more lines stand first,
    so those that have ended fall off the end of the arrays.
    """
    good = _sigmoid(features @ model.weights)
    fit = np.stack([1 - good, good], 1)
    follow = np.exp(model.follow)
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    steps = int(counts.max(initial=0))
    active = np.searchsorted(-counts[order], -np.arange(steps), "left")
    ahead, back = np.ones_like(fit), np.ones_like(fit)
    pairs = np.zeros((len(counts), 2, 2))
    for t in range(steps):
        at = first[:active[t]] + t
        now = fit[at] * (ahead[at - 1] @ follow if t else 1)
        ahead[at] = now / now.sum(1, keepdims=True)
    for t in range(steps - 1, 0, -1):
        at = first[:active[t]] + t
        carried = fit[at] * back[at]
        both = ahead[at - 1][:, :, None] * follow * carried[:, None, :]
        pairs[order[:active[t]]] += both / both.sum((1, 2), keepdims=True)
        before = carried @ follow.T
        back[at - 1] = before / before.sum(1, keepdims=True)
    joint = ahead * back
    return joint[:, 1] / joint.sum(1), pairs


def fit_line_model(features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> LineModel:
    """Maximise the likelihood of labelled texts by gradient steps; every line takes its text's label.

    Each text counts alike, however many lines it has. No texts give a model
    whose every probability is one half.
    """
    weights, follow = np.zeros(N_FEATURES), np.zeros((2, 2))
    if not len(counts):
        return LineModel(weights, follow)
    share = 1 / np.maximum(counts, 1)
    line_share, line_label = np.repeat(share, counts), np.repeat(labels, counts)
    seen = np.zeros((len(counts), 2, 2))
    seen[np.arange(len(counts)), labels, labels] = counts - 1
    mean, square = np.zeros(N_FEATURES + 4), np.zeros(N_FEATURES + 4)
    for step in range(1, STEPS + 1):
        p, pairs = forward_backward(LineModel(weights, follow), features, counts)
        up = np.append(((line_label - p) * line_share) @ features, np.tensordot(share, seen - pairs, 1)) / len(counts)
        up -= RIDGE * np.append(weights, follow)
        mean, square = 0.9 * mean + 0.1 * up, 0.99 * square + 0.01 * up**2
        move = RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, follow = weights + move[:-4], follow + move[-4:].reshape(2, 2)
    return LineModel(weights, follow)


def score_texts(model: LineModel, texts: list[str | None]) -> np.ndarray:
    """Quality from 0 to 1 of each text: the mean of its lines' probabilities, weighted by their length."""
    return np.concatenate([_score_block(model, block) for block in text_blocks(texts)] or [np.zeros(0)])


def _score_block(model: LineModel, texts: list[str | None]) -> np.ndarray:
    features, length, counts = line_features(texts)
    p, _ = forward_backward(model, features, counts)
    first = np.cumsum(counts) - counts
    weight = length + 1e-6  # a text of empty lines counts them alike
    return np.clip(np.add.reduceat(p * weight, first) / np.add.reduceat(weight, first), 0, 1)


def train_line_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> LineModel:
    """Fit on at most ``rows`` labelled documents, chosen by the hash of their id.

    ``labels`` has doc_id and quality (0 or 1); rows with nulls are left out. The
    features are made where the texts are; only they come to Spark's driver.
    """
    chosen = stable_sample(labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality"), "doc_id", rows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            features, _, counts = line_features(pdf["text"].tolist())
            parts = np.split(features, np.cumsum(counts)[:-1])
            yield pd.DataFrame({"quality": pdf["quality"], "lines": counts, "features": [x.tobytes() for x in parts]})

    # At most ``rows`` ids and labels are broadcast.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("quality").cast("int").alias("quality"), "text").mapInPandas(
        run, "quality int, lines bigint, features binary").toPandas()
    features = np.frombuffer(b"".join(found["features"]), np.float32).reshape(-1, N_FEATURES)
    return fit_line_model(features, found["lines"].to_numpy(np.int64), found["quality"].to_numpy(np.int64))


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from one half up) to every row of ``docs``; null texts count as empty.

    Columns of these names in ``docs`` are replaced, all others pass through.
    """
    score = F.pandas_udf(lambda text: pd.Series(score_texts(model, text.tolist())), "double")
    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that never saw a third of them.

    Documents whose id's CRC-32 leaves 1 when divided by 3 are held out from the fit.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_line_model(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
