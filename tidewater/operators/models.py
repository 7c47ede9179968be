"""Model rosters, candidate searches and ensembles on top of MLlib.

Features are assembled once into a cached vector table; every candidate fit is
a distributed MLlib job, several run at the same time from a small thread
pool (Spark schedules their tasks side by side), and only scores come back.
"""

from __future__ import annotations

import itertools
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import seeded_hash
from tidewater.operators.rows import dense_index


@dataclass
class Candidate:
    family: str
    params: dict[str, object]
    build: Callable[[], object]
    order: int = 0
    scores: list[float] = field(default_factory=list)
    seconds: float = 0.0
    error: str | None = None

    def params_text(self) -> dict[str, str]:
        return {k: str(v) for k, v in self.params.items()}


def grid(family: str, build: Callable[..., object], space: dict[str, list]) -> list[Candidate]:
    """Every combination of ``space`` as a candidate of ``family``."""
    keys = list(space)
    out = []
    for values in itertools.product(*[space[k] for k in keys]):
        params = dict(zip(keys, values))
        out.append(Candidate(family, params, lambda p=params: build(**p)))
    return out


def run_parallel(tasks: list[Callable[[], object]], workers: int = 4) -> list[object]:
    """Run driver-side job submissions concurrently; Spark runs their tasks in parallel."""
    if workers <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda t: t(), tasks))


def stratified_folds(df: DataFrame, key: str, label: str, k: int, seed: int | str,
                     fold_col: str = "fold") -> DataFrame:
    """Fold 0..k-1 by position within each class in seeded-hash order (exactly stratified).

    Rows are numbered within the starts of their hashes, at most 65,536 for each class,
    whose counts tell how many rows come before. So rows move once and need no common order.
    """
    staged = df.withColumn("_h", seeded_hash(key, seed)).withColumn("_start", F.substring("_h", 1, 4))
    counts = staged.groupBy(F.col(label).alias("_class"), F.col("_start").alias("_of")).count()
    before = counts.select("_class", "_of", (F.sum("count").over(Window.partitionBy("_class").orderBy("_of")) - F.col("count")).alias("_before"))
    numbered = staged.withColumn("_row", F.row_number().over(Window.partitionBy(label, "_start").orderBy("_h", key)))
    placed = numbered.join(F.broadcast(before), F.col(label).eqNullSafe(F.col("_class")) & F.col("_start").eqNullSafe(F.col("_of")))
    return placed.select(*df.columns, F.pmod(F.col("_before") + F.col("_row") - 1, F.lit(k)).cast("int").alias(fold_col))


def hash_folds(df: DataFrame, key: str, k: int, seed: int | str, fold_col: str = "fold") -> DataFrame:
    """Fold 0..k-1 by position in seeded-hash order (equal sizes up to one row)."""
    staged = df.withColumn("_h", seeded_hash(key, seed))
    ranked = dense_index(staged, ["_h", key], "_pos")
    return ranked.withColumn(fold_col, F.pmod(F.col("_pos"), F.lit(k)).cast("int")).drop("_h", "_pos")


def f1_from(pred: DataFrame, label: str = "label", prediction: str = "prediction",
            weight: str | None = None) -> float:
    """F1 of class 1; rows count ``weight`` times when a multiplicity column is given."""
    y, p = F.col(label), F.col(prediction)
    w = F.col(weight) if weight else F.lit(1.0)

    def total(cond):
        return F.sum(F.when(cond, w).otherwise(F.lit(0.0)))

    r = pred.agg(total((y == 1) & (p == 1)).alias("tp"), total((y == 0) & (p == 1)).alias("fp"),
                 total((y == 1) & (p == 0)).alias("fn")).collect()[0]
    den = 2 * (r["tp"] or 0) + (r["fp"] or 0) + (r["fn"] or 0)
    return 2 * r["tp"] / den if den else 0.0


def r2_from(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    r = pred.agg(F.sum((y - p) * (y - p)).alias("res"), (F.var_pop(y) * F.count(F.lit(1))).alias("tot")).collect()[0]
    return None if not r["tot"] else 1.0 - r["res"] / r["tot"]


def cross_validate(candidates: list[Candidate], data: DataFrame, k: int,
                   score: Callable[[DataFrame], float], workers: int = 4, fold_col: str = "fold") -> None:
    """Mean score over k folds for each candidate; a failed fit scores 0 and keeps its error."""
    for i, c in enumerate(candidates):
        c.order = i

    def one(c: Candidate) -> Candidate:
        t0 = time.perf_counter()
        try:
            scores = []
            for f in range(k):
                model = c.build().fit(data.where(F.col(fold_col) != f))
                scores.append(score(model.transform(data.where(F.col(fold_col) == f))) or 0.0)
            c.scores = scores
        except Exception as exc:  # a candidate that cannot be fitted is scored 0, as the search promises
            c.scores, c.error = [0.0] * k, f"{type(exc).__name__}: {exc}"[:500]
        c.seconds = time.perf_counter() - t0
        return c

    run_parallel([lambda c=c: one(c) for c in candidates], workers)


def mean_score(c: Candidate) -> float:
    return sum(c.scores) / len(c.scores) if c.scores else 0.0


def rank_within_family(candidates: list[Candidate]) -> dict[int, int]:
    """Rank 1 = best mean score per family; ties go to the earlier candidate."""
    ranks = {}
    by_family: dict[str, list[Candidate]] = {}
    for c in candidates:
        by_family.setdefault(c.family, []).append(c)
    for fam in by_family.values():
        for r, c in enumerate(sorted(fam, key=lambda c: (-mean_score(c), c.order)), start=1):
            ranks[c.order] = r
    return ranks
