"""Linear models of weekly store sales: least squares, ridge and fold scans.

Both models are fitted from sums of products (``tidewater.operators.linear``).
Every store has an indicator of its own; these are eliminated from the equations
with per-store sums that stay in Spark, so neither the plan nor the solved matrix
grows with the number of stores. Cross-validation over 22 fold counts numbers the
rows once: every fold boundary of every fold count cuts the numbering into
segments, whose sums add up to any fold that is needed.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import DEFAULT_SEED, seeded_hash
from tidewater.operators.linear import level_terms, r2_of_products, solve_products, summed_products
from tidewater.operators.rows import at_or_below, dense_index, exact_count, smallest_k_cutoff
from tidewater.plans.store import FEATURE_COLUMNS, feature_steps

NUMERIC = ["temperature", "fuel_price", "cpi", "unemployment", "year", "month", "day"]
CATEGORICAL = ["store", "holiday_flag"]
LABEL = "weekly_sales"


class SalesEncoding:
    """Mean-filled standardised numbers and drop-first indicators of store and holiday flag."""

    def __init__(self, fit_rows: DataFrame, categorical: list[str] = CATEGORICAL):
        aggs = []
        for i, c in enumerate(NUMERIC):
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}"), F.count(x).alias(f"n{i}")]
        aggs.append(F.count(F.lit(1)).alias("rows"))
        r = fit_rows.agg(*aggs).collect()[0]
        self.mean, self.std = {}, {}
        for i, c in enumerate(NUMERIC):
            m, v, nn = r[f"m{i}"], r[f"v{i}"], r[f"n{i}"]
            self.mean[c] = m
            # population std of the mean-filled column: filled values add no spread
            self.std[c] = math.sqrt(v * nn / r["rows"]) if m is not None and r["rows"] else None
        self.categories = {}
        for c in categorical:
            vals = [row[0] for row in fit_rows.select(c).where(F.col(c).isNotNull()).distinct().collect()]
            self.categories[c] = sorted(vals)

    def features(self) -> list[tuple[str, Column]]:
        feats = []
        for c in NUMERIC:
            m, s = self.mean[c], self.std[c]
            x = F.coalesce(F.col(c).cast("double"), F.lit(m))
            feats.append((f"num__{c}", (x - F.lit(m)) / F.lit(s) if s else F.lit(0.0)))
        for c in self.categories:
            for v in self.categories[c][1:]:
                feats.append((f"cat__{c}_{int(v)}", F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))))
        return feats


def _features_with_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with a stable row key (source file and row position)."""
    raw = spark.read.parquet(f"{data_dir.rstrip('/')}/store_sales.parquet")
    raw = raw.select(
        F.col("store").cast("double"), "week_date",
        *[F.col(c).cast("double") for c in ["weekly_sales", "holiday_flag", "temperature", "fuel_price", "cpi",
                                           "unemployment"]],
        F.concat_ws(":", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string")).alias("_key"))
    final = feature_steps(raw)[-1]
    return final.select(F.col("store").cast("int").alias("store"), *FEATURE_COLUMNS[1:], "_key")


def random_split(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int | str = DEFAULT_SEED) -> DataFrame:
    staged = df.withColumn("_h", seeded_hash(key, seed))
    k = exact_count(staged.count(), test_fraction, "ceil")
    cut = smallest_k_cutoff(staged, "_h", key, k)
    return staged.withColumn("split", F.when(at_or_below("_h", key, cut), "test").otherwise("train")).drop("_h")


def row_vector(enc: SalesEncoding, shift: float) -> list[Column]:
    """(1, features without the store indicators, label less ``shift``)."""
    return [F.lit(1.0), *[e for _, e in enc.features()], F.col(LABEL) - F.lit(shift)]


def store_sales_regression(spark: SparkSession, data_dir: str, seed: int | str = DEFAULT_SEED) -> DataFrame:
    """Train and test scores of least squares and ridge (alpha 1) on the feature table."""
    data = random_split(_features_with_key(spark, data_dir), "_key", 0.2, seed).persist()
    train = data.where(F.col("split") == "train")
    enc = SalesEncoding(train, ["holiday_flag"])
    first, stores, shift = train.agg(F.min("store"), F.count_distinct("store"), F.avg(LABEL)).collect()[0]
    g = row_vector(enc, shift or 0.0)
    p = len(g)
    products = summed_products(data, g, ["split"])

    def sums(split: str) -> Column:
        return F.array(*[F.sum(F.when(F.col("split") == split, x).otherwise(0.0)) for x in g])

    levels = data.where(F.col("store") != F.lit(first)).groupBy("store").agg(sums("train").alias("fit"), sums("test").alias("test"))
    models = {"linear": 0.0, "ridge": 1.0}
    levels = levels.select("fit", F.explode(F.array(*[F.lit(a) for a in models.values()])).alias("alpha"), "test").select(
        "fit", "alpha", F.explode(F.create_map(F.lit("train"), "fit", F.lit("test"), "test")).alias("split", "held"))
    fit_terms, held_terms = level_terms(levels, ["alpha", "split"], p)
    data.unpersist()
    none = np.zeros((p, p))
    m_train, m_test = products.get(("train",), none), products.get(("test",), none)
    n_train, n_test = int(m_train[0, 0]), int(m_test[0, 0])
    n_features = p - 2 + max(stores - 1, 0)
    rows = []
    for name, alpha in models.items():
        e = solve_products(m_train - fit_terms.get((alpha, "train"), none), alpha)
        error = {s: float(e @ (m + held_terms.get((alpha, s), none)) @ e) for s, m in (("train", m_train), ("test", m_test))}
        r2_test = r2_of_products(m_test, error["test"])
        free = n_test - n_features - 1
        rows.append((name, n_train, n_test, n_features, r2_of_products(m_train, error["train"]), r2_test,
                     math.sqrt(max(error["test"], 0.0) / n_test) if n_test else None,
                     None if r2_test is None or free <= 0 else 1 - (1 - r2_test) * (n_test - 1) / free))
    return spark.createDataFrame(rows, "model string, n_train bigint, n_test bigint, p int, r2_train double, "
                                       "r2_test double, rmse_test double, adj_r2_test double")


def _fold_bounds(n: int, k: int) -> list[int]:
    q, r = divmod(n, k)
    bounds, start = [], 0
    for f in range(k):
        start += q + (1 if f < r else 0)
        bounds.append(start)
    return bounds


def store_sales_cross_validation(spark: SparkSession, data_dir: str, k_min: int = 3, k_max: int = 24,
                                 alpha: float = 1.0) -> DataFrame:
    """Ridge R2 over k contiguous folds of the ordered feature table, for k = 3..24."""
    from pyspark.ml.feature import Bucketizer

    data = _features_with_key(spark, data_dir)
    enc = SalesEncoding(data, ["holiday_flag"])
    order = ["store", "year", "month", "day", LABEL, "holiday_flag", "temperature", "fuel_price", "cpi",
             "unemployment", "_key"]
    n = data.count()
    ranked = dense_index(data, order, "_pos", n_rows=n)
    cuts = sorted({b for k in range(k_min, k_max + 1) for b in _fold_bounds(n, k)} - {n})
    splits = [-math.inf] + [float(c) for c in cuts] + [math.inf]
    seg = Bucketizer(splits=splits, inputCol="_posd", outputCol="_seg").transform(
        ranked.withColumn("_posd", F.col("_pos").cast("double")))
    first, shift = data.agg(F.min("store"), F.avg(LABEL)).collect()[0]
    g = row_vector(enc, shift or 0.0)
    p = len(g)
    seg = seg.select("store", F.col("_seg").cast("int").alias("_seg"), *[x.alias(f"g{i}") for i, x in enumerate(g)]).persist()
    g = [F.col(f"g{i}") for i in range(p)]
    products = summed_products(seg, g, ["_seg"])
    none = np.zeros((p, p))
    total = sum(products.values(), none)

    # One row per segment and fold count: as many as the fold counts make, whatever the data.
    seg_starts = [0] + cuts
    fold_of = [(i, k, int(np.searchsorted(_fold_bounds(n, k), s, "right"))) for k in range(k_min, k_max + 1)
               for i, s in enumerate(seg_starts)]
    folds = F.broadcast(spark.createDataFrame(fold_of, "_seg int, k int, fold int"))
    add_up = [F.sum(x).alias(f"g{i}") for i, x in enumerate(g)]
    by_store = seg.where(F.col("store") != F.lit(first)).groupBy("_seg", "store").agg(*add_up)
    whole = by_store.groupBy("store").agg(F.array(*[F.sum(x) for x in g]).alias("whole"))
    held = by_store.join(folds, "_seg").groupBy("k", "fold", "store").agg(F.array(*[F.sum(x) for x in g]).alias("held"))
    rest = F.zip_with("whole", "held", lambda a, b: a - b)
    levels = held.join(whole, "store").select("k", "fold", "held", F.lit(alpha).alias("alpha"), F.explode(
        F.create_map(F.lit("whole"), F.col("whole"), F.lit("rest"), rest)).alias("part", "fit"))
    all_terms, _ = level_terms(whole.select(F.col("whole").alias("fit"), F.col("whole").alias("held"), F.lit(alpha).alias("alpha")), [], p)
    fit_terms, held_terms = level_terms(levels, ["k", "fold", "part"], p)
    seg.unpersist()
    rows = []
    for k in range(k_min, k_max + 1):
        scores = []
        for f in range(k):
            fold = sum((products.get((i,), none) for i, kk, ff in fold_of if kk == k and ff == f), none)
            # Stores outside the fold keep their whole sums; those in it lose the fold's rows.
            terms = all_terms.get((), none) - fit_terms.get((k, f, "whole"), none) + fit_terms.get((k, f, "rest"), none)
            e = solve_products(total - fold - terms, alpha)
            r2 = r2_of_products(fold, float(e @ (fold + held_terms.get((k, f, "rest"), none)) @ e))
            scores.append(float("nan") if r2 is None else r2)
        arr = np.array(scores, dtype=float)
        rows.append([k, float(np.mean(arr)), float(np.std(arr))])
    best_mean = max(r[1] for r in rows)
    best_k = next(r[0] for r in rows if r[1] == best_mean)
    out = [(k, m, s, bool(k == best_k and best_mean > 0)) for k, m, s in rows]
    return spark.createDataFrame(out, "k int, mean_r2 double, std_r2 double, best boolean")
