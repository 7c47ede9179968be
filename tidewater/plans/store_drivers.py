"""What drives weekly store sales, and estimates of the figures that are missing, from one least-squares fit.

Every store has an indicator of its own. These drop out of the equations: the weights
of all other features follow from deviations from the store means, and each store's
coefficient from its means by back-substitution. Sums per store stay in Spark, so
neither the plan nor the solved matrix grows with the number of stores. Of equally
good fits the one with the smallest sum of squared coefficients is taken.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import date_parts_from_text
from tidewater.operators.linear import summed_products
from tidewater.operators.rows import dense_index
from tidewater.plans.store import fill_flag_from_calendar, holiday_calendar_for, load_store_sales, sales_features
from tidewater.plans.store_models import LABEL, SalesEncoding, row_vector

#: Directions with less than this part of the largest spread count as having none.
MIN_SPREAD = 1e-10


class SalesFit(NamedTuple):
    """A fitted model; ``total`` and ``within`` are products of deviations of (1, features, sales) from all means and from store means."""

    features: list[tuple[str, Column]]
    weights: np.ndarray
    intercept: float | None
    stores: DataFrame
    total: np.ndarray
    within: np.ndarray


def least_norm_weights(within: np.ndarray, between: np.ndarray) -> np.ndarray:
    """Weights that fit the deviations from level means best; of equal ones those that make all coefficients smallest.

    Both matrices hold products of (features, target): ``within`` of deviations from
    the level means, ``between`` of each level's means less those of the level without
    an indicator, from which the levels' coefficients follow.
    """
    spread, directions = np.linalg.eigh(within[:-1, :-1])
    solid = spread > MIN_SPREAD * max(spread.max(initial=0.0), 1.0)
    w = directions[:, solid] @ ((directions[:, solid].T @ within[:-1, -1]) / spread[solid])
    free = directions[:, ~solid]
    penalty = np.eye(len(w)) + between[:-1, :-1]
    return w + free @ np.linalg.solve(free.T @ penalty @ free, free.T @ (between[:-1, -1] - penalty @ w))


def fit_sales(rows: DataFrame) -> SalesFit:
    """Least squares of weekly sales on all encoded features of ``rows``, a table of sales features."""
    rows = rows.persist()
    encoding = SalesEncoding(rows, ["holiday_flag"])
    first, mean = rows.agg(F.min("store"), F.avg(LABEL)).first()
    shift = mean or 0.0
    g = row_vector(encoding, shift)
    p = len(g)
    # Rows without a store have no indicator set, as those of the first store.
    sums = rows.groupBy(F.coalesce("store", F.lit(first)).alias("store")).agg(F.array(*[F.sum(x) for x in g]).alias("sums")).persist()
    h = [F.col("sums")[i] for i in range(p)]
    products = summed_products(rows, g, [])[()]
    within = products - summed_products(sums, h, [], lambda i, j: h[i] * h[j] / h[0])[()]
    total = products - np.outer(products[0], products[0]) / max(products[0, 0], 1.0)
    found = sums.where(F.col("store").eqNullSafe(F.lit(first))).first()
    base = np.array(found["sums"]) / found["sums"][0] if found else np.zeros(p)
    apart = [h[i] / h[0] - F.lit(float(base[i])) for i in range(1, p)]
    w = least_norm_weights(within[1:, 1:], summed_products(sums, apart, [])[()])
    rest = apart[-1]
    for x, wi in zip(apart, w):
        rest = rest - x * F.lit(float(wi))
    stores = sums.where(F.col("store") != F.lit(first)).select("store", rest.alias("coefficient"))
    rows.unpersist()
    return SalesFit(encoding.features(), w, float(base[-1] + shift - base[1:-1] @ w) if found else None, stores, total[1:, 1:], within[1:, 1:])


def _r2(fit: SalesFit, kept: list[int], with_stores: bool) -> float | None:
    """R2 of the least-squares fit on some features, with or without the store indicators."""
    m = (fit.within if with_stores else fit.total)[np.ix_([*kept, -1], [*kept, -1])]
    w = least_norm_weights(m, np.zeros_like(m))
    return None if fit.total[-1, -1] <= 0 else float(1 - (m[-1, -1] - w @ m[:-1, -1]) / fit.total[-1, -1])


def store_sales_drivers(spark: SparkSession, data_dir: str, top: int = 2) -> DataFrame:
    """Coefficients of the sales model by size, and how well the ``top`` attributes with the largest ones explain sales alone."""
    fit = fit_sales(sales_features(load_store_sales(spark, data_dir)))
    names = [n for n, _ in fit.features]
    attributes = ["holiday_flag" if n.startswith("cat__") else n.removeprefix("num__") for n in names]
    few = spark.createDataFrame([*zip(names, attributes, map(float, fit.weights))], "feature string, attribute string, coefficient double")
    every = few.unionByName(fit.stores.select(F.concat(F.lit("cat__store_"), "store").alias("feature"), F.lit("store").alias("attribute"), "coefficient"))
    sizes = every.groupBy("attribute").agg(F.max(F.abs("coefficient")).alias("size")).collect()  # one row for each column
    kept = [r["attribute"] for r in sorted(sizes, key=lambda r: (-r["size"], r["attribute"]))[:top]]
    r2_all = _r2(fit, list(range(len(names))), True)
    r2_kept = _r2(fit, [i for i, a in enumerate(attributes) if a in kept], "store" in kept)
    ranked = dense_index(every.withColumn("order", -F.abs("coefficient")), ["order", "feature"], "place")
    return ranked.select("feature", "attribute", "coefficient", (F.col("place") + 1).cast("int").alias("rank"), F.col("attribute").isin(kept).alias("kept"),
                         F.lit(r2_all).cast("double").alias("r2_all"), F.lit(None if r2_all is None else min(r2_kept, r2_all)).cast("double").alias("r2_kept"))


def store_sales_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated sales of every store week without a figure; null if no week has one."""
    raw = load_store_sales(spark, data_dir)
    fit = fit_sales(sales_features(raw))
    missing = fill_flag_from_calendar(raw.where(F.col(LABEL).isNull()), holiday_calendar_for(raw))
    parts = date_parts_from_text("week_date")
    missing = missing.withColumns({c: parts[c] for c in ("year", "month", "day")}).withColumn("store", F.col("store").cast("int"))
    estimate = F.lit(fit.intercept).cast("double") + F.coalesce("coefficient", F.lit(0.0))
    for (_, x), w in zip(fit.features, fit.weights):
        estimate = estimate + x * F.lit(float(w))
    return missing.join(fit.stores, "store", "left").select("store", "week_date", estimate.alias("estimate"))
