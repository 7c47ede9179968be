"""By what factor each attribute of a car multiplies its daily price."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.glm import POWERS, fit_log_link
from tidewater.operators.linear import products_by_key
from tidewater.plans.cars import LABEL, split_and_encoding


def car_price_factors(spark: SparkSession, data_dir: str, tweedie_power: float = POWERS["tweedie"]) -> DataFrame:
    """Factor of each encoded feature in Poisson, Gamma and Tweedie regressions, with R2 on training and held-out cars.

    Cars without a price above 0 are left out after the split.
    """
    split, encoding = split_and_encoding(spark, data_dir)
    features = encoding.features()
    rows = split.where(F.col(LABEL) > 0).select(F.array(*[x.cast("double") for _, x in features]).alias("x"),
                                                F.col(LABEL).cast("double").alias("y"), F.col("split").alias("key")).persist()
    fits = fit_log_link(rows.where("key = 'train'"), POWERS | {"tweedie": tweedie_power})

    def residuals(key: np.ndarray, x: np.ndarray, y: np.ndarray) -> Iterator[tuple]:
        for part in set(key.tolist()):
            here = key == part
            yield part, here, 1.0, y[here]
            for name, b in fits.items():
                yield f"{name} {part}", here, 1.0, y[here] - np.exp(b[0] + x[here] @ b[1:])

    sums = products_by_key(rows, residuals)
    rows.unpersist()

    def r2(family: str, part: str) -> float | None:
        if part not in sums:
            return None
        m = sums[part]
        spread = m[-1, -1] - m[0, -1] ** 2 / m[0, 0]
        return float(1 - sums[f"{family} {part}"][-1, -1] / spread) if spread > 0 else None

    names = ["intercept", *[name for name, _ in features]]
    out = [(family, name, float(np.exp(b)), r2(family, "train"), r2(family, "test")) for family, fit in fits.items() for name, b in zip(names, fit)]
    return spark.createDataFrame(out, "family string, feature string, factor double, r2_train double, r2_test double")
