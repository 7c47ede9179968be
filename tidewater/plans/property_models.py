"""Flat sale value: a boosted-tree price model and the valuation report built on it.

The encoding (indicators and min-max scaling fitted on training rows) is a SQL
projection, so encoding and model save together as one MLlib pipeline that the
report loads back. Local prices come from the same box statistics as the
neighbourhood table, computed around each subject's own coordinates.
"""

from __future__ import annotations

import threading

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import DEFAULT_SEED, format_thousands
from tidewater.operators.features import encoding_stages, fit_categories, fit_numeric, sql_indicators, sql_min_max
from tidewater.operators.models import r2_from
from tidewater.operators.rows import dense_index, hash_split, persist_compact
from tidewater.plans.housing import DATASET_COLUMNS, neighbourhood, property_dataset
from tidewater.session import scratch_path
from tidewater.sources.tables import table_version

LABEL = "valeur_fonciere"
CATEGORICAL = ["nature_mutation", "type_local"]
NUMERIC = ["nombre_pieces_principales", "surface", "latitude", "longitude"]
# Boosted trees: 100 rounds of depth-3 trees with learning rate 0.1.
GBT_PARAMS = {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1}

_MEMO: dict[tuple, dict] = {}
_LOCK = threading.Lock()


def with_row_key(sales: DataFrame) -> DataFrame:
    """A key per sale: the dataset rows are distinct, so their full text identifies them."""
    return sales.withColumn("_row", F.to_json(F.struct(*DATASET_COLUMNS)))


def price_features(train: DataFrame) -> list[tuple[str, str]]:
    """(name, SQL) encoded features fitted on ``train``: drop-first indicators, then scaled numbers."""
    cats = fit_categories(train, CATEGORICAL)
    stats = fit_numeric(train, NUMERIC)
    feats = []
    for c in CATEGORICAL:
        feats += sql_indicators(c, cats[c], f"{c}_", drop_first=True)
    feats += [(c, sql_min_max(c, stats)) for c in NUMERIC]
    return feats


def fit_price_model(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> dict:
    """Split, fit, score and save the price pipeline (memoised per session and folder)."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), *[table_version(spark, data_dir, t) for t in ("register", "gazetteer")], seed)
    with _LOCK:
        if key in _MEMO:
            return _MEMO[key]
    data = hash_split(with_row_key(property_dataset(spark, data_dir)), "_row", 0.2, seed)
    data = persist_compact(data.withColumn("label", F.col(LABEL).cast("double")))
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    feats = price_features(train)
    stages = encoding_stages(feats)
    gbt = GBTRegressor(labelCol="label", seed=seed, **GBT_PARAMS)
    prep = PipelineModel(stages=stages)
    model = gbt.fit(prep.transform(train))
    pipeline = PipelineModel(stages=[*stages, model])
    path = scratch_path(spark, "property-price-model")
    pipeline.write().overwrite().save(path)
    result = {
        "path": path,
        "features": [n for n, _ in feats],
        "importances": [float(v) for v in model.featureImportances.toArray()],
        "r2_train": r2_from(pipeline.transform(train)),
        "r2_test": r2_from(pipeline.transform(test)),
    }
    data.unpersist()
    with _LOCK:
        _MEMO[key] = result
    return result


def property_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per encoded feature: its importance and the model's train and test R2."""
    res = fit_price_model(spark, data_dir)
    imp = res["importances"] + [0.0] * (len(res["features"]) - len(res["importances"]))
    rows = [(f, v, res["r2_train"], res["r2_test"]) for f, v in zip(res["features"], imp)]
    return spark.createDataFrame(rows, "feature string, importance double, r2_train double, r2_test double")


def plain_number(c, decimals: int):
    """``c`` with ``decimals`` decimals (half-even) and no thousands separator."""
    return F.regexp_replace(F.format_number(c, decimals), ",", "")


def valuation_report(subjects: DataFrame, sales: DataFrame, model_path: str) -> DataFrame:
    """Estimate each subject with the saved pipeline and compare it with local prices per m2."""
    priced = PipelineModel.load(model_path).transform(subjects).select(
        "subject_no", "surface", F.col("prediction").alias("estimate"))
    local = neighbourhood(subjects, sales, "subject_no").select(
        "subject_no", F.col("price_per_m2").alias("local_price_per_m2"))
    out = priced.join(local, "subject_no", "left")
    gap = F.try_divide(F.lit(100.0) * (F.try_divide("estimate", "surface") - F.col("local_price_per_m2")),
                       F.col("local_price_per_m2"))
    out = out.withColumn("gap_pct", F.when(F.col("local_price_per_m2").isNotNull(), gap))
    return out.select(
        F.col("subject_no").cast("bigint"), "estimate", "local_price_per_m2", "gap_pct",
        F.concat(format_thousands("estimate"), F.lit(" €")).alias("estimate_text"),
        F.concat(plain_number(F.col("surface"), 0), F.lit(" m²")).alias("surface_text"),
        F.concat(plain_number(F.col("gap_pct"), 2), F.lit("%")).alias("gap_text"),
    )


def property_valuation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flat of the training table valued as a request and set against its neighbourhood."""
    res = fit_price_model(spark, data_dir)
    sales = property_dataset(spark, data_dir)
    order = ["adresse", LABEL, "surface", "nombre_pieces_principales", "nature_mutation"]
    subjects = dense_index(sales, order, "subject_no")
    return valuation_report(subjects, sales, res["path"])
