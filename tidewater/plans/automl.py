"""Model leaderboard for an uploaded table: profile, prepare, fit a roster, rank, export.

The upload is profiled (shape, types, nulls), prepared by one of the
preparation recipes, split 80/20 by a seeded hash of its key, and every roster
model is fitted on the training rows, a few at a time. Scores come from one
grouped aggregation over the stacked predictions of all models; only the small
confusion counts of classifiers reach the driver. A model whose fit fails is
left out of the scores and listed with its error instead.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.functions.columns import DEFAULT_SEED
from tidewater.operators.features import to_vector
from tidewater.operators.metrics import regression_scores
from tidewater.operators.models import run_parallel
from tidewater.operators.profile import null_profile, table_shape
from tidewater.operators.rows import hash_split
from tidewater.plans.cars import recipe_features
from tidewater.session import scratch_path
from tidewater.sources.tables import read_table

SCORE_SCHEMA = ("model string, split string, rank int, r2 double, adj_r2 double, rmse double, accuracy double, "
                "balanced_accuracy double, f1 double, roc_auc double, average_precision double, fit_seconds double")
# A numeric target with more distinct values than this is a regression target.
MAX_CLASSES = 20
ENSEMBLE_OPTIONS = ("No", "Yes", "Only")


def infer_task(df: DataFrame, target: str) -> str:
    numeric = df.schema[target].dataType.simpleString() in (
        "tinyint", "smallint", "int", "bigint", "float", "double") or df.schema[target].dataType.simpleString(
    ).startswith("decimal")
    if not numeric:
        return "classification"
    distinct = df.select(target).where(F.col(target).isNotNull()).distinct().limit(MAX_CLASSES + 1).count()
    return "regression" if distinct > MAX_CLASSES else "classification"


def regression_roster(seed: int) -> list[tuple[str, Callable[[], object] | None]]:
    """Name and estimator builder; ``None`` marks the mean-of-train baseline."""
    return [
        ("linear_regression", lambda: LinearRegression()),
        ("ridge", lambda: LinearRegression(regParam=1.0, elasticNetParam=0.0, standardization=False)),
        ("lasso", lambda: LinearRegression(regParam=0.1, elasticNetParam=1.0, standardization=False)),
        ("elastic_net", lambda: LinearRegression(regParam=0.1, elasticNetParam=0.5, standardization=False)),
        ("generalized_linear", lambda: GeneralizedLinearRegression(family="gaussian", link="identity")),
        ("decision_tree", lambda: DecisionTreeRegressor(maxDepth=8, seed=seed)),
        ("random_forest", lambda: RandomForestRegressor(numTrees=50, maxDepth=8, seed=seed)),
        ("gradient_boosting", lambda: GBTRegressor(maxIter=50, maxDepth=4, seed=seed)),
        ("baseline_mean", None),
    ]


def classification_roster(seed: int, n_features: int, n_classes: int) -> list[tuple[str, Callable[[], object] | None]]:
    roster = [
        ("logistic_regression", lambda: LogisticRegression(maxIter=100)),
        ("logistic_l1", lambda: LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=1.0)),
        ("decision_tree", lambda: DecisionTreeClassifier(maxDepth=8, seed=seed)),
        ("random_forest", lambda: RandomForestClassifier(numTrees=50, maxDepth=8, seed=seed)),
        ("naive_bayes", lambda: NaiveBayes(modelType="gaussian")),
        ("neural_network", lambda: MultilayerPerceptronClassifier(
            layers=[n_features, 16, n_classes], maxIter=100, seed=seed)),
    ]
    if n_classes == 2:
        roster += [("linear_svm", lambda: LinearSVC(maxIter=100)),
                   ("gradient_boosting", lambda: GBTClassifier(maxIter=50, maxDepth=4, seed=seed))]
    roster.append(("baseline_majority", None))
    return roster


def _class_scores(counts: list, models: list[tuple[str, str]], n_classes: int) -> dict:
    """Scores per (model, split) from confusion counts (label, prediction, rows)."""
    out = {}
    for key in models:
        cm = {(int(r["label"]), int(r["prediction"])): r["rows"] for r in counts if (r["model"], r["split"]) == key}
        n = sum(cm.values())
        if not n:
            continue
        classes = range(n_classes)
        tp = {c: cm.get((c, c), 0) for c in classes}
        actual = {c: sum(v for (a, _), v in cm.items() if a == c) for c in classes}
        predicted = {c: sum(v for (_, p), v in cm.items() if p == c) for c in classes}
        recall = {c: tp[c] / actual[c] for c in classes if actual[c]}
        f1 = {c: 2 * tp[c] / (actual[c] + predicted[c]) if actual[c] + predicted[c] else 0.0 for c in classes}
        scores = {"accuracy": sum(tp.values()) / n,
                  "balanced_accuracy": sum(recall.values()) / len(recall) if recall else None}
        if n_classes == 2:
            scores["f1"] = f1[1] if actual[1] + predicted[1] else None
            tn = tp[0]
            spec = tn / actual[0] if actual[0] else None
            rec = recall.get(1)
            prec = tp[1] / predicted[1] if predicted[1] else None
            prev = actual[1] / n
            scores["roc_auc"] = (rec + spec) / 2 if rec is not None and spec is not None else None
            scores["average_precision"] = (prec * rec + (1 - rec) * prev
                                           if prec is not None and rec is not None else None)
        else:
            scores["f1"] = sum(f1.values()) / n_classes
        out[key] = scores
    return out


def leaderboard(df: DataFrame, key: str, target: str | None = None, task: str | None = None,
                recipe: str = "custom", ensemble: str = "No", test_fraction: float = 0.2,
                seed: int = DEFAULT_SEED, workers: int = 4) -> dict[str, DataFrame]:
    """Ranked scores, failures and the upload profile for ``df`` (target: last column by default)."""
    if ensemble not in ENSEMBLE_OPTIONS:
        raise ValueError(f"ensemble must be one of {ENSEMBLE_OPTIONS}")
    spark = df.sparkSession
    target = target or df.columns[-1]
    profile = {"shape": table_shape(df), "nulls": null_profile(df)}
    labelled = df.where(F.col(target).isNotNull())
    task = task or infer_task(labelled, target)
    feats = recipe_features(labelled, key, target, recipe)
    classes: list = []
    if task == "classification":
        classes = sorted(r[0] for r in labelled.select(target).distinct().collect())
        code = F.array_position(F.array(*[F.lit(v) for v in classes]), F.col(target)) - 1
        label = code.cast("double")
    else:
        label = F.col(target).cast("double")
    split = hash_split(labelled.withColumn("label", label), key, test_fraction, seed)
    data = to_vector(split, feats, keep=[key, "split", "label"]).persist()
    train = data.where(F.col("split") == "train")
    roster = (regression_roster(seed) if task == "regression"
              else classification_roster(seed, len(feats), len(classes)))
    if task == "regression":
        base = train.agg(F.avg("label")).collect()[0][0]
    else:
        base = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]

    results: dict[str, dict] = {}

    def fit(name: str, build) -> None:
        t0 = time.perf_counter()
        try:
            if build is None:
                preds = data.withColumn("prediction", F.lit(float(base)))
            else:
                preds = build().fit(train).transform(data)
            seconds = time.perf_counter() - t0
            results[name] = {"preds": preds.select(F.lit(name).alias("model"), key, "split", "label",
                                                   F.col("prediction").cast("double").alias("prediction")),
                             "seconds": seconds}
        except Exception as exc:  # a model that cannot be fitted goes to the failure table
            results[name] = {"error": f"{type(exc).__name__}: {str(exc)[:500]}"}

    run_parallel([lambda n=n, b=b: fit(n, b) for n, b in roster], workers)
    fitted = [n for n, _ in roster if "preds" in results[n]]
    failures = spark.createDataFrame([(n, results[n]["error"]) for n, _ in roster if "error" in results[n]],
                                     "model string, error string")
    stacked = None
    for n in fitted:
        stacked = results[n]["preds"] if stacked is None else stacked.unionByName(results[n]["preds"])
    seconds = {n: results[n]["seconds"] for n in fitted}
    if ensemble != "No" and len(fitted) > 1:
        members = [n for n in fitted if not n.startswith("baseline")]
        mine = stacked.where(F.col("model").isin(members))
        if task == "regression":
            vote = mine.groupBy(key, "split", "label").agg(F.avg("prediction").alias("prediction"))
        else:
            votes = mine.groupBy(key, "split", "label", "prediction").agg(F.count(F.lit(1)).alias("_v"))
            w = Window.partitionBy(key).orderBy(F.desc("_v"), "prediction")
            vote = votes.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "_v")
        stacked = stacked.unionByName(vote.select(F.lit("voting").alias("model"), key, "split", "label",
                                                  "prediction"))
        seconds["voting"] = sum(seconds[m] for m in members)
        if ensemble == "Only":
            stacked = stacked.where(F.col("model") == "voting")
    if stacked is None:
        return {"scores": spark.createDataFrame([], SCORE_SCHEMA), "failures": failures, **profile}
    models = [r[0] for r in stacked.select("model").distinct().collect()]
    rows = []
    if task == "regression":
        for r in regression_scores(stacked, "label", "prediction", p=len(feats), by=["model", "split"]).collect():
            rows.append((r["model"], r["split"], None, r["r2"], r["adj_r2"], r["rmse"],
                         None, None, None, None, None, seconds[r["model"]]))
    else:
        counts = stacked.groupBy("model", "split", "label", "prediction").agg(
            F.count(F.lit(1)).alias("rows")).collect()
        keys = [(m, s) for m in models for s in ("train", "test")]
        for (m, s), sc in _class_scores(counts, keys, len(classes)).items():
            rows.append((m, s, None, None, None, None, sc["accuracy"], sc["balanced_accuracy"], sc.get("f1"),
                         sc.get("roc_auc"), sc.get("average_precision"), seconds[m]))
    order = {n: i for i, (n, _) in enumerate(roster)}
    order["voting"] = len(order)
    primary = 3 if task == "regression" else 8
    ranked = []
    for s in ("train", "test"):
        part = sorted([r for r in rows if r[1] == s],
                      key=lambda r: (r[primary] is None, -(r[primary] or 0.0), order[r[0]]))
        ranked += [(r[0], r[1], i + 1, *r[3:]) for i, r in enumerate(part)]
    data.unpersist()
    return {"scores": spark.createDataFrame(ranked, SCORE_SCHEMA), "failures": failures, **profile}


def export_scores(scores: DataFrame, path: str) -> None:
    """Write the ranked scores, model names included, as one CSV file with a header."""
    scores.orderBy("split", "rank").coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def automl_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of the car pricing table (daily price, the last column), exported as CSV."""
    cars = read_table(spark, data_dir, "car_prices")
    board = leaderboard(cars, "row_index")
    export_scores(board["scores"], scratch_path(spark, "automl-leaderboard-csv"))
    return board["scores"]
