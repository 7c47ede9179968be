"""Conversion classifiers: baseline, cross-validated search, weight and holdout sweeps, ensembles.

Training rows are labelled visits younger than 56; the test rows are the 10%
stratified split of ``visits_stratified_split``. Features are standardised
age, new_user and pages plus drop-first indicators of country and source,
fitted on the training rows and kept as SQL so a fitted encoding saves with
its model.
"""

from __future__ import annotations

import math
import threading
import time

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import DEFAULT_SEED, seeded_hash
from tidewater.operators.features import encoding_stages, fit_categories, fit_numeric, sql_indicators, sql_standardized
from tidewater.operators.linear import lda_fit, moments_by
from tidewater.operators.metrics import confusion_long
from tidewater.operators.models import (
    Candidate,
    cross_validate,
    f1_from,
    grid,
    mean_score,
    rank_within_family,
    run_parallel,
    stratified_folds,
)
from tidewater.operators.rows import at_or_below, dense_index, exact_count, persist_compact, smallest_k_cutoffs, stratified_hash_split
from tidewater.plans.visits import load_visits, model_rows
from tidewater.session import ensure_checkpoint_dir
from tidewater.sources.files import read_csv, write_csv
from tidewater.sources.tables import table_version

NUMERIC = ["age", "new_user", "total_pages_visited"]
CATEGORICAL = ["country", "source"]
LABEL = "converted"
WORKERS = 4


class ConversionEncoding:
    """Standardised numbers and drop-first category indicators, fitted on given rows."""

    def __init__(self, fit_rows: DataFrame, numeric: list[str] = NUMERIC, categorical: list[str] = CATEGORICAL):
        self.numeric, self.categorical = numeric, categorical
        self.stats = fit_numeric(fit_rows, numeric)
        self.categories = fit_categories(fit_rows, categorical)

    def sql(self) -> list[tuple[str, str]]:
        feats = [(c, sql_standardized(c, self.stats)) for c in self.numeric]
        for c in self.categorical:
            feats += sql_indicators(c, self.categories[c], f"{c}_", drop_first=True)
        return feats

    def stages(self):
        return encoding_stages(self.sql())

    def names(self) -> list[str]:
        return [n for n, _ in self.sql()]


def split_rows(spark: SparkSession, data_dir: str, seed: int | str = DEFAULT_SEED) -> DataFrame:
    rows = model_rows(load_visits(spark, data_dir))
    return stratified_hash_split(rows, "visit_id", LABEL, 0.1, seed)


RAW = NUMERIC + CATEGORICAL
WEIGHT = "_n"


def compress(df: DataFrame, keys: list[str] = (), features: list[str] = RAW) -> DataFrame:
    """Distinct (keys, raw features, label) with their multiplicity in ``_n``.

    Models fitted with ``_n`` as row weight reach the same optimum as on the
    expanded rows, and the compressed table is bounded by the number of
    distinct feature combinations however many visits there are.
    """
    return df.groupBy(*keys, *features, LABEL).agg(F.count(F.lit(1)).cast("double").alias(WEIGHT))


def encoded(df: DataFrame, enc: ConversionEncoding) -> DataFrame:
    """Rows with a ``features`` vector and a double ``label``."""
    model = PipelineModel(stages=enc.stages())
    return model.transform(df).withColumn("label", F.col(LABEL).cast("double"))


def weighted(estimator, weight: str = WEIGHT):
    return estimator.setWeightCol(weight) if hasattr(estimator, "setWeightCol") else estimator


def conversion_baseline(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Logistic regression on standardised pages alone; confusion counts and F1 per split."""
    data = split_rows(spark, data_dir)
    train = data.where(F.col("split") == "train")
    enc = ConversionEncoding(train, ["total_pages_visited"], [])
    feats = persist_compact(encoded(compress(data, ["split"], ["total_pages_visited"]), enc))
    train_f = feats.where(F.col("split") == "train")
    n = train_f.agg(F.sum(WEIGHT)).collect()[0][0]
    lr = LogisticRegression(regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False, maxIter=200,
                            tol=1e-10, weightCol=WEIGHT)
    model = lr.fit(train_f)
    pred = model.transform(feats).withColumn("predicted", (vector_to_array("probability")[1] > 0.5).cast("int"))
    y, p = F.col(LABEL).cast("int"), F.col("predicted")
    counts = pred.groupBy("split").agg(
        *[F.sum(F.when((y == a) & (p == b), F.col(WEIGHT)).otherwise(0.0)).alias(f"c{a}{b}") for a in (0, 1)
          for b in (0, 1)]).collect()
    rows = []
    for r in counts:
        tp, fp, fn = r["c11"], r["c01"], r["c10"]
        f1 = 2 * tp / (2 * tp + fp + fn) if (2 * tp + fp + fn) else None
        for a in (0, 1):
            for b in (0, 1):
                rows.append((r["split"], a, b, int(r[f"c{a}{b}"]), f1))
    feats.unpersist()
    return spark.createDataFrame(rows, "split string, actual int, predicted int, rows bigint, f1 double")


def _lda_candidate(shrinkage: float):
    return _MomentLDA(shrinkage)


class _MomentLDA:
    """Two-class linear discriminant fitted from weighted per-class moments (an estimator-like helper)."""

    def __init__(self, shrinkage: float = 0.0):
        self.shrinkage = shrinkage

    def setWeightCol(self, col: str) -> "_MomentLDA":
        self.weight = col
        return self

    def fit(self, df: DataFrame):
        probe = df.select(F.size(vector_to_array("features")).alias("p")).limit(1).collect()
        p = probe[0]["p"] if probe else 0
        arr = vector_to_array("features")
        w = F.col(getattr(self, "weight", WEIGHT)) if getattr(self, "weight", None) else None
        per_class = moments_by(df, [arr[i] for i in range(p)], F.lit(0.0), ["label"], weight=w)
        coef, b, classes = lda_fit(per_class, self.shrinkage)
        return _LDAModel(coef, b, classes[1][0], p)


class _LDAModel:
    def __init__(self, w, b, positive, p):
        self.w, self.b, self.positive, self.p = w, b, positive, p

    def transform(self, df: DataFrame) -> DataFrame:
        arr = vector_to_array("features")
        score = F.lit(float(self.b))
        for i in range(self.p):
            score = score + arr[i] * F.lit(float(self.w[i]))
        return df.withColumn("prediction", F.when(score > 0, F.lit(float(self.positive))).otherwise(
            F.lit(1.0 - float(self.positive))))


def search_candidates() -> list[Candidate]:
    """The classifier families and their parameter grids (each fit uses row multiplicities)."""
    cands: list[Candidate] = []
    cands += grid("logistic_regression", lambda regParam: weighted(LogisticRegression(regParam=regParam, maxIter=100)),
                  {"regParam": [0.0, 0.01, 0.1]})
    cands += grid("linear_svm", lambda regParam: weighted(LinearSVC(regParam=regParam, maxIter=50)),
                  {"regParam": [0.0001, 0.01]})
    cands += grid("linear_discriminant", lambda shrinkage: weighted(_lda_candidate(shrinkage)),
                  {"shrinkage": [0.0, 0.1]})
    cands += grid("decision_tree", lambda maxDepth, minInstancesPerNode: weighted(DecisionTreeClassifier(
        maxDepth=maxDepth, minInstancesPerNode=minInstancesPerNode)), {"maxDepth": [3, 6], "minInstancesPerNode": [1, 20]})
    cands += grid("random_forest", lambda numTrees, maxDepth: weighted(RandomForestClassifier(
        numTrees=numTrees, maxDepth=maxDepth, seed=DEFAULT_SEED)), {"numTrees": [20], "maxDepth": [5, 8]})
    cands += grid("extra_trees", lambda numTrees, maxDepth: weighted(RandomForestClassifier(
        numTrees=numTrees, maxDepth=maxDepth, bootstrap=False, featureSubsetStrategy="sqrt", seed=DEFAULT_SEED)),
        {"numTrees": [20], "maxDepth": [6]})
    cands += grid("gradient_boosting", lambda maxIter, maxDepth: weighted(GBTClassifier(
        maxIter=maxIter, maxDepth=maxDepth, seed=DEFAULT_SEED)), {"maxIter": [20], "maxDepth": [3, 5]})
    return cands


_SEARCH_MEMO: dict[tuple, dict] = {}
_MEMO_LOCK = threading.Lock()


def _memo_key(spark: SparkSession, data_dir: str, seed) -> tuple:
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), table_version(spark, data_dir, "visits"), str(seed))


def _wf1(pred: DataFrame) -> float:
    return f1_from(pred, weight=WEIGHT)


def run_search(spark: SparkSession, data_dir: str, seed: int | str = DEFAULT_SEED, folds: int = 3) -> dict:
    """Cross-validated search (memoised per session and input folder)."""
    key = _memo_key(spark, data_dir, seed)
    with _MEMO_LOCK:
        if key in _SEARCH_MEMO:
            return _SEARCH_MEMO[key]
    data = split_rows(spark, data_dir, seed)
    train = data.where(F.col("split") == "train")
    enc = ConversionEncoding(train)
    folded = stratified_folds(train, "visit_id", LABEL, folds, seed)
    train_f = persist_compact(encoded(compress(folded, ["fold"]), enc))
    full_f = persist_compact(encoded(compress(train), enc))
    test_f = persist_compact(encoded(compress(data.where(F.col("split") == "test")), enc))
    cands = search_candidates()
    cross_validate(cands, train_f, folds, _wf1, WORKERS)
    ranks = rank_within_family(cands)
    best = [c for c in cands if ranks[c.order] == 1]

    def refit(c: Candidate):
        model = c.build().fit(full_f)
        return c.order, _wf1(model.transform(full_f)), _wf1(model.transform(test_f))

    refits = {o: (a, b) for o, a, b in run_parallel([lambda c=c: refit(c) for c in best], WORKERS)}
    result = {"candidates": cands, "ranks": ranks, "refits": refits, "encoding": enc}
    for d in (train_f, full_f, test_f):
        d.unpersist()
    with _MEMO_LOCK:
        _SEARCH_MEMO[key] = result
    return result


def conversion_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per candidate: mean CV F1, rank in family, train/test F1 of each family's best."""
    res = run_search(spark, data_dir)
    rows = []
    for c in res["candidates"]:
        f1s = res["refits"].get(c.order)
        rows.append((c.family, c.params_text(), float(mean_score(c)), int(res["ranks"][c.order]),
                     f1s[0] if f1s else None, f1s[1] if f1s else None))
    return spark.createDataFrame(rows, "family string, params map<string,string>, mean_cv_f1 double, rank int, "
                                       "f1_train double, f1_test double")


def experiment_log(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The five best runs of the search with parameters, scores and fit seconds."""
    res = run_search(spark, data_dir)
    runs = sorted(res["candidates"], key=lambda c: (
        -mean_score(c), c.family, ",".join(f"{k}={v}" for k, v in sorted(c.params_text().items()))))
    rows = [(i + 1, c.family, c.params_text(), float(mean_score(c)), float(c.seconds))
            for i, c in enumerate(runs[:top])]
    return spark.createDataFrame(rows, "rank int, family string, params map<string,string>, mean_cv_f1 double, "
                                       "seconds double")


def chosen_candidate(spark: SparkSession, data_dir: str) -> Candidate:
    res = run_search(spark, data_dir)
    return sorted(res["candidates"], key=lambda c: (-mean_score(c), c.order))[0]


def conversion_scoring(spark: SparkSession, data_dir: str, output_csv: str | None = None,
                       model_dir: str | None = None) -> DataFrame:
    """Refit the chosen model on every labelled visit under 56 and predict every unlabelled visit."""
    cand = chosen_candidate(spark, data_dir)
    visits = load_visits(spark, data_dir)
    fit_rows = model_rows(visits)
    enc = ConversionEncoding(fit_rows)
    merged = persist_compact(encoded(compress(fit_rows), enc))
    model = cand.build().fit(merged)
    merged.unpersist()
    unlabelled = visits.where(F.col(LABEL).isNull())
    pred = model.transform(PipelineModel(stages=enc.stages()).transform(unlabelled))
    out = pred.select("visit_id", F.col("prediction").cast("int").alias("converted"))
    if model_dir and hasattr(model, "write"):
        PipelineModel(stages=[*enc.stages(), model]).write().overwrite().save(model_dir)
    if output_csv:
        write_csv(out, output_csv)
    return out


def read_visit_csvs(spark: SparkSession, labelled_path: str, unlabelled_path: str) -> DataFrame:
    """Labelled and unlabelled visit CSVs read with one fixed schema (label null when absent)."""
    schema = ("visit_id bigint, country string, age int, new_user int, source string, "
              "total_pages_visited int, converted int")
    return read_csv(spark, labelled_path, schema).unionByName(read_csv(spark, unlabelled_path, schema))


def _fit_validation_split(spark: SparkSession, data_dir: str, seed):
    data = split_rows(spark, data_dir, seed)
    train = data.where(F.col("split") == "train").drop("split")
    inner = stratified_hash_split(train, "visit_id", LABEL, 0.1, seed, "part")
    enc = ConversionEncoding(data.where(F.col("split") == "train"))
    fit_rows = inner.where(F.col("part") == "train")
    val_f = persist_compact(encoded(compress(inner.where(F.col("part") == "test")), enc))
    test_f = persist_compact(encoded(compress(data.where(F.col("split") == "test")), enc))
    return fit_rows, enc, val_f, test_f


def conversion_weight_sweep(spark: SparkSession, data_dir: str, seed: int | str = DEFAULT_SEED) -> DataFrame:
    """Linear SVM with class weights (w, 1 - w) for w = 0.00..0.99; best validation F1 chosen."""
    fit_rows, enc, val_f, test_f = _fit_validation_split(spark, data_dir, seed)
    fit_f = persist_compact(encoded(compress(fit_rows), enc))
    weights = [round(i / 100, 2) for i in range(100)]

    def one(w: float):
        data = fit_f.withColumn("_w", F.col(WEIGHT) * F.when(F.col("label") == 0, F.lit(w)).otherwise(F.lit(1.0 - w)))
        model = LinearSVC(regParam=0.0001, maxIter=20, weightCol="_w").fit(data)
        return w, _wf1(model.transform(val_f)), model

    results = run_parallel([lambda w=w: one(w) for w in weights], 8)
    best = max(results, key=lambda r: (r[1], -r[0]))
    f1_test = _wf1(best[2].transform(test_f))
    rows = [(w, f1, w == best[0], f1_test if w == best[0] else None) for w, f1, _ in results]
    for d in (fit_f, val_f, test_f):
        d.unpersist()
    return spark.createDataFrame(rows, "w double, f1_val double, chosen boolean, f1_test double")


def conversion_holdout_sweep(spark: SparkSession, data_dir: str, seed: int | str = DEFAULT_SEED) -> DataFrame:
    """Boosted trees with early stopping on a holdout share f = 0.10..0.49 of the fit rows.

    Fit rows are ranked once by a seeded hash; the holdout of share f is the
    first floor(f n) of them, and each fit runs on the rows compressed by
    (holdout flag, features, label).
    """
    fit_rows, enc, val_f, test_f = _fit_validation_split(spark, data_dir, seed)
    n = fit_rows.count()
    ranked = dense_index(fit_rows.withColumn("_h", seeded_hash("visit_id", f"{seed}:holdout")), ["_h", "visit_id"],
                         "_pos", n_rows=n).persist()
    shares = [round(0.10 + i / 100, 2) for i in range(40)]

    def one(f: float):
        cut = exact_count(n, f, "floor")
        staged = encoded(compress(ranked.withColumn("_holdout", F.col("_pos") < cut), ["_holdout"]), enc)
        gbt = GBTClassifier(maxIter=30, maxDepth=3, stepSize=0.1, seed=DEFAULT_SEED, weightCol=WEIGHT,
                            validationIndicatorCol="_holdout", validationTol=0.001)
        model = gbt.fit(staged)
        return f, model.getNumTrees, _wf1(model.transform(val_f)), model

    results = run_parallel([lambda f=f: one(f) for f in shares], 8)
    best = max(results, key=lambda r: (r[2], -r[0]))
    f1_test = _wf1(best[3].transform(test_f))
    rows = [(f, int(t), f1, f == best[0], f1_test if f == best[0] else None) for f, t, f1, _ in results]
    for d in (val_f, test_f, ranked):
        d.unpersist()
    return spark.createDataFrame(rows, "holdout double, trees int, f1_val double, chosen boolean, f1_test double")


def _train_test_features(spark: SparkSession, data_dir: str, seed):
    """Compressed training rows and per-visit test rows, encoded on the training rows."""
    data = split_rows(spark, data_dir, seed)
    train = data.where(F.col("split") == "train")
    enc = ConversionEncoding(train)
    test = encoded(data.where(F.col("split") == "test"), enc).select("visit_id", LABEL, "label", "features")
    return train, enc, test.persist()


def _prob(col: str = "probability") -> Column:
    return vector_to_array(col)[1]


def _strip(df: DataFrame) -> DataFrame:
    return df.drop("rawPrediction", "probability", "prediction")


def stacking_ensemble(spark: SparkSession, data_dir: str, seed: int | str = DEFAULT_SEED, folds: int = 5) -> DataFrame:
    """Base models' out-of-fold probabilities feed a final logistic regression."""
    from pyspark.ml.feature import VectorAssembler

    ensure_checkpoint_dir(spark)
    train, enc, test = _train_test_features(spark, data_dir, seed)
    folds_of_train = stratified_folds(train, "visit_id", LABEL, folds, seed)
    folded = persist_compact(encoded(compress(folds_of_train, ["fold"]), enc))
    full = persist_compact(encoded(compress(train), enc))
    bases = [
        ("lr", lambda: LogisticRegression(maxIter=100, weightCol=WEIGHT)),
        ("rf", lambda: RandomForestClassifier(numTrees=20, maxDepth=6, seed=DEFAULT_SEED, weightCol=WEIGHT)),
        ("gbt", lambda: GBTClassifier(maxIter=20, maxDepth=3, seed=DEFAULT_SEED, weightCol=WEIGHT)),
    ]
    names = [n for n, _ in bases]

    def out_of_fold(f: int) -> DataFrame:
        part = folded.where(F.col("fold") == f)
        rest = folded.where(F.col("fold") != f)
        for name, build in bases:
            part = _strip(build().fit(rest).transform(part).withColumn(name, _prob()))
        return part.select("label", WEIGHT, *names).checkpoint(eager=True)

    parts = run_parallel([lambda f=f: out_of_fold(f) for f in range(folds)], WORKERS)
    meta_train = parts[0]
    for q in parts[1:]:
        meta_train = meta_train.unionByName(q)
    scored = test
    for name, build in bases:
        scored = _strip(build().fit(full).transform(scored).withColumn(name, _prob()))
    assembler = VectorAssembler(inputCols=names, outputCol="_meta")
    final = LogisticRegression(maxIter=100, featuresCol="_meta", weightCol=WEIGHT).fit(assembler.transform(meta_train))
    pred = final.transform(assembler.transform(scored.drop("features"))).withColumn("probability", _prob())
    pred = pred.withColumn("predicted", (F.col("probability") > 0.5).cast("int")).select(
        "visit_id", "label", "probability", "predicted").checkpoint(eager=True)
    f1 = f1_from(pred, "label", "predicted")
    for d in (folded, full, test):
        d.unpersist()
    return pred.select("visit_id", "probability", "predicted", F.lit(f1).cast("double").alias("f1_test"))


def balanced_bagging(spark: SparkSession, data_dir: str, members: int = 10, seed: int | str = DEFAULT_SEED,
                     max_depth: int = 5) -> DataFrame:
    """Trees on all positives plus an equal random draw of negatives each; majority vote."""
    ensure_checkpoint_dir(spark)
    train, enc, test = _train_test_features(spark, data_dir, seed)
    n_pos = train.where(F.col(LABEL) == 1).count()
    cuts = smallest_k_cutoffs(train.where(F.col(LABEL) == 0), [seeded_hash("visit_id", b) for b in range(members)], "visit_id", n_pos)
    # One table serves all members: the distinct rows, and how often each member draws them.
    hashed = train.where(F.col(LABEL).isin(0, 1)).withColumns({f"_h{b}": seeded_hash("visit_id", b) for b in range(members)})
    drawn = [F.count_if((F.col(LABEL) == 1) | at_or_below(f"_h{b}", "visit_id", cut)).cast("double").alias(f"_n{b}") for b, cut in enumerate(cuts)]
    samples = persist_compact(encoded(hashed.groupBy(*RAW, LABEL).agg(*drawn), enc))

    def member(b: int):
        return DecisionTreeClassifier(maxDepth=max_depth, seed=b, weightCol=f"_n{b}").fit(samples.where(F.col(f"_n{b}") > 0))

    models = run_parallel([lambda b=b: member(b) for b in range(members)], WORKERS)
    samples.unpersist()
    scored = test
    for b, m in enumerate(models):
        scored = _strip(m.transform(scored).withColumn(f"m{b}", F.col("prediction").cast("int")))
    votes = sum((F.col(f"m{b}") for b in range(1, members)), F.col("m0"))
    out = scored.withColumn("votes", votes.cast("int")).withColumn(
        "predicted", F.when(F.col("votes") * 2 > members, 1).otherwise(0).cast("int")).select(
        "visit_id", "label", "votes", "predicted").checkpoint(eager=True)
    f1 = f1_from(out, "label", "predicted")
    test.unpersist()
    return out.select("visit_id", "votes", "predicted", F.lit(f1).cast("double").alias("f1_test"))


def adaboost_classifier(spark: SparkSession, data_dir: str, rounds: int = 50, undersample: bool = False,
                        seed: int | str = DEFAULT_SEED, max_bins: int = 64) -> DataFrame:
    """Boosted decision stumps with reweighting of misclassified visits.

    Row weights are never materialised: a row's weight is exp of the summed
    alphas of the stumps that misclassify it, an expression of its own
    features, so each round is one grouped aggregation of weighted class sums
    per (feature, threshold bin) over the cached training rows.
    """
    from pyspark.ml.functions import vector_to_array as v2a

    train, enc, test = _train_test_features(spark, data_dir, seed)
    p = len(enc.names())
    arr = v2a("features")
    group_cols = ["visit_id"] if undersample else []
    base = encoded(compress(train, group_cols), enc).select(
        *group_cols, "label", WEIGHT, *[arr[i].alias(f"x{i}") for i in range(p)]).persist()
    tbase = test.select("visit_id", "label", *[arr[i].alias(f"x{i}") for i in range(p)]).persist()
    # candidate thresholds per feature: distinct values when few, else quantile cuts
    thresholds: list[list[float]] = []
    for i in range(p):
        vals = [r[0] for r in base.select(f"x{i}").distinct().limit(max_bins + 1).collect() if r[0] is not None]
        if len(vals) > max_bins:
            vals = base.approxQuantile(f"x{i}", [j / max_bins for j in range(1, max_bins)], 0.001)
        thresholds.append(sorted(set(vals)))
    y_pm = F.when(F.col("label") == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
    stumps: list[tuple[int, float, float, float]] = []   # (feature, threshold, left sign, alpha)

    def stump_out(i: int, t: float, left: float) -> Column:
        return F.when(F.col(f"x{i}") <= F.lit(t), F.lit(left)).otherwise(F.lit(-left))

    rows = []
    for r in range(rounds):
        log_w = F.lit(0.0)
        for (i, t, left, a) in stumps:
            log_w = log_w + F.when(stump_out(i, t, left) != y_pm, F.lit(a)).otherwise(F.lit(0.0))
        src = base
        if undersample:
            n_pos = base.where(F.col("label") == 1).count()
            neg = base.where(F.col("label") == 0).withColumn("_h", seeded_hash("visit_id", f"{seed}:{r}"))
            from tidewater.operators.rows import at_or_below, smallest_k_cutoff

            cut = smallest_k_cutoff(neg, "_h", "visit_id", n_pos)
            src = neg.where(at_or_below("_h", "visit_id", cut)).drop("_h").unionByName(base.where(F.col("label") == 1))
        weighted = src.withColumn("_w", F.col(WEIGHT) * F.exp(log_w))
        # weighted class sums per (feature, threshold bin), every feature in the same pass
        structs = []
        for i in range(p):
            ts = thresholds[i]
            if not ts:
                continue
            bucket = F.lit(len(ts))
            for j in range(len(ts) - 1, -1, -1):
                bucket = F.when(F.col(f"x{i}") <= F.lit(ts[j]), F.lit(j)).otherwise(bucket)
            structs.append(F.struct(F.lit(i).alias("f"), bucket.alias("b")))
        allp = weighted.select("label", "_w", F.explode(F.array(*structs)).alias("_fb")).select(
            "_fb.f", "_fb.b", "label", "_w")
        sums = allp.groupBy("f", "b").agg(F.sum(F.when(F.col("label") == 1, F.col("_w")).otherwise(0.0)).alias("pos"),
                                          F.sum(F.when(F.col("label") == 0, F.col("_w")).otherwise(0.0)).alias("neg")
                                          ).collect()
        if not sums:
            break
        tot_pos = sum(s["pos"] for s in sums if s["f"] == sums[0]["f"])
        tot_neg = sum(s["neg"] for s in sums if s["f"] == sums[0]["f"])
        total = tot_pos + tot_neg
        best = None
        by_f: dict[int, dict[int, tuple[float, float]]] = {}
        for s in sums:
            by_f.setdefault(s["f"], {})[s["b"]] = (s["pos"], s["neg"])
        for i, bins in by_f.items():
            cum_pos = cum_neg = 0.0
            for j, t in enumerate(thresholds[i]):
                bp, bn = bins.get(j, (0.0, 0.0))
                cum_pos += bp
                cum_neg += bn
                # left side predicts +1: errors are left negatives and right positives
                err_plus = cum_neg + (tot_pos - cum_pos)
                err_minus = cum_pos + (tot_neg - cum_neg)
                for err, left in ((err_plus, 1.0), (err_minus, -1.0)):
                    if best is None or err < best[0] - 1e-12:
                        best = (err, i, t, left)
        if best is None or not total:
            break
        e = best[0] / total
        if e >= 0.5:
            break
        e = max(e, 1e-12)
        alpha = 0.5 * math.log((1 - e) / e)
        stumps.append((best[1], best[2], best[3], alpha))
        rows.append((r + 1, float(e), float(alpha)))
    score = F.lit(0.0)
    for (i, t, left, a) in stumps:
        score = score + F.lit(a) * stump_out(i, t, left)
    pred = tbase.withColumn("predicted", (score > 0).cast("int"))
    f1 = f1_from(pred, "label", "predicted")
    for d in (base, tbase, test):
        d.unpersist()
    return spark.createDataFrame([(r, e, a, float(f1)) for r, e, a in rows],
                                 "round int, error double, alpha double, f1_test double")
