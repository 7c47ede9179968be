"""Web-visit conversion: class profiles, repeatable splits, encodings and rule-based scores.

``converted`` is the label; rows where it is null are the ones to be scored.
Model fitting lives in ``tidewater.plans.conversion``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import DEFAULT_SEED
from tidewater.operators.features import fit_categories, fit_numeric, indicator_features, standardized, to_long
from tidewater.operators.metrics import binary_scores, probability_scores
from tidewater.operators.profile import class_conditional_histogram, gaussian_kde_grid, value_counts
from tidewater.operators.rows import stratified_hash_split, undersample_majority
from tidewater.sources.tables import read_table

VISIT_COLUMNS = ["visit_id", "country", "age", "new_user", "source", "total_pages_visited", "converted"]
MAX_AGE = 56
CATEGORICAL = ["country", "source"]
STANDARDIZED = ["age", "total_pages_visited"]


def load_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visits").select(
        F.col("visit_id").cast("bigint"), "country", F.col("age").cast("int"),
        F.col("new_user").cast("int"), "source", F.col("total_pages_visited").cast("int"),
        F.col("converted").cast("int"))


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("converted").isNotNull())


def model_rows(df: DataFrame) -> DataFrame:
    """Labelled visits with a plausible age (below 56): the rows models learn from."""
    return labelled(df).where(F.col("age") < MAX_AGE)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each label value among all visits, unlabelled visits as their own class."""
    counts = value_counts(load_visits(spark, data_dir).select("converted"), "converted")
    return counts.select("converted", F.col("rows").cast("bigint"), "share")


def pages_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of pages visited within each class, summing to 1 per class."""
    df = labelled(load_visits(spark, data_dir))
    return class_conditional_histogram(df, "converted", "total_pages_visited").select(
        "converted", "total_pages_visited", F.col("rows").cast("bigint"), "probability")


def age_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of age per class on 101 points over the age range."""
    df = labelled(load_visits(spark, data_dir))
    return gaussian_kde_grid(df, "age", "converted", 101).select(
        F.col("converted").cast("int"), "i", "x", "density")


def stratified_split(df: DataFrame, seed: int | str = DEFAULT_SEED, test_fraction: float = 0.1) -> DataFrame:
    return stratified_hash_split(df, "visit_id", "converted", test_fraction, seed)


def visits_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """10% test per class, chosen by the smallest seeded hash of visit_id."""
    rows = model_rows(load_visits(spark, data_dir))
    return stratified_split(rows).select("visit_id", "converted", "split")


def visits_undersample(spark: SparkSession, data_dir: str, seed: int | str = DEFAULT_SEED) -> DataFrame:
    """All minority-class visits plus as many majority visits with the smallest hash."""
    rows = labelled(load_visits(spark, data_dir))
    return undersample_majority(rows, "visit_id", "converted", seed).select(*VISIT_COLUMNS)


class VisitEncoding:
    """Standardised age and pages, new_user as is, drop-first indicators of country and source."""

    def __init__(self, fit_rows: DataFrame, prefix_numeric: str = "", prefix_cat: str = ""):
        self.stats = fit_numeric(fit_rows, STANDARDIZED)
        self.categories = fit_categories(fit_rows, CATEGORICAL)
        self.prefix_numeric = prefix_numeric
        self.prefix_cat = prefix_cat

    def features(self) -> list[tuple[str, Column]]:
        feats = [(f"{self.prefix_numeric}{c}", standardized(c, self.stats)) for c in STANDARDIZED]
        feats.append((f"{self.prefix_numeric}new_user", F.col("new_user").cast("double")))
        for c in CATEGORICAL:
            feats += indicator_features(c, self.categories[c], f"{self.prefix_cat}{c}_", drop_first=True)
        return feats

    def names(self) -> list[str]:
        return [n for n, _ in self.features()]


def visit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded features of every visit in long form (fitted on model rows)."""
    df = load_visits(spark, data_dir)
    enc = VisitEncoding(model_rows(df))
    return to_long(df, ["visit_id"], enc.features())


def source_label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes 0..k-1 of the sorted sources of labelled visits, with their row counts."""
    fit = labelled(load_visits(spark, data_dir))
    cats = fit_categories(fit, ["source"])["source"]
    codes = spark.createDataFrame([(v, i) for i, v in enumerate(cats)], "source string, code int")
    counts = fit.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    return codes.join(counts, "source", "left").select("source", "code", F.col("rows").cast("bigint"))


def rule_prediction(df: DataFrame) -> DataFrame:
    """Stand-in prediction: 1 when 13 or more pages were visited."""
    return df.withColumn("predicted", (F.col("total_pages_visited") >= 13).cast("int"))


def conversion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy, balanced accuracy, F1 and hard-label AUC / AP of the rule."""
    scored = rule_prediction(labelled(load_visits(spark, data_dir)))
    return binary_scores(scored, "converted", "predicted")


def rule_probability(df: DataFrame) -> DataFrame:
    """Stand-in probability pages / (pages + 10)."""
    pages = F.col("total_pages_visited").cast("double")
    return df.withColumn("p", pages / (pages + F.lit(10.0)))


def probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy and accuracy of the stand-in probability: all labelled, train, test."""
    df = load_visits(spark, data_dir)
    everyone = rule_probability(labelled(df)).withColumn("split", F.lit("all"))
    split = rule_probability(stratified_split(model_rows(df)))
    both = everyone.select("split", "converted", "p").unionByName(split.select("split", "converted", "p"))
    return probability_scores(both, "converted", "p", by=["split"])


# Stand-in member rules of the voting example, each a 0/1 prediction.
VOTING_MEMBERS = {
    "m1": "total_pages_visited >= 13",
    "m2": "new_user = 0 AND total_pages_visited >= 10",
    "m3": "country <> 'China' AND total_pages_visited >= 12",
    "m4": "age < 30 AND total_pages_visited >= 11",
}


def hard_vote(members: list[Column]) -> tuple[Column, Column]:
    """(votes, predicted): majority of 0/1 members, the lowest label (0) on a tie."""
    votes = sum((F.coalesce(m.cast("int"), F.lit(0)) for m in members[1:]),
                F.coalesce(members[0].cast("int"), F.lit(0)))
    n = len(members)
    predicted = F.when(votes * 2 > n, F.lit(1)).otherwise(F.lit(0))
    return votes.cast("int"), predicted.cast("int")


def voting_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard majority vote of four rule members per labelled visit."""
    df = labelled(load_visits(spark, data_dir))
    votes, predicted = hard_vote([F.expr(e) for e in VOTING_MEMBERS.values()])
    return df.select("visit_id", votes.alias("votes"), predicted.alias("predicted"))


CLASS_BALANCE_SQL = """
SELECT converted, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM visits GROUP BY converted
"""

PAGES_HISTOGRAM_BY_CLASS_SQL = """
SELECT converted, total_pages_visited, CAST(count(*) AS BIGINT) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY converted) AS probability
FROM visits WHERE converted IS NOT NULL GROUP BY converted, total_pages_visited
"""

AGE_DENSITY_BY_CLASS_SQL = """
WITH v AS (SELECT converted, CAST(age AS DOUBLE) AS a FROM visits WHERE converted IS NOT NULL AND age IS NOT NULL),
r AS (SELECT min(a) AS lo, max(a) AS hi FROM v),
s AS (SELECT converted, count(*) AS n, stddev_samp(a) AS sd FROM v GROUP BY converted),
g AS (SELECT CAST(i AS INTEGER) AS i, lo + i * (hi - lo) / 100 AS x FROM r, range(0, 101) t(i))
SELECT s.converted, g.i, g.x,
       CASE WHEN s.n >= 2 AND s.sd > 0 THEN
         sum(exp(-((g.x - v.a) ^ 2) / (2 * (s.sd * s.n ^ (-0.2)) ^ 2)))
         / (s.n * s.sd * s.n ^ (-0.2) * sqrt(2 * pi())) END AS density
FROM s CROSS JOIN g JOIN v ON v.converted = s.converted
GROUP BY s.converted, g.i, g.x, s.n, s.sd
"""

VISITS_STRATIFIED_SPLIT_SQL = """
WITH r AS (SELECT visit_id, converted, md5('42:' || CAST(visit_id AS VARCHAR)) AS h FROM visits
           WHERE converted IS NOT NULL AND age < 56),
k AS (SELECT *, row_number() OVER (PARTITION BY converted ORDER BY h, visit_id) AS pos,
             count(*) OVER (PARTITION BY converted) AS n FROM r)
SELECT visit_id, converted, CASE WHEN pos <= ceil(0.1 * n) THEN 'test' ELSE 'train' END AS split FROM k
"""

VISITS_UNDERSAMPLE_SQL = """
WITH l AS (SELECT * FROM visits WHERE converted IS NOT NULL),
c AS (SELECT converted, count(*) AS n FROM l GROUP BY converted),
mn AS (SELECT converted AS minority, n AS n_min FROM c ORDER BY n, CASE WHEN converted = 1 THEN 0 ELSE 1 END LIMIT 1),
k AS (SELECT l.*, row_number() OVER (PARTITION BY converted ORDER BY md5('42:' || CAST(visit_id AS VARCHAR)), visit_id)
        AS pos FROM l)
SELECT visit_id, country, age, new_user, source, total_pages_visited, converted
FROM k, mn WHERE converted = minority OR pos <= n_min
"""

SOURCE_LABEL_ENCODING_SQL = """
SELECT source, CAST(row_number() OVER (ORDER BY source) - 1 AS INTEGER) AS code, CAST(count(*) AS BIGINT) AS rows
FROM visits WHERE converted IS NOT NULL AND source IS NOT NULL GROUP BY source
"""

CONVERSION_METRICS_SQL = """
WITH c AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE converted = 1 AND total_pages_visited >= 13) AS tp,
  count(*) FILTER (WHERE converted = 0 AND total_pages_visited >= 13) AS fp,
  count(*) FILTER (WHERE converted = 0 AND total_pages_visited < 13) AS tn,
  count(*) FILTER (WHERE converted = 1 AND total_pages_visited < 13) AS fn
  FROM visits WHERE converted IS NOT NULL),
d AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS prec,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS rec,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS spec FROM c)
SELECT CAST(n AS BIGINT) AS n, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn,
       CAST(fn AS BIGINT) AS fn, CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy, prec AS precision,
       rec AS recall, (rec + spec) / 2 AS balanced_accuracy,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1,
       (rec + spec) / 2 AS roc_auc, prec * rec + (1 - rec) * (tp + fn) / n AS average_precision
FROM d
"""

PROBABILITY_METRICS_SQL = f"""
WITH s AS ({VISITS_STRATIFIED_SPLIT_SQL}),
v AS (SELECT 'all' AS split, converted, total_pages_visited FROM visits WHERE converted IS NOT NULL
      UNION ALL
      SELECT s.split, v.converted, v.total_pages_visited FROM s JOIN visits v USING (visit_id)),
p AS (SELECT split, converted,
             least(greatest(total_pages_visited / (total_pages_visited + 10.0), 1e-7), 1 - 1e-7) AS p FROM v)
SELECT split, CAST(count(*) AS BIGINT) AS n, avg(-(converted * ln(p) + (1 - converted) * ln(1 - p))) AS log_loss,
       avg(CASE WHEN CAST(p > 0.5 AS INTEGER) = converted THEN 1.0 ELSE 0.0 END) AS accuracy
FROM p GROUP BY split
"""

VOTING_ENSEMBLE_SQL = """
WITH m AS (SELECT visit_id,
  coalesce(CAST(total_pages_visited >= 13 AS INTEGER), 0)
  + coalesce(CAST(new_user = 0 AND total_pages_visited >= 10 AS INTEGER), 0)
  + coalesce(CAST(country <> 'China' AND total_pages_visited >= 12 AS INTEGER), 0)
  + coalesce(CAST(age < 30 AND total_pages_visited >= 11 AS INTEGER), 0) AS votes
  FROM visits WHERE converted IS NOT NULL)
SELECT visit_id, CAST(votes AS INTEGER) AS votes, CASE WHEN votes > 2 THEN 1 ELSE 0 END AS predicted FROM m
"""

VISIT_FEATURES_SQL = """
WITH fit AS (SELECT * FROM visits WHERE converted IS NOT NULL AND age < 56),
st AS (SELECT avg(age) AS ma, stddev_pop(age) AS sa, avg(total_pages_visited) AS mp,
              stddev_pop(total_pages_visited) AS sp FROM fit),
cats AS (
  SELECT 'country' AS col, v, row_number() OVER (ORDER BY v) AS rn
  FROM (SELECT DISTINCT country AS v FROM fit WHERE country IS NOT NULL)
  UNION ALL
  SELECT 'source', v, row_number() OVER (ORDER BY v) FROM (SELECT DISTINCT source AS v FROM fit WHERE source IS NOT NULL)),
num AS (
  SELECT visit_id, 'age' AS feature,
         CASE WHEN sa > 0 THEN (age - ma) / sa WHEN age IS NOT NULL THEN 0.0 END AS value FROM visits, st
  UNION ALL
  SELECT visit_id, 'total_pages_visited',
         CASE WHEN sp > 0 THEN (total_pages_visited - mp) / sp WHEN total_pages_visited IS NOT NULL THEN 0.0 END
  FROM visits, st
  UNION ALL
  SELECT visit_id, 'new_user', CAST(new_user AS DOUBLE) FROM visits),
ind AS (
  SELECT x.visit_id, c.col || '_' || c.v AS feature,
         CASE WHEN (c.col = 'country' AND x.country = c.v) OR (c.col = 'source' AND x.source = c.v)
              THEN 1.0 ELSE 0.0 END AS value
  FROM visits x CROSS JOIN cats c WHERE c.rn > 1)
SELECT visit_id, feature, value FROM num UNION ALL SELECT visit_id, feature, value FROM ind
"""
