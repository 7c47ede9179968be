"""Speed-dating survey: person profiles, decision correlations, expected vs actual matches.

Each row is one person meeting one partner; every meeting is stored twice,
once from each side, with the same ``match`` outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.functions.columns import parse_number
from tidewater.operators.profile import corr_pairs, is_numeric
from tidewater.sources.tables import read_table

CRITERIA = ["attr", "sinc", "intel", "fun", "amb", "shar"]
DECISION_COLUMNS = ["dec"] + CRITERIA
PERSON_FIELDS = ["gender", "wave", "age", "race", "field_cd", "from", "income", "match_es"]
IDENTIFIERS = ["iid", "pid", "wave"]
SEGMENTS = [("all", None), ("female", 0), ("male", 1)]
GAP_BUCKETS = ["0", "+1", "-1", "+2", "-2", "+3", "-3", ">3", "<-3"]


def load_dating(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dating")


def first_non_null(col: str, order: list[Column]) -> Column:
    """The column's first non-null value in ``order`` (ties broken by the value)."""
    c = F.col(f"`{col}`")
    return F.min_by(c, F.when(c.isNotNull(), F.struct(*order, c)))


def person_profile(df: DataFrame) -> DataFrame:
    """One row per person: first non-null personal fields by partner id, and counts."""
    staged = df.withColumn("income", parse_number("income", thousands=","))
    order = [F.col("pid").isNull(), F.col("pid")]
    aggs = [first_non_null(c, order).alias(c) for c in PERSON_FIELDS]
    aggs += [
        F.count(F.lit(1)).alias("meetings"),
        F.sum("dec").cast("bigint").alias("yes_count"),
        F.sum("match").cast("bigint").alias("matches"),
    ]
    out = staged.groupBy("iid").agg(*aggs)
    return out.select(
        F.col("iid").cast("bigint"), F.col("gender").cast("int"), F.col("wave").cast("int"),
        F.col("age").cast("double"), F.col("race").cast("double"), F.col("field_cd").cast("double"),
        F.col("from"), F.col("income").cast("double"), F.col("match_es").cast("double"),
        F.col("meetings").cast("bigint"), "yes_count", "matches",
        (F.col("yes_count") / F.col("meetings")).alias("yes_rate"),
    )


def survey_person_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return person_profile(load_dating(spark, data_dir))


def segmented_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pairwise-complete r for 'all' rows and per gender ('female' 0, 'male' 1)."""
    overall = corr_pairs(df, columns).withColumn("segment", F.lit("all"))
    by_gender = corr_pairs(df.where(F.col("gender").isin(0, 1)), columns, by=["gender"]).select(
        F.when(F.col("gender") == 0, "female").otherwise("male").alias("segment"),
        "col_a", "col_b", "corr", "n")
    return overall.select("segment", "col_a", "col_b", "corr", "n").unionByName(by_gender)


def survey_decision_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """|r| rounded to 2 decimals (diagonal 0) among the decision and six criteria."""
    pairs = segmented_correlations(load_dating(spark, data_dir), DECISION_COLUMNS)
    value = F.when(F.col("col_a") == F.col("col_b"), F.when(F.col("corr").isNotNull(), F.lit(0.0))).otherwise(
        F.bround(F.abs(F.col("corr")), 2))
    return pairs.select("segment", "col_a", "col_b", value.alias("value"), "corr", "n")


def survey_top_correlates(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The k criteria with the highest rounded |r| with the decision, per segment."""
    pairs = segmented_correlations(load_dating(spark, data_dir), DECISION_COLUMNS)
    scores = pairs.where((F.col("col_a") == "dec") & F.col("col_b").isin(CRITERIA)).select(
        "segment", F.col("col_b").alias("feature"), F.bround(F.abs(F.col("corr")), 2).alias("score"))
    w = Window.partitionBy("segment").orderBy(F.col("score").desc_nulls_last(), F.col("feature"))
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("segment", "rank", "feature", "score")


def expectation_gap(df: DataFrame) -> DataFrame:
    """Expected minus actual matches per person, in 'matched' and 'all' modes."""
    matched = (
        df.where((F.col("match") == 1) & F.col("match_es").isNotNull())
        .groupBy("iid", "match_es")
        .agg(F.count(F.lit(1)).alias("match_count"))
        .withColumn("mode", F.lit("matched"))
    )
    median = df.agg(F.median("match_es")).collect()[0][0]
    filled = df.withColumn("match_es", F.coalesce(F.col("match_es"), F.lit(median).cast("double")))
    everyone = (
        filled.groupBy("iid", "match_es")
        .agg(F.coalesce(F.sum("match"), F.lit(0)).alias("match_count"))
        .withColumn("mode", F.lit("all"))
    )
    both = matched.unionByName(everyone)
    gap = F.col("match_es") - F.col("match_count")
    cols = [F.col("mode"), F.col("iid").cast("bigint"), F.col("match_es").cast("double"),
            F.col("match_count").cast("bigint"), gap.alias("gap")]
    cols += [F.when(F.abs(gap) > k, gap).alias(f"gap_over_{k}") for k in range(4)]
    return both.select(*cols)


def survey_expectation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return expectation_gap(load_dating(spark, data_dir))


def gap_bucket(gap: Column) -> Column:
    b = F.lit(None).cast("string")
    for label, value in [("0", 0), ("+1", 1), ("-1", -1), ("+2", 2), ("-2", -2), ("+3", 3), ("-3", -3)]:
        b = F.when(gap == value, F.lit(label)).otherwise(b)
    return F.when(gap > 3, ">3").when(gap < -3, "<-3").otherwise(b)


def survey_gap_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons per gap bucket and mode; every bucket shown, empty ones with 0."""
    gaps = expectation_gap(load_dating(spark, data_dir))
    counts = gaps.groupBy("mode", gap_bucket(F.col("gap")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("persons"))
    grid = spark.createDataFrame([(m, b) for m in ("matched", "all") for b in GAP_BUCKETS],
                                 "mode string, bucket string")
    return grid.join(counts, ["mode", "bucket"], "left").select(
        "mode", "bucket", F.coalesce("persons", F.lit(0)).cast("bigint").alias("persons"))


def pair_stats(df: DataFrame) -> DataFrame:
    """Meetings and matches halved for the double storage, with ratios and person shares."""
    def scope(name: str, rows: DataFrame) -> DataFrame:
        agg = rows.agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.col("match") == 1).alias("_matched"),
            F.count_distinct("iid").alias("persons"),
            F.count_distinct(F.when(F.col("match") == 1, F.col("iid"))).alias("persons_with_match"),
        )
        return agg.select(
            F.lit(name).alias("scope"),
            (F.col("_rows") / 2.0).alias("meetings"),
            (F.col("_matched") / 2.0).alias("matches"),
            F.try_divide(F.lit(100.0) * F.col("_matched"), F.col("_rows")).alias("match_ratio_pct"),
            F.col("persons").cast("bigint"),
            F.col("persons_with_match").cast("bigint"),
            F.try_divide(F.lit(100.0) * F.col("persons_with_match"), F.col("persons")).alias("match_share_pct"),
        )
    return scope("all", df).unionByName(scope("stated", df.where(F.col("match_es").isNotNull())))


def survey_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_stats(load_dating(spark, data_dir))


def heatmap_columns(df: DataFrame) -> list[str]:
    cols = [f.name for f in df.schema.fields
            if f.name not in IDENTIFIERS and (is_numeric(f.dataType) or f.dataType.simpleString() == "boolean")]
    return cols + ["income"]


def survey_correlation_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """|r| over every numeric survey column except identifiers, income parsed."""
    raw = load_dating(spark, data_dir)
    cols = heatmap_columns(raw.drop("income"))
    staged = raw.withColumn("income", parse_number("income", thousands=","))
    staged = staged.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in cols])
    pairs = corr_pairs(staged, cols)
    return pairs.select("col_a", "col_b", F.abs(F.col("corr")).alias("value"), "n")


# DuckDB statements over the tables registered under their own names.

_INCOME = "TRY_CAST(replace(income, ',', '') AS DOUBLE)"

SURVEY_PERSON_PROFILE_SQL = f"""
WITH d AS (SELECT * REPLACE ({_INCOME} AS income) FROM dating)
SELECT CAST(iid AS BIGINT) AS iid,
""" + ",\n".join(
    f"  first({c} ORDER BY pid ASC NULLS LAST, {c}) FILTER (WHERE {c} IS NOT NULL) AS {c}"
    for c in ['gender', 'wave', 'age', 'race', 'field_cd', '"from"', 'income', 'match_es']
) + """,
  CAST(count(*) AS BIGINT) AS meetings, CAST(sum(dec) AS BIGINT) AS yes_count,
  CAST(sum(match) AS BIGINT) AS matches, sum(dec) / count(*) AS yes_rate
FROM d GROUP BY iid
"""


def _pair_sql(table: str, a: str, b: str, where: str = "TRUE") -> tuple[str, str]:
    a, b = f'"{a}"', f'"{b}"'
    both = f"({a} IS NOT NULL AND {b} IS NOT NULL AND {where})"
    r = (f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_samp({a}) FILTER (WHERE {both}) > 0 "
         f"AND stddev_samp({b}) FILTER (WHERE {both}) > 0 THEN "
         + ("1.0" if a == b else
            f"greatest(-1.0, least(1.0, covar_samp({a}, {b}) FILTER (WHERE {where}) / "
            f"(stddev_samp({a}) FILTER (WHERE {both}) * stddev_samp({b}) FILTER (WHERE {both}))))")
         + " END")
    n = f"CAST(count(*) FILTER (WHERE {both}) AS BIGINT)"
    return r, n


def _decision_sql() -> str:
    parts = []
    for seg, where in [("all", "TRUE"), ("female", "gender = 0"), ("male", "gender = 1")]:
        for a in DECISION_COLUMNS:
            for b in DECISION_COLUMNS:
                r, n = _pair_sql("dating", a, b, where)
                value = f"CASE WHEN ({r}) IS NOT NULL THEN 0.0 END" if a == b else f"round_even(abs({r}), 2)"
                parts.append(f"SELECT '{seg}' AS segment, '{a}' AS col_a, '{b}' AS col_b, {value} AS value, "
                             f"{r} AS corr, {n} AS n FROM dating")
    return "\nUNION ALL\n".join(parts)


SURVEY_DECISION_CORRELATIONS_SQL = _decision_sql()

SURVEY_TOP_CORRELATES_SQL = f"""
WITH c AS ({SURVEY_DECISION_CORRELATIONS_SQL}),
s AS (SELECT segment, col_b AS feature, round_even(abs(corr), 2) AS score FROM c
      WHERE col_a = 'dec' AND col_b IN ({", ".join(repr(x) for x in CRITERIA)})),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY segment ORDER BY score DESC NULLS LAST, feature) AS INTEGER)
        AS rank FROM s)
SELECT segment, rank, feature, score FROM r WHERE rank <= 4
"""

SURVEY_EXPECTATION_GAP_SQL = """
WITH med AS (SELECT median(match_es) AS m FROM dating),
g AS (
  SELECT 'matched' AS mode, iid, match_es, count(*) AS match_count FROM dating
  WHERE match = 1 AND match_es IS NOT NULL GROUP BY iid, match_es
  UNION ALL
  SELECT 'all', iid, coalesce(match_es, (SELECT m FROM med)) AS me, coalesce(sum(match), 0) FROM dating
  GROUP BY iid, me)
SELECT mode, CAST(iid AS BIGINT) AS iid, CAST(match_es AS DOUBLE) AS match_es,
       CAST(match_count AS BIGINT) AS match_count, match_es - match_count AS gap,
       CASE WHEN abs(match_es - match_count) > 0 THEN match_es - match_count END AS gap_over_0,
       CASE WHEN abs(match_es - match_count) > 1 THEN match_es - match_count END AS gap_over_1,
       CASE WHEN abs(match_es - match_count) > 2 THEN match_es - match_count END AS gap_over_2,
       CASE WHEN abs(match_es - match_count) > 3 THEN match_es - match_count END AS gap_over_3
FROM g
"""

SURVEY_GAP_BUCKETS_SQL = f"""
WITH g AS ({SURVEY_EXPECTATION_GAP_SQL}),
b AS (SELECT mode, CASE WHEN gap > 3 THEN '>3' WHEN gap < -3 THEN '<-3' WHEN gap = 0 THEN '0'
                        WHEN gap = 1 THEN '+1' WHEN gap = -1 THEN '-1' WHEN gap = 2 THEN '+2'
                        WHEN gap = -2 THEN '-2' WHEN gap = 3 THEN '+3' WHEN gap = -3 THEN '-3' END AS bucket
      FROM g),
grid AS (SELECT m.mode, k.bucket FROM (VALUES ('matched'), ('all')) m(mode),
         (VALUES {", ".join(f"('{b}')" for b in GAP_BUCKETS)}) k(bucket))
SELECT grid.mode, grid.bucket, CAST(count(b.bucket) AS BIGINT) AS persons
FROM grid LEFT JOIN b ON b.mode = grid.mode AND b.bucket = grid.bucket GROUP BY grid.mode, grid.bucket
"""

SURVEY_PAIR_STATS_SQL = """
SELECT 'all' AS scope, count(*) / 2.0 AS meetings, count(*) FILTER (WHERE match = 1) / 2.0 AS matches,
       100.0 * count(*) FILTER (WHERE match = 1) / count(*) AS match_ratio_pct,
       CAST(count(DISTINCT iid) AS BIGINT) AS persons,
       CAST(count(DISTINCT iid) FILTER (WHERE match = 1) AS BIGINT) AS persons_with_match,
       100.0 * count(DISTINCT iid) FILTER (WHERE match = 1) / count(DISTINCT iid) AS match_share_pct
FROM dating
UNION ALL
SELECT 'stated', count(*) / 2.0, count(*) FILTER (WHERE match = 1) / 2.0,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE match = 1) / count(*) END,
       CAST(count(DISTINCT iid) AS BIGINT), CAST(count(DISTINCT iid) FILTER (WHERE match = 1) AS BIGINT),
       CASE WHEN count(DISTINCT iid) > 0 THEN 100.0 * count(DISTINCT iid) FILTER (WHERE match = 1)
            / count(DISTINCT iid) END
FROM dating WHERE match_es IS NOT NULL
"""

_HEATMAP_COLUMNS = ["gender", "match", "int_corr", "samerace", "age", "race", "field_cd", "match_es", "dec",
                    "attr", "sinc", "intel", "fun", "amb", "shar", "like", "prob", "income"]


def _heatmap_sql() -> str:
    parts = []
    for a in _HEATMAP_COLUMNS:
        for b in _HEATMAP_COLUMNS:
            r, n = _pair_sql("d", a, b)
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, abs({r}) AS value, {n} AS n FROM d")
    return (f"WITH d AS (SELECT * REPLACE ({_INCOME} AS income) FROM dating)\n"
            + "\nUNION ALL\n".join(parts))


SURVEY_CORRELATION_HEATMAP_SQL = _heatmap_sql()

FOLLOW_UP_MARKS = ("2_", "3_", "4_", "_5")
MEDIAN_FILLED = ("age", "race", "field_cd", "match_es")


def clean_survey(df: DataFrame, marks: tuple[str, ...] = FOLLOW_UP_MARKS) -> DataFrame:
    """Fill missing personal fields with their medians; drop free text and columns named like follow-up questions.

    A column goes if its name holds one of ``marks``. A column without any value stays null.
    """
    medians = df.agg(*[F.median(c).alias(c) for c in MEDIAN_FILLED]).first()
    kept = [c for c in df.columns if c not in ("income", "from") and not any(m in c for m in marks)]
    return df.select(*[F.coalesce(F.col(c), F.lit(medians[c]).cast("double")).alias(c) if c in MEDIAN_FILLED else F.col(f"`{c}`")
                       for c in kept])


def survey_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey rows ready for analysis."""
    df = clean_survey(load_dating(spark, data_dir))
    return df.withColumns({c: F.col(c).cast("bigint") for c in ("iid", "pid")})


SURVEY_CLEAN_TABLE_SQL = """
SELECT * EXCLUDE (income, "from") REPLACE (
    coalesce(age, (SELECT median(age) FROM dating)) AS age, coalesce(race, (SELECT median(race) FROM dating)) AS race,
    coalesce(field_cd, (SELECT median(field_cd) FROM dating)) AS field_cd,
    coalesce(match_es, (SELECT median(match_es) FROM dating)) AS match_es)
FROM dating
"""
