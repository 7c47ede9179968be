"""Feature encoders fitted by aggregation and applied as column expressions.

Each ``fit_*`` runs one aggregate over the fit rows and returns small Python
statistics (means, ranges, category lists); ``apply_*`` turns them into
expressions, so encoding a table of any size is a projection, not a join.
Category lists are bounded by the cardinality of the columns being encoded.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class NumericStats:
    mean: dict[str, float | None] = field(default_factory=dict)
    std: dict[str, float | None] = field(default_factory=dict)
    lo: dict[str, float | None] = field(default_factory=dict)
    hi: dict[str, float | None] = field(default_factory=dict)


def fit_numeric(df: DataFrame, columns: list[str]) -> NumericStats:
    """Mean, population std, min and max of each column over non-null values."""
    if not columns:
        return NumericStats()
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`").cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).collect()[0]
    st = NumericStats()
    for i, c in enumerate(columns):
        st.mean[c], st.std[c], st.lo[c], st.hi[c] = row[f"m{i}"], row[f"s{i}"], row[f"lo{i}"], row[f"hi{i}"]
    return st


def standardized(col: str, st: NumericStats, impute: bool = False) -> Column:
    """(x - mean) / population std; 0 for a constant column; optional mean fill first."""
    x = F.col(f"`{col}`").cast("double")
    mean, std = st.mean[col], st.std[col]
    if impute and mean is not None:
        x = F.coalesce(x, F.lit(mean))
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(std)


def min_max_scaled(col: str, st: NumericStats, impute: bool = False) -> Column:
    """(x - min) / (max - min), not clipped; 0 for a constant column; optional mean fill first."""
    x = F.col(f"`{col}`").cast("double")
    lo, hi, mean = st.lo[col], st.hi[col], st.mean[col]
    if impute and mean is not None:
        x = F.coalesce(x, F.lit(mean))
    if lo is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def fit_categories(df: DataFrame, columns: list[str], booleans: list[str] = ()) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each column (as text), from one grouped pass."""
    if not columns:
        return {}
    parts = None
    for c in columns:
        text = bool_text(c) if c in booleans else F.col(f"`{c}`").cast("string")
        part = df.select(F.lit(c).alias("_c"), text.alias("_v")).where(F.col("_v").isNotNull()).distinct()
        parts = part if parts is None else parts.unionByName(part)
    rows = parts.groupBy("_c").agg(F.sort_array(F.collect_list("_v")).alias("_vals")).collect()
    found = {r["_c"]: list(r["_vals"]) for r in rows}
    return {c: found.get(c, []) for c in columns}


def bool_text(col: str) -> Column:
    c = F.col(f"`{col}`")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c, F.lit("True")).otherwise(F.lit("False"))


def indicator_features(col: str, categories: list[str], prefix: str, drop_first: bool,
                       is_bool: bool = False) -> list[tuple[str, Column]]:
    """(name, 1.0/0.0 expression) per category; unseen or null values give zeros."""
    text = bool_text(col) if is_bool else F.col(f"`{col}`").cast("string")
    cats = categories[1:] if drop_first else categories
    return [(f"{prefix}{v}", F.when(text == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))) for v in cats]


def ordinal_feature(col: str, categories: list[str]) -> Column:
    """0-based position of the value in the sorted categories; -1 for null or unseen."""
    text = F.col(f"`{col}`").cast("string")
    arr = F.array(*[F.lit(v) for v in categories])
    pos = F.array_position(arr, text)
    return F.when(text.isNull() | (pos == 0), F.lit(-1.0)).otherwise((pos - 1).cast("double"))


def to_long(df: DataFrame, key: list[str], features: list[tuple[str, Column]],
            name_col: str = "feature", value_col: str = "value") -> DataFrame:
    """One row per key and feature, via a bounded explode of (name, value) structs."""
    structs = [F.struct(F.lit(n).alias(name_col), e.cast("double").alias(value_col)) for n, e in features]
    return df.select(*key, F.explode(F.array(*structs)).alias("_f")).select(*key, f"_f.{name_col}", f"_f.{value_col}")


def to_vector(df: DataFrame, features: list[tuple[str, Column]], out: str = "features",
              keep: list[str] = ()) -> DataFrame:
    """Assemble named feature expressions into one ML vector column."""
    from pyspark.ml.functions import array_to_vector

    arr = F.array(*[e.cast("double") for _, e in features])
    return df.select(*keep, array_to_vector(arr).alias(out))


def sql_text(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_category(col: str, is_bool: bool = False) -> str:
    c = f"`{col}`"
    if is_bool:
        return f"(CASE WHEN {c} IS NULL THEN NULL WHEN {c} THEN 'True' ELSE 'False' END)"
    return f"CAST({c} AS STRING)"


def sql_indicators(col: str, categories: list[str], prefix: str, drop_first: bool,
                   is_bool: bool = False, filled: str | None = None) -> list[tuple[str, str]]:
    """(name, SQL) 1.0/0.0 indicators; unseen or null values give zeros."""
    text = sql_category(col, is_bool)
    if filled is not None:
        text = f"coalesce({text}, {sql_text(filled)})"
    cats = categories[1:] if drop_first else categories
    return [(f"{prefix}{v}", f"(CASE WHEN {text} = {sql_text(v)} THEN 1.0 ELSE 0.0 END)") for v in cats]


def sql_standardized(col: str, st: NumericStats) -> str:
    mean, std = st.mean[col], st.std[col]
    x = f"CAST(`{col}` AS DOUBLE)"
    if mean is None:
        return "CAST(NULL AS DOUBLE)"
    if not std:
        return f"(CASE WHEN {x} IS NOT NULL THEN 0.0 END)"
    return f"(({x} - {float(mean)!r}) / {float(std)!r})"


def sql_min_max(col: str, st: NumericStats) -> str:
    lo, hi = st.lo[col], st.hi[col]
    x = f"CAST(`{col}` AS DOUBLE)"
    if lo is None:
        return "CAST(NULL AS DOUBLE)"
    if hi == lo:
        return f"(CASE WHEN {x} IS NOT NULL THEN 0.0 END)"
    return f"(({x} - {float(lo)!r}) / {float(hi - lo)!r})"


def encoding_stages(features: list[tuple[str, str]], out: str = "features"):
    """Persistable ML stages: one SQL projection of the named features and a vector assembler."""
    from pyspark.ml.feature import SQLTransformer, VectorAssembler

    select = ", ".join(f"{sql} AS `_f_{name}`" for name, sql in features)
    return [SQLTransformer(statement=f"SELECT *, {select} FROM __THIS__"),
            VectorAssembler(inputCols=[f"_f_{n}" for n, _ in features], outputCol=out, handleInvalid="keep")]
