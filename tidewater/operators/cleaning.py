"""Cleaning operators: ordered filter funnels, sigma clipping, imputation, constant columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_funnel(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Apply ordered rules; return (survivors, report).

    The report has one row per rule (step, rule, rows_before, rows_after) and is
    computed in a single aggregation of cumulative predicates; a rule that
    evaluates to null rejects the row, as a SQL filter does.
    """
    preds = [F.coalesce(p, F.lit(False)) for _, p in rules]
    cumulative: list[Column] = []
    acc = F.lit(True)
    for p in preds:
        acc = acc & p
        cumulative.append(acc)
    aggs = [F.count(F.lit(1)).alias("c0")] + [F.count_if(c).alias(f"c{i + 1}") for i, c in enumerate(cumulative)]
    one = df.agg(*aggs)
    structs = [
        F.struct(F.lit(i + 1).alias("step"), F.lit(text).alias("rule"),
                 F.col(f"c{i}").cast("bigint").alias("rows_before"),
                 F.col(f"c{i + 1}").cast("bigint").alias("rows_after"))
        for i, (text, _) in enumerate(rules)
    ]
    report = one.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    survivors = df.where(cumulative[-1]) if cumulative else df
    return survivors, report


def sigma_clip(df: DataFrame, columns: list[str], k: float = 3.0) -> DataFrame:
    """Column by column, keep nulls and values strictly inside mean +- k sample std.

    Statistics are recomputed on the survivors before each column, so the
    order of ``columns`` matters. Each step is one small aggregate whose two
    numbers become literal bounds of the next filter.
    """
    out = df
    for c in columns:
        x = F.col(c)
        mean, std = out.agg(F.avg(x), F.stddev_samp(x)).collect()[0]
        if mean is None or std is None:
            continue
        lo, hi = mean - k * std, mean + k * std
        out = out.where(x.isNull() | ((x > F.lit(lo)) & (x < F.lit(hi))))
    return out


def fill_statistics(df: DataFrame, means: list[str] = (), modes: list[str] = (),
                    constants: dict[str, object] | None = None,
                    medians: list[str] = ()) -> DataFrame:
    """Fill nulls with the column mean, median, most frequent value or a constant.

    All statistics come from one aggregate over the non-null values; the most
    frequent value is the smallest on a tie. A column with no value stays null.
    """
    aggs = []
    for c in means:
        aggs.append(F.avg(F.col(c)).alias(f"mean__{c}"))
    for c in medians:
        aggs.append(F.median(F.col(c)).alias(f"median__{c}"))
    for c in modes:
        aggs.append(F.mode(F.col(c), True).alias(f"mode__{c}"))
    stats = df.agg(*aggs).collect()[0] if aggs else None
    fills: dict[str, Column] = {}
    for c in means:
        fills[c] = F.coalesce(F.col(c), F.lit(stats[f"mean__{c}"]).cast(df.schema[c].dataType))
    for c in medians:
        fills[c] = F.coalesce(F.col(c), F.lit(stats[f"median__{c}"]).cast(df.schema[c].dataType))
    for c in modes:
        fills[c] = F.coalesce(F.col(c), F.lit(stats[f"mode__{c}"]).cast(df.schema[c].dataType))
    for c, v in (constants or {}).items():
        fills[c] = F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
    return df.withColumns(fills) if fills else df


def drop_constant_columns(df: DataFrame, columns: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Drop the columns (of ``columns``) holding at most one distinct non-null value."""
    columns = columns or df.columns
    counts = df.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(f"d{i}") for i, c in enumerate(columns)]).collect()[0]
    constant = [c for i, c in enumerate(columns) if counts[f"d{i}"] <= 1]
    return df.drop(*constant), constant
