"""Profiling and aggregation operators.

Every operator here is one or two aggregations over the input, pre-aggregated
map-side before any shuffle. Tables that reach the driver (column lists,
bounded grids) have sizes fixed by the parameters, not by the data.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def exceedance_partials(df: DataFrame, value_col: str, by: list[str], start: int, stop: int,
                        step: int) -> DataFrame:
    """Rows per group and ``_m``, the number of thresholds ``start, start+step, ...`` a value exceeds.

    At most (groups x (thresholds + 1)) rows, whatever the input size; partial
    counts from different parts of the data simply add up.
    """
    n_thr = (stop - start) // step + 1
    x = (F.col(value_col) - F.lit(start)) / F.lit(step)
    m = F.least(F.greatest(F.ceil(x), F.lit(0)), F.lit(n_thr)).cast("int")
    return df.groupBy(*by, m.alias("_m")).agg(F.count(F.lit(1)).alias("_n"))


def exceedance_from_partials(partial: DataFrame, by: list[str], start: int, stop: int, step: int,
                             threshold_col: str = "threshold", count_col: str = "impacted",
                             pct_col: str = "impacted_pct", digits: int = 4) -> DataFrame:
    """The threshold table from ``(by, _m, _n)`` partial counts, every threshold present."""
    n_thr = (stop - start) // step + 1
    totals = partial.groupBy(*by).agg(F.sum("_n").alias("_rows"))
    exceeded = (
        partial.where(F.col("_m") >= 1)
        .select(*by, "_n", F.explode(F.sequence(F.lit(1), F.col("_m"))).alias("_i"))
        .groupBy(*by, "_i")
        .agg(F.sum("_n").alias("_hit"))
    )
    grid = totals.select(*by, "_rows", F.explode(F.sequence(F.lit(1), F.lit(n_thr))).alias("_i"))
    out = grid.join(exceeded, on=[*by, "_i"], how="left")
    hit = F.coalesce(F.col("_hit"), F.lit(0)).cast("bigint")
    return out.select(
        *by,
        (F.lit(start) + (F.col("_i") - 1) * F.lit(step)).cast("int").alias(threshold_col),
        hit.alias(count_col),
        F.round(F.lit(100.0) * hit / F.col("_rows"), digits).alias(pct_col),
    )


def threshold_exceedance(df: DataFrame, value_col: str, by: list[str], start: int, stop: int,
                         step: int, threshold_col: str = "threshold",
                         count_col: str = "impacted", pct_col: str = "impacted_pct",
                         digits: int = 4) -> DataFrame:
    """For thresholds ``start, start+step, ... <= stop`` count rows with value > threshold.

    Each row is first reduced to ``m``, the number of thresholds it exceeds, so
    the shuffle carries at most (groups x thresholds) partial counts. The grid
    of thresholds is then filled per group from those counts, with zeros.
    Percentages are of all rows of the group, rounded half away from zero.
    """
    partial = exceedance_partials(df, value_col, by, start, stop, step)
    return exceedance_from_partials(partial, by, start, stop, step, threshold_col, count_col, pct_col, digits)


def share_within_group(df: DataFrame, outer: list[str], inner: list[str],
                       count_col: str = "rows", pct_col: str = "pct") -> DataFrame:
    """Rows per (outer, inner) and their percentage of the outer group.

    The window runs over the aggregated counts, never over raw rows.
    """
    from pyspark.sql.window import Window

    counts = df.groupBy(*outer, *inner).agg(F.count(F.lit(1)).alias(count_col))
    w = Window.partitionBy(*outer)
    return counts.withColumn(pct_col, F.lit(100.0) * F.col(count_col) / F.sum(count_col).over(w))


def equal_width_histogram(df: DataFrame, value_col: str, lo: float, hi: float, bins: int,
                          by: list[str] | None = None, bin_col: str = "bin",
                          count_col: str = "rows") -> DataFrame:
    """Counts in ``bins`` equal bins over [lo, hi]; the top edge falls in the last bin.

    Every present group gets every bin, empty ones with 0.
    """
    by = by or []
    width = (hi - lo) / bins
    v = F.col(value_col)
    b = F.least(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = (
        df.where(v.between(lo, hi))
        .groupBy(*by, b.alias(bin_col))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    keys = counts.select(*by).distinct() if by else None
    if keys is None:
        grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias(bin_col))
    else:
        grid = keys.select(*by, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias(bin_col))
    out = grid.join(counts, on=[*by, bin_col], how="left")
    return out.select(
        *by,
        F.col(bin_col),
        (F.lit(lo) + F.col(bin_col) * F.lit(width)).cast("double").alias("lower"),
        (F.lit(lo) + (F.col(bin_col) + 1) * F.lit(width)).cast("double").alias("upper"),
        F.coalesce(F.col("_c"), F.lit(0)).cast("bigint").alias(count_col),
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Column position, name and Spark SQL type, with the row and column counts."""
    spark = df.sparkSession
    fields = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    n_rows = df.count()
    return spark.createDataFrame(
        [(i, name, typ, n_rows, len(fields)) for i, name, typ in fields],
        "position int, column string, type string, rows bigint, columns int",
    )


def _stack(pairs: list[tuple[str, Column]], name_col: str, value_cols: list[str]) -> Column:
    """Unpivot expressions of a one-row aggregate into (name, values...) rows."""
    structs = [F.struct(F.lit(name).alias(name_col), *[c.alias(v) for c, v in zip(cols, value_cols)])
               for name, cols in pairs]
    return F.explode(F.array(*structs))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: nulls, their percentage of rows (null for an empty table), any_null."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)
    ]
    one = df.agg(*aggs)
    rows = F.col("_rows")
    pairs = [(c, [F.col(f"_n{i}"), F.try_divide(F.lit(100.0) * F.col(f"_n{i}"), rows)])
             for i, c in enumerate(cols)]
    long = one.select(_stack(pairs, "column", ["nulls", "null_pct"]).alias("s")).select("s.*")
    return long.select("column", "nulls", "null_pct", (F.col("nulls") > 0).alias("any_null"))


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact distinct non-null count and sorted distinct values of each column.

    Distinct values are found by a grouped shuffle per column; only the sorted
    list of distinct values (the categories under review) is assembled.
    """
    parts = []
    for c in columns:
        d = df.select(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("v")).where(
            F.col("v").isNotNull()).distinct()
        parts.append(d)
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    out = unioned.groupBy("column").agg(
        F.count(F.lit(1)).alias("n_distinct"), F.sort_array(F.collect_list("v")).alias("values"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(out, "column", "left").select(
        "column", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.coalesce("values", F.array().cast("array<string>")).alias("values"))


def value_counts(df: DataFrame, col: str, count_col: str = "rows", share_col: str = "share",
                 dropna: bool = False) -> DataFrame:
    """Frequency and share of each value (null kept as its own value unless ``dropna``)."""
    from pyspark.sql.window import Window

    src = df.where(F.col(col).isNotNull()) if dropna else df
    counts = src.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(share_col, F.col(count_col) / total)


def corr_pairs(df: DataFrame, columns: list[str], by: list[str] | None = None,
               block: int = 64) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair of ``columns``.

    Per pair: n = rows where both are non-null; r = sample covariance over the
    two sample standard deviations on those same rows, null when n < 2 or a
    side is constant there. Unordered pairs are aggregated in blocks of
    ``block`` pairs per pass, so wide tables never build one huge aggregate.
    Returns (by..., col_a, col_b, corr, n), diagonal included.
    """
    by = by or []
    num = {c: F.col(f"`{c}`").cast("double") for c in columns}
    pairs = list(itertools.combinations_with_replacement(range(len(columns)), 2))
    results = []
    for start in range(0, len(pairs), block):
        chunk = pairs[start:start + block]
        aggs = []
        for k, (i, j) in enumerate(chunk):
            x, y = num[columns[i]], num[columns[j]]
            both = x.isNotNull() & y.isNotNull()
            aggs += [
                F.count_if(both).alias(f"n{k}"),
                F.covar_samp(x, y).alias(f"c{k}"),
                F.stddev_samp(F.when(both, x)).alias(f"sx{k}"),
                F.stddev_samp(F.when(both, y)).alias(f"sy{k}"),
            ]
        agg = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
        structs = []
        for k, (i, j) in enumerate(chunk):
            sx, sy = F.col(f"sx{k}"), F.col(f"sy{k}")
            defined = (F.col(f"n{k}") >= 2) & (sx > 0) & (sy > 0)
            r = F.when(defined, F.lit(1.0) if i == j else F.col(f"c{k}") / (sx * sy))
            if i != j:
                r = F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
            for a, b in {(i, j), (j, i)}:
                structs.append(F.struct(F.lit(columns[a]).alias("col_a"), F.lit(columns[b]).alias("col_b"),
                                        r.alias("corr"), F.col(f"n{k}").cast("bigint").alias("n")))
        results.append(agg.select(*by, F.explode(F.array(*structs)).alias("s")).select(*by, "s.*"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def class_conditional_histogram(df: DataFrame, label: str, value: str,
                                count_col: str = "rows", prob_col: str = "probability") -> DataFrame:
    """Counts of each value within each class, as probabilities summing to 1 per class."""
    from pyspark.sql.window import Window

    counts = df.groupBy(label, value).agg(F.count(F.lit(1)).alias(count_col))
    return counts.withColumn(prob_col, F.col(count_col) / F.sum(count_col).over(Window.partitionBy(label)))


def gaussian_kde_grid(df: DataFrame, value: str, by: str, points: int = 101) -> DataFrame:
    """Gaussian density per group on ``points`` grid points between the global min and max.

    Bandwidth is Scott's rule, s * n^(-1/5). Values are first collapsed to
    (group, value, count), so the density sums run over distinct values; each
    distinct value contributes to every grid point through a bounded explode.
    """
    v = F.col(value).cast("double")
    src = df.where(v.isNotNull())
    stats = src.groupBy(by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(v).alias("_s"))
    lo, hi = src.agg(F.min(v), F.max(v)).collect()[0]
    counts = src.groupBy(by, v.alias("_v")).agg(F.count(F.lit(1)).alias("_w"))
    grid_idx = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    staged = counts.join(stats, by).select(
        by, "_v", "_w", "_n", "_s", F.lit(lo).cast("double").alias("_lo"),
        F.lit(hi).cast("double").alias("_hi"), grid_idx)
    x = F.col("_lo") + F.col("i") * (F.col("_hi") - F.col("_lo")) / F.lit(points - 1)
    h = F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    kern = F.col("_w") * F.exp(-F.pow(x - F.col("_v"), 2) / (F.lit(2.0) * h * h))
    dens = staged.groupBy(by, "i").agg(
        F.first(x).alias("x"),
        F.sum(kern).alias("_k"),
        F.first(F.col("_n")).alias("_n"),
        F.first(h).alias("_h"),
        F.first(F.col("_s")).alias("_s"),
    )
    ok = (F.col("_n") >= 2) & (F.col("_s") > 0)
    density = F.when(ok, F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))))
    return dens.select(by, F.col("i").cast("int").alias("i"), F.col("x").cast("double").alias("x"),
                       density.alias("density"))


def box_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at the last values within 1.5 IQR, outliers.

    Two passes: exact quartiles per column, then one conditional min/max/count
    pass against those bounds.
    """
    qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`").cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.percentile(x, qs).alias(f"q{i}")]
    quart = df.agg(*aggs)
    q = quart.collect()[0]
    spark = df.sparkSession
    aggs2 = []
    rows_meta = []
    for i, c in enumerate(columns):
        n = q[f"n{i}"]
        if not n:
            rows_meta.append((c, 0, None, None, None))
            continue
        q1, med, q3 = q[f"q{i}"]
        iqr = q3 - q1
        lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        x = F.col(f"`{c}`").cast("double")
        aggs2 += [
            F.min(F.when(x >= F.lit(lo), x)).alias(f"wl{i}"),
            F.max(F.when(x <= F.lit(hi), x)).alias(f"wh{i}"),
            F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias(f"o{i}"),
        ]
        rows_meta.append((c, n, q1, med, q3))
    w = df.agg(*aggs2).collect()[0] if aggs2 else None
    out = []
    for i, (c, n, q1, med, q3) in enumerate(rows_meta):
        if not n:
            out.append((c, 0, None, None, None, None, None, None, None))
        else:
            out.append((c, n, q1, med, q3, q3 - q1, w[f"wl{i}"], w[f"wh{i}"], w[f"o{i}"]))
    return spark.createDataFrame(
        out,
        "column string, n bigint, q1 double, median double, q3 double, iqr double, "
        "whisker_low double, whisker_high double, outliers bigint",
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Numeric: count, mean, sample std, min, quartiles, max. Other: count, unique, top, freq.

    Numeric statistics come from one aggregate; the most frequent value of each
    other column from a grouped count and ``max_by`` over the counts.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        if is_numeric(f.dataType):
            x = c.cast("double")
            aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                     F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"), F.percentile(x, qs).alias(f"q{i}")]
        else:
            aggs += [F.count(c).alias(f"n{i}"), F.count_distinct(c).alias(f"u{i}")]
    one = df.agg(*aggs).collect()[0]
    rows = []
    for i, f in enumerate(fields):
        n = one[f"n{i}"]
        if is_numeric(f.dataType):
            q = one[f"q{i}"] if n else [None, None, None]
            rows.append((f.name, "numeric", n, one[f"m{i}"], one[f"s{i}"], one[f"lo{i}"],
                         q[0], q[1], q[2], one[f"hi{i}"], None, None, None))
        else:
            rows.append((f.name, "other", n, None, None, None, None, None, None, None,
                         one[f"u{i}"] if n else None, None, None))
    base = spark.createDataFrame(
        rows,
        "column string, kind string, count bigint, mean double, std double, min double, q25 double, "
        "q50 double, q75 double, max double, unique bigint, top string, freq bigint",
    )
    others = [f.name for f in fields if not is_numeric(f.dataType)]
    if not others:
        return base
    tops = []
    for name in others:
        c = F.col(f"`{name}`")
        counts = df.where(c.isNotNull()).groupBy(c.cast("string").alias("v")).agg(F.count(F.lit(1)).alias("k"))
        top = counts.agg(
            F.max("k").alias("freq"),
            F.min_by("v", F.struct(-F.col("k"), F.col("v"))).alias("top"),
        ).select(F.lit(name).alias("column"), "top", F.col("freq").cast("bigint").alias("freq"))
        tops.append(top)
    top_all = tops[0]
    for t in tops[1:]:
        top_all = top_all.unionByName(t)
    return base.drop("top", "freq").join(top_all, "column", "left").select(base.columns)


def column_distinct_flags(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-null count per column and whether it is constant (at most one value)."""
    aggs = [F.count_distinct(F.col(f"`{c}`")).alias(f"d{i}") for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    pairs = [(c, [F.col(f"d{i}").cast("bigint")]) for i, c in enumerate(columns)]
    long = one.select(_stack(pairs, "column", ["distinct"]).alias("s")).select("s.*")
    return long.withColumn("constant", F.col("distinct") <= 1)
