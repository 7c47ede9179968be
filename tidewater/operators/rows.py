"""Row order, exact-size selections and repeatable splits.

Two building blocks keep every order-dependent job distributed:

* ``smallest_k_cutoff`` finds the k-th smallest row by a hex hash without a
  global sort: a histogram of hash prefixes (at most 65,536 counts per level)
  narrows the cut to one prefix, and only the rows of that prefix are sorted.
* ``dense_index`` numbers rows 0..n-1 in a given order: a range shuffle, a
  sort inside each partition, a reliable checkpoint so both passes see the same
  partitions, then per-partition offsets added to each row's position.

Neither pulls rows to the driver; only bounded counts travel there.
"""

from __future__ import annotations

import math
from decimal import ROUND_CEILING, ROUND_FLOOR, ROUND_HALF_EVEN, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.functions.columns import DEFAULT_SEED, seeded_hash
from tidewater.session import ensure_checkpoint_dir

_PREFIX_STEP = 4
_MAX_CANDIDATES = 200_000
ALL_ROWS = ("all", None)


def exact_count(n: int, fraction: float, mode: str) -> int:
    """``fraction * n`` rounded by ``mode`` ('ceil', 'floor', 'half_even') in exact decimal."""
    value = Decimal(str(fraction)) * Decimal(n)
    rounding = {"ceil": ROUND_CEILING, "floor": ROUND_FLOOR, "half_even": ROUND_HALF_EVEN}[mode]
    return int(value.to_integral_value(rounding=rounding))


def smallest_k_cutoff(df: DataFrame, hash_col: str, tiebreak_col: str, k: int):
    """Return ``(hash, tiebreak)`` of the k-th smallest row, or None when k <= 0.

    ``hash_col`` must hold lower-case hex text (such as md5). Each refinement
    level is one scan with a prefix filter and a grouped count bounded by 16^4
    rows, so the cost does not depend on a global sort.
    """
    if k <= 0:
        return None
    h = F.col(hash_col)
    prefix = ""
    remaining = k
    while True:
        width = len(prefix) + _PREFIX_STEP
        scope = df.where(h.startswith(prefix)) if prefix else df
        counts = (
            scope.groupBy(F.substring(h, 1, width).alias("p")).count().orderBy("p").collect()
        )
        if not counts:
            return None
        if not prefix and sum(r["count"] for r in counts) <= remaining:
            return ALL_ROWS
        cum = 0
        chosen = counts[-1]
        for row in counts:
            if cum + row["count"] >= remaining:
                chosen = row
                break
            cum += row["count"]
        remaining -= cum
        prefix = chosen["p"]
        if chosen["count"] <= _MAX_CANDIDATES or width >= 32:
            last = (
                df.where(h.startswith(prefix))
                .select(hash_col, tiebreak_col)
                .orderBy(hash_col, tiebreak_col)
                .offset(remaining - 1)
                .limit(1)
                .collect()
            )
            if not last:
                return None
            return last[0][0], last[0][1]


def smallest_k_cutoffs(df: DataFrame, hashes: list[Column], tiebreak_col: str, k: int) -> list:
    """``smallest_k_cutoff`` for each of several hashes of the same rows, all in the same passes."""
    if k <= 0:
        return [None] * len(hashes)
    found: list = [ALL_ROWS] * len(hashes)
    each = df.select(F.posexplode(F.array(*hashes)).alias("_i", "_h"), F.col(tiebreak_col).alias("_t"))
    wanted = {i: ("", k) for i in range(len(hashes))}  # start of the hash that the cut lies in, and its place there

    def of_hash(values: dict) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for item in values.items() for x in item]), F.col("_i"))

    width = 0
    while wanted:
        width += _PREFIX_STEP
        scope = each.where(F.col("_i").isin(list(wanted)) & F.startswith("_h", of_hash({i: p for i, (p, _) in wanted.items()})))
        place = of_hash({i: n for i, (_, n) in wanted.items()})
        counts = scope.groupBy("_i", F.substring("_h", 1, width).alias("p")).count()
        upto = counts.withColumn("upto", F.sum("count").over(Window.partitionBy("_i").orderBy("p")))
        chosen = upto.where((F.col("upto") >= place) & (F.col("upto") - F.col("count") < place)).collect()
        wanted = {r["_i"]: (r["p"], wanted[r["_i"]][1] - r["upto"] + r["count"]) for r in chosen}
        if width >= 32 or all(r["count"] <= _MAX_CANDIDATES for r in chosen):
            break
    if wanted:
        last = each.where(F.col("_i").isin(list(wanted)) & F.startswith("_h", of_hash({i: p for i, (p, _) in wanted.items()})))
        numbered = last.withColumn("_n", F.row_number().over(Window.partitionBy("_i").orderBy("_h", "_t")))
        for r in numbered.where(F.col("_n") == of_hash({i: n for i, (_, n) in wanted.items()})).collect():
            found[r["_i"]] = (r["_h"], r["_t"])
    return found


def at_or_below(hash_col: str, tiebreak_col: str, cutoff) -> Column:
    """Predicate: ``(hash, tiebreak) <= cutoff`` in lexicographic order."""
    if cutoff is None:
        return F.lit(False)
    if cutoff is ALL_ROWS:
        return F.lit(True)
    ch, ct = cutoff
    h, t = F.col(hash_col), F.col(tiebreak_col)
    return (h < F.lit(ch)) | ((h == F.lit(ch)) & (t <= F.lit(ct)))


def dense_index(df: DataFrame, order_cols: list[str], index_col: str = "index",
                rows_per_partition: int = 250_000, n_rows: int | None = None) -> DataFrame:
    """Add a dense 0-based position of each row in ``order_cols`` order.

    The order must be total (make the last column a unique key). Rows are range
    partitioned and sorted once, checkpointed to the shared checkpoint folder,
    and numbered from per-partition counts; no single task sees all rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = df.count() if n_rows is None else n_rows
    parts = max(1, min(65_536, math.ceil(n / rows_per_partition)))
    ordered = (
        df.repartitionByRange(parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .checkpoint(eager=True)
    )
    staged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = {r["_pid"]: r["count"] for r in staged.groupBy("_pid").count().collect()}
    offsets, running = [], 0
    for pid in range(max(counts.keys(), default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        return staged.drop("_pid", "_mid").withColumn(index_col, F.lit(None).cast("bigint"))
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_pid") + 1)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return staged.withColumn(index_col, offset + local).drop("_pid", "_mid")


def hash_split(df: DataFrame, key: str, test_fraction: float, seed: int | str = DEFAULT_SEED,
               split_col: str = "split") -> DataFrame:
    """Shuffled split: the ``ceil(fraction * n)`` rows with the smallest seeded hash are 'test'."""
    staged = df.withColumn("_h", seeded_hash(key, seed))
    k = exact_count(staged.count(), test_fraction, "ceil")
    cut = smallest_k_cutoff(staged, "_h", key, k)
    return staged.withColumn(
        split_col, F.when(at_or_below("_h", key, cut), "test").otherwise("train")
    ).drop("_h")


def stratified_hash_split(df: DataFrame, key: str, label: str, test_fraction: float,
                          seed: int | str = DEFAULT_SEED, split_col: str = "split") -> DataFrame:
    """Per class, the ``ceil(fraction * n_c)`` rows with the smallest seeded hash are 'test'.

    The classes of a label are few, so their counts come to the driver.
    """
    staged = df.withColumn("_h", seeded_hash(key, seed))
    class_counts = staged.groupBy(label).count().collect()
    is_test = F.lit(False)
    for row in class_counts:
        cls = row[label]
        k = exact_count(row["count"], test_fraction, "ceil")
        member = F.col(label).isNull() if cls is None else (F.col(label) == F.lit(cls))
        cut = smallest_k_cutoff(staged.where(member), "_h", key, k)
        is_test = F.when(member, at_or_below("_h", key, cut)).otherwise(is_test)
    return staged.withColumn(split_col, F.when(is_test, "test").otherwise("train")).drop("_h")


def undersample_majority(df: DataFrame, key: str, label: str, seed: int | str = DEFAULT_SEED,
                         minority_on_tie=1) -> DataFrame:
    """Keep every minority row and as many majority rows, those with the smallest hash."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    if len(counts) < 2:
        return df
    items = sorted(counts.items(), key=lambda kv: (kv[1], 0 if kv[0] == minority_on_tie else 1))
    minority, n_min = items[0]
    staged = df.withColumn("_h", seeded_hash(key, seed))
    keep = F.col(label) == F.lit(minority)
    for cls, _ in items[1:]:
        member = F.col(label) == F.lit(cls)
        cut = smallest_k_cutoff(staged.where(member), "_h", key, n_min)
        keep = keep | (member & at_or_below("_h", key, cut))
    return staged.where(keep).drop("_h")


def exact_sample(df: DataFrame, key: str, fraction: float, seed: int | str = DEFAULT_SEED,
                 rounding: str = "half_even") -> DataFrame:
    """Uniform sample without replacement of exactly ``round(fraction * n)`` rows.

    ``key`` must be unique per row; each row's rank is its seeded hash, so a
    fixed seed reproduces the same rows.
    """
    staged = df.withColumn("_h", seeded_hash(key, seed))
    k = exact_count(staged.count(), fraction, rounding)
    cut = smallest_k_cutoff(staged, "_h", key, k)
    return staged.where(at_or_below("_h", key, cut)).drop("_h")


def positional_split(df: DataFrame, order_cols: list[str], fractions: tuple[float, float],
                     names: tuple[str, str, str] = ("train", "validation", "test"),
                     split_col: str = "split") -> DataFrame:
    """First ``floor(f1 n)`` rows in order, the next ``floor(f2 n)``, then the rest."""
    n = df.count()
    n1 = exact_count(n, fractions[0], "floor")
    n2 = exact_count(n, fractions[1], "floor")
    indexed = dense_index(df, order_cols, "_pos", n_rows=n)
    pos = F.col("_pos")
    return indexed.withColumn(
        split_col,
        F.when(pos < n1, names[0]).when(pos < n1 + n2, names[1]).otherwise(names[2]),
    ).drop("_pos")


def shuffle_into_batches(df: DataFrame, key: str, size: int = 64, seed: int | str = DEFAULT_SEED,
                         batch_col: str = "batch", slot_col: str = "slot") -> DataFrame:
    """Seeded shuffle into batches of ``size``: batch = floor(p / size), slot = p mod size."""
    staged = df.withColumn("_h", seeded_hash(key, seed))
    indexed = dense_index(staged, ["_h", key], "_pos")
    return indexed.select(
        "*",
        F.floor(F.col("_pos") / size).cast("int").alias(batch_col),
        F.pmod(F.col("_pos"), F.lit(size)).cast("int").alias(slot_col),
    ).drop("_h", "_pos")


def rank_within(df: DataFrame, by: list[str], order: list[Column], rank_col: str = "rank") -> DataFrame:
    """``row_number`` per group; used only on aggregated, bounded tables."""
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def persist_compact(df: DataFrame, rows_per_partition: int = 500_000) -> DataFrame:
    """Persist ``df`` in about ``ceil(rows / rows_per_partition)`` partitions.

    Model fits pass over their input once per iteration. A small input (such as
    rows compressed to distinct feature combinations) spread over all shuffle
    partitions pays the task overhead of every partition on every pass; sized by
    its row count, the partitioning still grows with the data.
    """
    cached = df.persist()
    n = cached.count()
    parts = max(1, math.ceil(n / rows_per_partition))
    if parts >= cached.rdd.getNumPartitions():
        return cached
    compact = cached.coalesce(parts).persist()
    compact.count()
    cached.unpersist()
    return compact
