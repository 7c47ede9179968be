"""Spatial clustering: weighted k-means (global and per group) and grid DBSCAN.

Points are always collapsed first to distinct coordinates with a weight, so
repeated points (a depot, a rank) cost one row however often they occur.

DBSCAN runs on integer coordinates (u, v) with Manhattan distance. Rotating to
s = u + v, t = u - v turns the Manhattan ball into an axis-aligned square
(Chebyshev distance), so a grid of cells with side eps + 1 has two useful
properties: all points of one cell are mutual neighbours, and every neighbour
of a point lies in its own or one of the eight adjacent cells. Neighbours are
counted from cumulative sums over tiles of fixed size, so a point costs the same
no matter how dense the data is. Cells are joined to parts within their tile, and the few parts of all tiles to
clusters by min-label propagation with pointer jumping, checkpointed each round.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.functions.columns import DEFAULT_SEED
from tidewater.operators.rows import dense_index
from tidewater.session import ensure_checkpoint_dir

_OFFSET = 1 << 30
#: Width of the squares in which DBSCAN counts neighbours, in coordinate units; a task holds one at a time.
TILE_UNITS = 1024
#: What leads from the number of a cell to those of itself and its eight neighbours.
NEAR_CELLS = [(a << 32) + b for a in (-1, 0, 1) for b in (-1, 0, 1)]


def weighted_points(df: DataFrame, by: list[str], x: str, y: str, weight: str = "weight") -> DataFrame:
    """Distinct (by..., x, y) with the number of rows at each."""
    return df.groupBy(*by, x, y).agg(F.count(F.lit(1)).alias(weight))


# ---------------------------------------------------------------- k-means


def kmeans_fit(points: DataFrame, x: str, y: str, k: int, seed: int = DEFAULT_SEED, tol: float = 1e-6,
               max_iter: int = 100, weight: str = "weight"):
    """MLlib k-means (k-means|| seeding) on weighted distinct points."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=[x, y], outputCol="_features").transform(points)
    km = KMeans(k=k, seed=seed, tol=tol, maxIter=max_iter, featuresCol="_features", weightCol=weight,
                predictionCol="_cluster")
    model = km.fit(vec)
    return model, model.transform(vec).drop("_features")


def kmeans_zones(points: DataFrame, x: str, y: str, k: int, seed: int = DEFAULT_SEED,
                 weight: str = "weight") -> DataFrame:
    """One row per zone: centre (mean of its points), size, numbered by centre x then y."""
    _, assigned = kmeans_fit(points, x, y, k, seed, weight=weight)
    zones = assigned.groupBy("_cluster").agg(
        (F.sum(F.col(x) * F.col(weight)) / F.sum(weight)).alias("centre_x"),
        (F.sum(F.col(y) * F.col(weight)) / F.sum(weight)).alias("centre_y"),
        F.sum(weight).cast("bigint").alias("size"))
    w = Window.orderBy("centre_x", "centre_y")
    return zones.select((F.row_number().over(w) - 1).cast("int").alias("cluster"), "centre_x", "centre_y", "size")


def kmeans_inertia(points: DataFrame, x: str, y: str, k: int, seed: int = DEFAULT_SEED,
                   weight: str = "weight") -> float:
    """Weighted sum of squared distances to the nearest of the k fitted centres."""
    if k == 1:
        r = points.agg(
            F.sum(weight).alias("n"),
            (F.sum(F.col(weight) * F.col(x) * F.col(x)) - F.pow(F.sum(F.col(weight) * F.col(x)), 2) / F.sum(weight)).alias("sx"),
            (F.sum(F.col(weight) * F.col(y) * F.col(y)) - F.pow(F.sum(F.col(weight) * F.col(y)), 2) / F.sum(weight)).alias("sy"),
        ).collect()[0]
        return float((r["sx"] or 0.0) + (r["sy"] or 0.0))
    model, _ = kmeans_fit(points, x, y, k, seed, weight=weight)
    centres = [tuple(c) for c in model.clusterCenters()]
    d2 = [F.pow(F.col(x) - F.lit(cx), 2) + F.pow(F.col(y) - F.lit(cy), 2) for cx, cy in centres]
    nearest = F.least(*d2) if len(d2) > 1 else d2[0]
    return float(points.agg(F.sum(nearest * F.col(weight))).collect()[0][0] or 0.0)


def _uniform(seed: int, step: int, cols: list[Column]) -> Column:
    """A repeatable uniform number in (0, 1) from the hash of the row's key."""
    h = F.xxhash64(F.lit(seed), F.lit(step), *cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


def grouped_kmeans(points: DataFrame, by: list[str], x: str, y: str, k: int, seed: int = DEFAULT_SEED,
                   tol: float = 1e-6, max_iter: int = 100, weight: str = "weight") -> DataFrame:
    """Independent weighted k-means in every group, all groups in the same jobs.

    Seeding is k-means++ per group: each next centre is drawn with
    probability proportional to weight x squared distance to the chosen
    centres, using an exponential race (the row with the smallest
    -ln(u) / (w d^2) wins), so a draw is one grouped ``min_by``. Lloyd rounds
    then assign points to the nearest centre of their group and average. Groups
    with fewer distinct points than k get one centre per point. Only the
    centres (groups x k rows) are collected between rounds.

    Returns (by..., cluster, centre_x, centre_y, size), clusters numbered per
    group by centre x then y.
    """
    spark = points.sparkSession
    grouped = bool(by)
    if not grouped:
        points = points.withColumn("_g", F.lit(0))
        by = ["_g"]
    pts = points.select(*by, x, y, weight).persist()
    key = [F.col(c) for c in (*by, x, y)]

    def group_key(r) -> tuple:
        return tuple(r[c] for c in by)

    first = pts.groupBy(*by).agg(
        F.min_by(F.struct(F.col(x).alias("cx"), F.col(y).alias("cy")),
                 -F.log(_uniform(seed, 0, key)) / F.col(weight)).alias("c"),
        F.count(F.lit(1)).alias("_distinct"))
    rows = first.collect()
    centres: dict[tuple, list[tuple[float, float]]] = {group_key(r): [(r["c"]["cx"], r["c"]["cy"])] for r in rows}
    limit = {group_key(r): min(k, r["_distinct"]) for r in rows}
    schema = ", ".join([f"`{c}` {pts.schema[c].dataType.simpleString()}" for c in by]
                       + ["_cs array<struct<cx:double,cy:double>>"])

    def with_centres(cs: dict[tuple, list[tuple[float, float]]]) -> DataFrame:
        data = [(*g, [(float(a), float(b)) for a, b in lst]) for g, lst in cs.items()]
        return pts.join(F.broadcast(spark.createDataFrame(data, schema)), by, "inner")

    def nearest() -> tuple[Column, Column]:
        d2 = F.transform(F.col("_cs"), lambda c: F.pow(F.col(x) - c["cx"], 2) + F.pow(F.col(y) - c["cy"], 2))
        return F.array_min(d2), F.array_position(d2, F.array_min(d2)) - 1

    for step in range(1, k):
        active = {g for g, lst in centres.items() if len(lst) < limit[g]}
        if not active:
            break
        d2, _ = nearest()
        draw = with_centres({g: centres[g] for g in active}).where(d2 > 0).groupBy(*by).agg(
            F.min_by(F.struct(F.col(x).alias("cx"), F.col(y).alias("cy")),
                     -F.log(_uniform(seed, step, key)) / (F.col(weight) * d2)).alias("c"))
        for r in draw.collect():
            centres[group_key(r)].append((r["c"]["cx"], r["c"]["cy"]))

    def means_by_centre() -> list:
        _, idx = nearest()
        return with_centres(centres).groupBy(*by, idx.alias("_i")).agg(
            (F.sum(F.col(x) * F.col(weight)) / F.sum(weight)).alias("mx"),
            (F.sum(F.col(y) * F.col(weight)) / F.sum(weight)).alias("my"),
            F.sum(weight).alias("size")).collect()

    for _ in range(max_iter):
        moved = 0.0
        new = {g: list(lst) for g, lst in centres.items()}
        for r in means_by_centre():
            g, i = group_key(r), r["_i"]
            old = new[g][i]
            new[g][i] = (r["mx"], r["my"])
            moved = max(moved, math.hypot(r["mx"] - old[0], r["my"] - old[1]))
        centres = new
        if moved < tol:
            break

    final = [(*group_key(r), r["mx"], r["my"], int(r["size"])) for r in means_by_centre()]
    pts.unpersist()
    out_schema = ", ".join([f"`{c}` {points.schema[c].dataType.simpleString()}" for c in by]
                           + ["centre_x double", "centre_y double", "size bigint"])
    zones = spark.createDataFrame(final, out_schema)
    w = Window.partitionBy(*by).orderBy("centre_x", "centre_y")
    out = zones.select(*by, (F.row_number().over(w) - 1).cast("int").alias("cluster"), "centre_x", "centre_y", "size")
    return out if grouped else out.drop("_g")


# ---------------------------------------------------------------- DBSCAN


class _Counts:
    """Weights of points on an integer grid, summed over any rectangle in constant time."""

    def __init__(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray):
        (self.x, i), (self.y, j) = np.unique(x, return_inverse=True), np.unique(y, return_inverse=True)
        width = len(self.y) + 1
        sums = np.bincount((i + 1) * width + j + 1, weight, (len(self.x) + 1) * width)
        self.sums = sums.reshape(-1, width).cumsum(0).cumsum(1)

    def within(self, x0: np.ndarray, x1: np.ndarray, y0: np.ndarray, y1: np.ndarray) -> np.ndarray:
        """Weight from x0 to x1 and y0 to y1, ends included; an empty range has none."""
        x0, y0 = np.searchsorted(self.x, x0), np.searchsorted(self.y, y0)
        x1, y1 = np.maximum(np.searchsorted(self.x, x1, "right"), x0), np.maximum(np.searchsorted(self.y, y1, "right"), y0)
        return self.sums[x1, y1] - self.sums[x0, y1] - self.sums[x1, y0] + self.sums[x0, y0]


def _joined_cells(cells: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Smallest cell that each of the sorted ``cells`` is linked to, over any number of links; column i of ``links`` leads to NEAR_CELLS[i]."""
    own, way = np.nonzero(links)
    to = cells[own] + np.array(NEAR_CELLS)[way]
    at = np.minimum(np.searchsorted(cells, to), max(len(cells) - 1, 0))
    known = cells[at] == to
    own, at, label, before = own[known], at[known], np.arange(len(cells)), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, own, before[at])
        label = label[label]
    return cells[label]


def _density(eps: int, min_samples: int, tile: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Core flags of a tile's own points, the neighbouring cells with cores that they reach, and the part of the tile that a core belongs to.

    A tile comes with all points up to 2 eps around it, so its cores and those up to
    eps outside are known. Of the core points of a cell, only one carries each link.
    """
    side = eps + 1

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        s, t, weight = (pdf[c].to_numpy(np.int64) for c in ("_s", "_t", "_w"))
        reach = lambda counts, x, y: counts.within(x - eps, x + eps, y - eps, y + eps)
        core = reach(_Counts(s, t, weight), s, t) >= min_samples
        low_s, low_t = key[-2] * tile, key[-1] * tile
        inside = (s >= low_s) & (s < low_s + tile) & (t >= low_t) & (t < low_t + tile)
        near_cores = core & (s >= low_s - eps) & (s < low_s + tile + eps) & (t >= low_t - eps) & (t < low_t + tile + eps)
        cores = _Counts(s[near_cores], t[near_cores], np.ones(near_cores.sum(), np.int64))
        s, t, core, weight = s[inside], t[inside], core[inside], weight[inside]
        cs, ct = s // side, t // side
        near = np.zeros((len(s), 9), bool)
        for i, (a, b) in enumerate((a, b) for a in (-1, 0, 1) for b in (-1, 0, 1)):
            x, y = (cs + a) * side, (ct + b) * side
            near[:, i] = cores.within(np.maximum(x, s - eps), np.minimum(x + eps, s + eps), np.maximum(y, t - eps), np.minimum(y + eps, t + eps)) > 0
        node = ((cs + _OFFSET) << 32) + ct + _OFFSET
        own = np.flatnonzero(core)
        linked, cell = np.unique(node[own], return_inverse=True)
        links = np.zeros((len(linked), 9), bool)
        np.logical_or.at(links, cell, near[own])
        near[own] = False
        near[own[np.unique(cell, return_index=True)[1]]] = links
        part = np.zeros(len(s), np.int64)
        part[own] = _joined_cells(linked, links)[cell]
        out = pd.DataFrame({"_s": s, "_t": t, "_w": weight, "core": core, "node": node, "part": part, "_near": near @ (1 << np.arange(9))})
        for i, k in enumerate(key[:-2]):
            out.insert(i, f"_by{i}", k)
        return out

    return run


def connected_labels(nodes: DataFrame, edges: DataFrame, by: list[str]) -> DataFrame:
    """Smallest node id of each node's component: min-label propagation with pointer jumping.

    ``nodes`` has (by..., node); ``edges`` has (by..., a, b) in both directions.
    Each round is checkpointed to the shared checkpoint folder so lineage stays
    short and a lost executor recomputes one round, not all of them.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    labels = nodes.select(*by, "node", F.col("node").alias("label")).checkpoint(eager=True)
    while True:
        via = edges.join(labels.select(*by, F.col("node").alias("b"), F.col("label").alias("lb")), [*by, "b"])
        best = via.groupBy(*by, "a").agg(F.min("lb").alias("m")).withColumnRenamed("a", "node")
        step = labels.join(best, [*by, "node"], "left").select(
            *by, "node", F.least(F.col("label"), F.coalesce(F.col("m"), F.col("label"))).alias("label"))
        hop = step.alias("x").join(
            step.select(*by, F.col("node").alias("label"), F.col("label").alias("jump")), [*by, "label"], "left")
        new = hop.select(*by, "node", F.least(F.col("label"), F.coalesce(F.col("jump"), F.col("label"))).alias("label"))
        new = new.checkpoint(eager=True)
        changed = new.join(labels.withColumnRenamed("label", "_old"), [*by, "node"]).where(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    return labels


def dbscan_manhattan(points: DataFrame, by: list[str], u: str, v: str, eps: int, min_samples: int,
                     weight: str = "weight") -> DataFrame:
    """DBSCAN with Manhattan distance on integer coordinates, weights as multiplicities.

    ``points`` holds distinct (by..., u, v) with a weight. Returns
    (by..., u, v, weight, core, cluster) with noise as -1 and clusters numbered
    0, 1, ... per group in the order of each cluster's smallest core (u, v).
    A border point takes the smallest cluster id among the cores within eps.

    On the axes u + v and u - v the neighbourhood is a square. Each tile of the plane
    holds cumulative sums, so a point's neighbours are counted in constant time and
    no pair of points is ever formed, however dense a place is.
    """
    tile = (eps + 1) * max(1, TILE_UNITS // (eps + 1))
    pts = points.select(*[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)], (F.col(u) + F.col(v)).alias("_s"),
                        (F.col(u) - F.col(v)).alias("_t"), F.col(weight).cast("bigint").alias("_w"))
    around = lambda c: F.explode(F.sequence(F.floor((F.col(c) - 2 * eps) / tile), F.floor((F.col(c) + 2 * eps) / tile)))
    tiles = pts.withColumn("_ts", around("_s")).withColumn("_tt", around("_t"))
    keys = [f"_by{i}" for i in range(len(by))]
    types = "".join(f"_by{i} {points.schema[c].dataType.simpleString()}, " for i, c in enumerate(by))
    found = tiles.groupBy(*keys, "_ts", "_tt").applyInPandas(
        _density(eps, min_samples, tile), f"{types}_s bigint, _t bigint, _w bigint, core boolean, node bigint, part bigint, _near int")
    ensure_checkpoint_dir(points.sparkSession)
    flagged = found.select(*[F.col(k).alias(c) for k, c in zip(keys, by)], F.expr("(_s + _t) div 2").alias(u), F.expr("(_s - _t) div 2").alias(v),
                           F.col("_w").alias(weight), "core", "node", "part", "_near").checkpoint(eager=True)

    # Tables that grow with the points are merged in order, or else Spark sends those it takes for small through the driver.
    cores = flagged.where("core")
    cells = cores.select(*by, "node", "part").distinct()
    steps = F.explode(F.array(*[F.struct(F.lit(1 << i).alias("bit"), F.lit(step).alias("step")) for i, step in enumerate(NEAR_CELLS)]))
    links = cores.where("_near <> 0").select(*by, "node", F.col("part").alias("a"), "_near", steps.alias("_n")).where("_near & _n.bit <> 0").select(
        *by, "a", (F.col("node") + F.col("_n.step")).alias("node"))
    edges = links.join(cells.hint("merge"), [*by, "node"]).where("a <> part").select(*by, "a", F.col("part").alias("b")).distinct()
    firsts = cores.groupBy(*by, F.col("part").alias("node")).agg(F.min(F.struct(F.col(u), F.col(v))).alias("_first")).checkpoint(eager=True)
    labels = connected_labels(firsts.select(*by, "node"), edges.checkpoint(eager=True), by)

    firsts = firsts.join(labels, [*by, "node"]).groupBy(*by, "label").agg(F.min("_first").alias("_first"))
    if by:
        w = Window.partitionBy(*by).orderBy("_first")
        numbered = firsts.select(*by, "label", (F.row_number().over(w) - 1).cast("int").alias("_cid"))
    else:
        numbered = dense_index(firsts.select("label", "_first.*"), [u, v], "_cid").select(
            "label", F.col("_cid").cast("int"))
    clusters = labels.join(numbered, [*by, "label"]).select(*by, F.col("node").alias("part"), "_cid")

    around = cells.join(clusters, [*by, "part"]).select(*by, "node", "_cid", steps.alias("_n")).groupBy(
        *by, (F.col("node") - F.col("_n.step")).alias("node")).agg(F.collect_list(F.struct(F.col("_n.bit").alias("bit"), F.col("_cid").alias("id"))).alias("_around"))
    reached = F.when(F.col("core"), F.lit(1 << NEAR_CELLS.index(0))).otherwise(F.col("_near"))
    cluster = F.array_min(F.transform(F.filter("_around", lambda c: c["bit"].bitwiseAND(reached) != 0), lambda c: c["id"]))
    return flagged.join(around.hint("merge"), [*by, "node"], "left").select(
        *by, u, v, F.col(weight).cast("bigint").alias(weight), "core", F.coalesce(cluster, F.lit(-1)).cast("int").alias("cluster"))


# ---------------------------------------------------------------- silhouette


#: Rows and columns of the distances that a task holds at a time; few enough for a processor's cache.
DISTANCES = 128, 512


def _distance_sums(clusters: list[tuple[str, int]], labels: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Per point of two blocks: weighted sums of Euclidean distances to the points that each cluster has in the other block."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        same = pdf["_bi"].iloc[0] == pdf["_bj"].iloc[0]
        parts = [pdf] * 2 if same else [pdf[pdf["_b"] == pdf[c]] for c in ("_bi", "_bj")]
        (lx, ly, lw), (rx, ry, rw) = ([q[c].to_numpy(float) for c in ("_x", "_y", "_w")] for q in parts)
        left, right = (np.stack([(q[label] == c).to_numpy() * w for label, c in clusters], 1) for q, w in zip(parts, (lw, rw)))
        to_right, to_left = np.zeros(left.shape), np.zeros(right.shape)
        rows, columns = DISTANCES
        for i in range(0, len(lx), rows):
            for j in range(0, len(rx), columns):
                a, b = slice(i, i + rows), slice(j, j + columns)
                d, other = np.subtract.outer(lx[a], rx[b]), np.subtract.outer(ly[a], ry[b])
                d *= d
                other *= other
                d += other
                np.sqrt(d, out=d)
                to_right[a] += d @ right[b]
                if not same:
                    to_left[b] += d.T @ left[a]
        found = zip(parts[:1], [to_right]) if same else zip(parts, (to_right, to_left))
        return pd.concat([q[["_x", "_y", *labels, "_w"]].assign(_sums=list(sums)) for q, sums in found])

    return run


def silhouettes(points: DataFrame, x: str, y: str, labels: list[str], block_rows: int = 32_768) -> DataFrame:
    """Mean Euclidean silhouette of each labelling of the same points, exactly: (labelling, rows, silhouette).

    Repeated points are collapsed with a weight first. The distinct points are
    hashed into blocks of about ``block_rows``. Each pair of blocks is one group,
    whose distances are computed once for both blocks and all labellings and only
    leave it as sums per point and cluster; a task holds at most two blocks. The
    work is quadratic in the number of distinct points, as the measure itself is.
    """
    names = [f"_c{i}" for i in range(len(labels))]
    w = points.groupBy(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"),
                       *[F.col(c).cast("int").alias(n) for c, n in zip(labels, names)]).agg(F.count(F.lit(1)).alias("_w")).persist()
    blocks = max(1, math.ceil(w.count() / block_rows))
    members = w.select("_w", F.explode(F.array(*[F.struct(F.lit(n).alias("n"), F.col(n).alias("c")) for n in names])).alias("_l"))
    sizes = {(r["n"], r["c"]): r["rows"] for r in members.groupBy("_l.n", "_l.c").agg(F.sum("_w").alias("rows")).collect() if r["c"] is not None}
    clusters = sorted(sizes)

    blocked = w.withColumn("_b", F.pmod(F.xxhash64("_x", "_y", *names), F.lit(blocks)).cast("int"))
    paired = blocked.withColumn("_o", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumns(
        {"_bi": F.least("_b", "_o"), "_bj": F.greatest("_b", "_o")}).drop("_o")
    types = "".join(f"{n} int, " for n in names)
    sums = paired.repartition(min(blocks * (blocks + 1), 10_000), "_bi", "_bj").groupBy("_bi", "_bj").applyInPandas(
        _distance_sums(clusters, names), f"_x double, _y double, {types}_w bigint, _sums array<double>")
    total = sums.groupBy("_x", "_y", *names, "_w").agg(*[F.sum(F.col("_sums")[i]).alias(f"_s{i}") for i in range(len(clusters))])

    def score(name: str) -> Column:
        own = [(F.col(name) == c, F.col(f"_s{i}"), sizes[n, c]) for i, (n, c) in enumerate(clusters) if n == name]
        a = F.coalesce(*[F.when(is_own & F.lit(size > 1), s / max(size - 1, 1)) for is_own, s, size in own], F.lit(None).cast("double"))
        b = F.array_min(F.array(*[F.when(~is_own, s / size) for is_own, s, size in own]))
        return F.when(a.isNull() | b.isNull(), 0.0).otherwise(F.coalesce((b - a) / F.greatest(a, b), F.lit(0.0)))

    means = total.agg(F.sum("_w").cast("bigint").alias("rows"), *[(F.sum(score(n) * F.col("_w")) / F.sum("_w")).alias(n) for n in names])
    return means.select("rows", F.explode(F.array(*[F.struct(F.lit(c).alias("labelling"), F.col(n).alias("silhouette")) for c, n in zip(labels, names)])).alias("_l")).select(
        "_l.labelling", "rows", "_l.silhouette")


def silhouette(points: DataFrame, x: str, y: str, cluster: str, block_rows: int = 32_768) -> DataFrame:
    """Mean Euclidean silhouette of labelled points as one row (rows, silhouette)."""
    return silhouettes(points, x, y, [cluster], block_rows).select("rows", "silhouette")
