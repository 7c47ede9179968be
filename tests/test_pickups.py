from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import compare_with_sql
from tidewater.operators.cluster import dbscan_manhattan, grouped_kmeans
from tidewater.plans import pickups as K


def brute_dbscan(pts: pd.DataFrame, eps: int, min_samples: int) -> dict:
    """Reference DBSCAN over distinct weighted (g, u, v) points, all pairs per group."""
    out = {}
    for g, grp in pts.groupby("g"):
        u, v, w = grp.u.to_numpy(), grp.v.to_numpy(), grp.w.to_numpy()
        d = np.abs(u[:, None] - u[None, :]) + np.abs(v[:, None] - v[None, :])
        near = d <= eps
        core = (near * w[None, :]).sum(axis=1) >= min_samples
        n = len(u)
        comp = -np.ones(n, dtype=int)
        cid = 0
        for i in range(n):
            if core[i] and comp[i] < 0:
                stack = [i]
                comp[i] = cid
                while stack:
                    j = stack.pop()
                    for k in np.nonzero(near[j] & core)[0]:
                        if comp[k] < 0:
                            comp[k] = cid
                            stack.append(k)
                cid += 1
        # renumber by each cluster's smallest core (u, v)
        firsts = {}
        for i in range(n):
            if core[i]:
                key = (u[i], v[i])
                firsts[comp[i]] = min(firsts.get(comp[i], key), key)
        order = {c: r for r, c in enumerate(sorted(firsts, key=lambda c: firsts[c]))}
        for i in range(n):
            if core[i]:
                lab = order[comp[i]]
            else:
                cands = [order[comp[k]] for k in np.nonzero(near[i] & core)[0]]
                lab = min(cands) if cands else -1
            out[(g, int(u[i]), int(v[i]))] = (bool(core[i]), lab)
    return out


@pytest.mark.parametrize("eps,min_samples", [(3, 4), (5, 10), (2, 1)])
def test_dbscan_matches_brute_force(spark, eps, min_samples):
    rng = np.random.default_rng(7)
    rows = []
    for g in (0, 1):
        centres = [(0, 0), (20, 5), (23, 9), (-30, 40)]
        for cu, cv in centres:
            for _ in range(60):
                rows.append((g, int(cu + rng.integers(-4, 5)), int(cv + rng.integers(-4, 5))))
        rows += [(g, int(a), int(b)) for a, b in rng.integers(-60, 60, size=(40, 2))]
        rows += [(g, 100, 100)] * 12  # one place repeated many times
    df = pd.DataFrame(rows, columns=["g", "u", "v"]).groupby(["g", "u", "v"]).size().rename("w").reset_index()
    sdf = spark.createDataFrame(df.rename(columns={"w": "weight"}))
    got = {(r.g, r.u, r.v): (r.core, r.cluster)
           for r in dbscan_manhattan(sdf, ["g"], "u", "v", eps, min_samples).collect()}
    assert got == brute_dbscan(df, eps, min_samples)
    got1 = {(0, r.u, r.v): (r.core, r.cluster)
            for r in dbscan_manhattan(sdf.where("g = 0").drop("g"), [], "u", "v", eps, min_samples).collect()}
    assert got1 == brute_dbscan(df[df.g == 0], eps, min_samples)


def test_grouped_kmeans_laws(spark):
    rng = np.random.default_rng(3)
    pts = []
    for g in ("a", "b"):
        for cx, cy in [(0, 0), (10, 10), (0, 10)]:
            for x, y in rng.normal(size=(50, 2)):
                pts.append((g, float(cx + x), float(cy + y), 1))
    pts.append(("c", 1.0, 1.0, 3))
    df = spark.createDataFrame(pts, "g string, x double, y double, weight long")
    out = grouped_kmeans(df, ["g"], "x", "y", 3, seed=5).toPandas()
    assert out[out.g == "c"].shape[0] == 1 and int(out[out.g == "c"].iloc[0]["size"]) == 3
    for g in ("a", "b"):
        sub = out[out.g == g].sort_values("cluster")
        assert sub["size"].sum() == 150
        centres = sorted((round(a), round(b)) for a, b in zip(sub.centre_x, sub.centre_y))
        assert centres == [(0, 0), (0, 10), (10, 10)]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ingest_and_slots_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    compare_with_sql(K.pickup_ingest(spark, d), d, K.PICKUP_INGEST_SQL)
    compare_with_sql(K.pickup_slot_counts(spark, d), d, K.PICKUP_SLOT_COUNTS_SQL)


def test_sample_is_exact_and_repeatable(spark, small_dir):
    a = K.pickup_sample(spark, small_dir).toPandas()
    b = K.pickup_sample(spark, small_dir).toPandas()
    n = K.pickup_ingest(spark, small_dir).count()
    assert len(a) == round(0.05 * n)
    key = list(a.columns)
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    full = K.pickup_ingest(spark, small_dir).toPandas()
    merged = a.merge(full.drop_duplicates(), how="left", indicator=True)
    assert (merged["_merge"] == "both").all()


def test_kmeans_and_elbow(spark, small_dir):
    zones = K.pickup_kmeans(spark, small_dir).toPandas()
    n = K.pickup_ingest(spark, small_dir).count()
    assert len(zones) == 6 and zones["size"].sum() == n
    elbow = K.pickup_elbow(spark, small_dir, k_max=4).toPandas()
    pts = K.pickup_ingest(spark, small_dir).toPandas()
    k1 = n * (pts.lat.var(ddof=0) + pts.lon.var(ddof=0))
    assert elbow.inertia.iloc[0] == pytest.approx(k1, rel=1e-9)
    assert (elbow.inertia >= 0).all()


def test_cluster_summary_consistent(spark, small_dir):
    labelled = K.pickup_dbscan_by_slot(spark, small_dir)
    summary = K.cluster_summary(labelled).toPandas()
    assert len(summary) == 168
    slots = K.pickup_slot_counts(spark, small_dir).toPandas()
    m = summary.merge(slots, on=["weekday", "hour"])
    assert (m.rows_x == m.rows_y).all()


def test_silhouette_matches_brute_force(spark):
    import numpy as np

    from tidewater.operators.cluster import silhouette

    rng = np.random.default_rng(7)
    pts = rng.integers(0, 25, size=(400, 2)).astype(float) / 10  # coarse grid: many repeated points
    lab = rng.integers(0, 3, size=400)
    lab[0] = 5  # a cluster of one point
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(pts, lab)], "x double, y double, c int")
    got = silhouette(df, "x", "y", "c", block_rows=40).collect()[0]
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(pts)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab.tolist()) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert got["rows"] == 400
    assert abs(got["silhouette"] - float(np.mean(s))) < 1e-12


def test_pickup_silhouette_in_range(spark, small_dir):
    from tidewater.plans.pickups import pickup_silhouette

    rows = pickup_silhouette(spark, small_dir).collect()
    n = spark.read.parquet(f"{small_dir}/pickups.parquet").where(
        "source_file LIKE '%raw%' AND source_file LIKE '%2026%'").count()
    assert [r.k for r in rows] == [3, 4, 5, 6, 7]
    for r in rows:
        assert r.sample_rows == round(0.01 * n)
        assert r.silhouette is None or -1 <= r.silhouette <= 1


def test_cells_hold_the_points_of_their_cluster(spark):
    rows = [(0.0010, -0.0001, 5, 0), (0.0012, -0.0029, 2, 0), (0.0030, 0.0, 1, 0), (0.0030, 0.0001, 4, 1), (0.5, 0.5, 9, -1)]
    data = spark.createDataFrame(rows, "lat double, lon double, weight bigint, cluster int")
    got = {tuple(r)[:3]: (round(r.lat, 6), round(r.lon, 6), r.points) for r in K.cluster_cells(data, 30).collect()}
    assert got == {(0, 0, -1): (0.0, -0.003, 7), (0, 1, 0): (0.003, 0.0, 1), (1, 1, 0): (0.003, 0.0, 4)}


def test_dense_places_need_no_pairs(spark):
    """A full square of points over several tiles, with a gap as wide as the distance allows."""
    data = spark.range(700 * 60).selectExpr("id div 60 + IF(id div 60 >= 350, 4, 0) AS u", "id % 60 AS v", "1 AS weight")
    labelled = dbscan_manhattan(data, [], "u", "v", 5, 12).groupBy("cluster").agg(F.count("*").alias("n"), F.sum(F.col("core").cast("int")).alias("core")).collect()
    assert [(r.cluster, r.n) for r in labelled] == [(0, 42_000)] and labelled[0].core == 42_000
    apart = dbscan_manhattan(data.withColumn("u", F.expr("IF(u >= 354, u + 1, u)")), [], "u", "v", 5, 12).groupBy("cluster").count().collect()
    assert sorted(map(tuple, apart)) == [(0, 21_000), (1, 21_000)]


def test_clusters_reach_over_tiles_without_sending_points_through_the_driver(spark):
    """A winding line of places through many tiles is one cluster, and no join with the points copies a table to all tasks."""
    data = spark.range(4000).selectExpr("id % 2 AS g", "id AS u", "IF(id div 700 % 2 = 0, id % 700, 700 - id % 700) AS v", "3 AS weight")
    labelled = dbscan_manhattan(data, ["g"], "u", "v", 4, 6)
    assert {(r.cluster, r.core) for r in labelled.collect()} == {(0, True)}
    last_join = next(x for x in labelled._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in x)
    assert "SortMergeJoin" in last_join


def test_summary_reads_the_labelled_points_once(spark):
    rows = [(0, 5, 3, 0), (0, 5, 4, 0), (0, 5, 9, 1), (0, 5, 4, -1), (6, 23, 2, -1)]
    summary = K.cluster_summary(spark.createDataFrame(rows, "weekday int, hour int, weight bigint, cluster int"))
    got = {(r.weekday, r.hour): tuple(r)[3:] for r in summary.collect()}
    assert len(got) == 168 and got[0, 5] == (20, 2, 4, 20.0, 9) and got[6, 23] == (2, 0, 2, 100.0, 0) and got[3, 3] == (0, 0, 0, None, 0)
    initial = summary._jdf.queryExecution().optimizedPlan().toString()
    assert initial.count("LogicalRDD") + initial.count("LocalRelation") == 1


def test_labellings_share_their_distances(spark):
    """Each labelling gets the score that it has alone, and the distances of two blocks are taken once."""
    from tidewater.operators import cluster

    data = spark.range(300).selectExpr("double(id * 37 % 101) AS x", "double(id * 53 % 89) AS y", "id % 3 AS a", "id % 7 div 2 AS b", "0 AS one")
    both = {r.labelling: (r.rows, round(r.silhouette, 12)) for r in cluster.silhouettes(data, "x", "y", ["a", "b", "one"], block_rows=70).collect()}
    assert both["one"] == (300, 0.0)
    for c in ("a", "b"):
        alone = cluster.silhouette(data, "x", "y", c, block_rows=1000).first()
        assert both[c] == (alone.rows, round(alone.silhouette, 12))
