"""Ride pick-ups: ingest, weekday-hour profiles, samples, k-means zones and density clusters.

Pick-ups arrive as monthly dispatch files. Only files whose name holds both
'raw' and '2026' are read; times are month-first text (``M/D/YYYY H:MM:SS``).
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import DEFAULT_SEED, day_name, slot_label
from tidewater.operators.cluster import (
    dbscan_manhattan,
    grouped_kmeans,
    kmeans_inertia,
    kmeans_fit,
    kmeans_zones,
    silhouettes,
    weighted_points,
)
from tidewater.operators.rows import exact_sample
from tidewater.sources.tables import read_table

TIME_PATTERN = "M/d/yyyy H:mm:ss"
FILE_MARKERS = ("raw", "2026")
INGEST_COLUMNS = ["pickup_ts", "lat", "lon", "base", "source_file"]
# Grid resolution of the density clustering: coordinates in units of 0.0001 degree.
UNITS_PER_DEGREE = 10_000


def select_files(df: DataFrame, markers: tuple[str, ...] = FILE_MARKERS) -> DataFrame:
    cond = F.lit(True)
    for m in markers:
        cond = cond & F.col("source_file").contains(m)
    return df.where(cond)


def typed_pickups(df: DataFrame) -> DataFrame:
    ts = F.try_to_timestamp(F.col("date_time"), F.lit(TIME_PATTERN)).cast("timestamp_ntz")
    return df.select(ts.alias("pickup_ts"), F.col("lat").cast("double"), F.col("lon").cast("double"),
                     "base", "source_file", *[c for c in df.columns if c == "_row_key"])


def load_pickups(spark: SparkSession, data_dir: str, with_row_key: bool = False) -> DataFrame:
    """Selected pick-ups, typed. ``_row_key`` (file and row position) identifies each row."""
    raw = read_table(spark, data_dir, "pickups")
    if with_row_key:
        raw = raw.withColumn("_row_key", F.concat_ws(":", F.col("_metadata.file_path"),
                                                     F.col("_metadata.row_index").cast("string")))
    return typed_pickups(select_files(raw))


def pickup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per pick-up of the selected files; unparsable times give null."""
    return load_pickups(spark, data_dir).select(*INGEST_COLUMNS)


def with_slot(df: DataFrame) -> DataFrame:
    return df.where(F.col("pickup_ts").isNotNull()).withColumn(
        "weekday", F.weekday("pickup_ts").cast("int")).withColumn("hour", F.hour("pickup_ts").cast("int"))


def slot_grid(spark: SparkSession) -> DataFrame:
    """The 168 (weekday, hour) slots."""
    return spark.range(168).select((F.col("id") / 24).cast("int").alias("weekday"),
                                   (F.col("id") % 24).cast("int").alias("hour"))


def slot_counts(df: DataFrame) -> DataFrame:
    """Rows per weekday-hour slot, every slot present, with labels and weekday totals."""
    spark = df.sparkSession
    counts = with_slot(df).groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("_n"))
    full = slot_grid(spark).join(counts, ["weekday", "hour"], "left").withColumn(
        "rows", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint"))
    totals = full.groupBy("weekday").agg(F.sum("rows").cast("bigint").alias("weekday_total"))
    return full.join(totals, "weekday").select(
        "weekday", "hour", day_name("weekday").alias("day_name"), slot_label("weekday", "hour").alias("slot_label"),
        "rows", "weekday_total")


def pickup_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return slot_counts(load_pickups(spark, data_dir))


def pickup_base_profile_approx(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Exact pick-ups and share per base, with approximate distinct points (HyperLogLog++)."""
    df = load_pickups(spark, data_dir)
    total = df.count()
    agg = df.groupBy("base").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.xxhash64("lat", "lon"), rsd).alias("distinct_points"))
    return agg.select("base", F.col("rows").cast("bigint"), (F.col("rows") / F.lit(total)).alias("share"),
                      F.col("distinct_points").cast("bigint"))


def approx_column_profile(spark: SparkSession, data_dir: str, accuracy: int = 10_000,
                          rsd: float = 0.02) -> DataFrame:
    """Exact count and extremes, approximate quartiles and distinct counts of lat and lon."""
    df = read_table(spark, data_dir, "pickups").select("lat", "lon")
    qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    aggs = []
    for c in ("lat", "lon"):
        aggs += [F.count(c).alias(f"{c}_n"), F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"),
                 F.percentile_approx(c, qs, accuracy).alias(f"{c}_q"),
                 F.approx_count_distinct(c, rsd).alias(f"{c}_d")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"{c}_n").cast("bigint").alias("count"),
                        F.col(f"{c}_min").alias("min"), F.col(f"{c}_max").alias("max"),
                        F.col(f"{c}_q")[0].alias("q25"), F.col(f"{c}_q")[1].alias("q50"),
                        F.col(f"{c}_q")[2].alias("q75"), F.col(f"{c}_d").cast("bigint").alias("distinct"))
               for c in ("lat", "lon")]
    return one.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def pickup_sample(spark: SparkSession, data_dir: str, fraction: float = 0.05,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly round(5% n) pick-ups, uniform without replacement, repeatable for a seed."""
    df = load_pickups(spark, data_dir, with_row_key=True)
    return exact_sample(df, "_row_key", fraction, seed).select(*INGEST_COLUMNS)


def pickup_points(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    return weighted_points(df, by or [], "lat", "lon")


def pickup_kmeans(spark: SparkSession, data_dir: str, k: int = 6, seed: int = DEFAULT_SEED) -> DataFrame:
    """Six hot zones by k-means on raw coordinates (every row a point)."""
    points = pickup_points(load_pickups(spark, data_dir)).persist()
    zones = kmeans_zones(points, "lat", "lon", k, seed)
    out = spark.createDataFrame(zones.collect(), "cluster int, centre_lat double, centre_lon double, size bigint")
    points.unpersist()
    return out


def pickup_silhouette(spark: SparkSession, data_dir: str, k_values: tuple[int, ...] = (3, 4, 5, 6, 7),
                      fraction: float = 0.01, seed: int = DEFAULT_SEED) -> DataFrame:
    """Mean Euclidean silhouette of the k-means zoning of all pick-ups, on an exact 1% sample.

    Zones are fitted on every point (as for the hot zones); the silhouette, whose
    cost is quadratic, is measured on round(1% n) pick-ups drawn without
    replacement, the same sample for every k.
    """
    rows = load_pickups(spark, data_dir, with_row_key=True).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    points = pickup_points(rows).persist()
    sample = exact_sample(rows, "_row_key", fraction, seed).select("lat", "lon").persist()
    labelled = VectorAssembler(inputCols=["lat", "lon"], outputCol="_features").transform(sample)
    for k in k_values:
        model, _ = kmeans_fit(points, "lat", "lon", k, seed)
        labelled = model.transform(labelled).withColumnRenamed("_cluster", str(k))
    found = {int(r["labelling"]): r for r in silhouettes(labelled, "lat", "lon", [str(k) for k in k_values]).collect()}
    out = [(k, int(found[k]["rows"] or 0), found[k]["silhouette"]) for k in k_values]
    points.unpersist()
    sample.unpersist()
    return spark.createDataFrame(out, "k int, sample_rows bigint, silhouette double")


def pickup_elbow(spark: SparkSession, data_dir: str, k_max: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Within-cluster squared distance for k = 1..10."""
    points = pickup_points(load_pickups(spark, data_dir)).persist()
    rows = [(k, kmeans_inertia(points, "lat", "lon", k, seed)) for k in range(1, k_max + 1)]
    points.unpersist()
    return spark.createDataFrame(rows, "k int, inertia double")


def pickup_kmeans_by_slot(spark: SparkSession, data_dir: str, k: int = 6, seed: int = DEFAULT_SEED) -> DataFrame:
    """Six zones per weekday-hour slot, every slot clustered on its own in shared jobs."""
    slots = with_slot(load_pickups(spark, data_dir))
    points = pickup_points(slots, ["weekday", "hour"])
    zones = grouped_kmeans(points, ["weekday", "hour"], "lat", "lon", k, seed)
    return zones.select("weekday", "hour", "cluster", F.col("centre_x").alias("centre_lat"),
                        F.col("centre_y").alias("centre_lon"), "size")


def density_clusters(df: DataFrame, by: list[str], eps: int, min_samples: int) -> DataFrame:
    """DBSCAN on integer 0.0001-degree units; one row per (by..., distinct lat, lon)."""
    places = weighted_points(df, by, "lat", "lon")
    grid = places.withColumns({
        "_u": F.round(F.col("lat") * UNITS_PER_DEGREE).cast("bigint"),
        "_v": F.round(F.col("lon") * UNITS_PER_DEGREE).cast("bigint")})
    units = grid.groupBy(*by, "_u", "_v").agg(F.sum("weight").alias("weight"))
    labelled = dbscan_manhattan(units, by, "_u", "_v", eps, min_samples)
    out = grid.join(labelled.drop("weight").hint("merge"), [*by, "_u", "_v"])  # both grow with the points: neither may pass through the driver
    return out.select(*by, "lat", "lon", F.col("weight").cast("bigint"), "core", "cluster")


def pickup_dbscan(spark: SparkSession, data_dir: str, eps: int = 30, min_samples: int = 500) -> DataFrame:
    """Density clusters with Manhattan eps 0.003 degree and 500 samples; noise is -1."""
    return density_clusters(load_pickups(spark, data_dir), [], eps, min_samples)


def cluster_cells(labelled: DataFrame, side: int) -> DataFrame:
    """Grid cells of ``side`` units that each cluster covers, with the points it has there; noise is left out."""
    units = lambda c: F.floor(F.round(F.col(c) * UNITS_PER_DEGREE) / side).cast("bigint")
    cells = labelled.where("cluster >= 0").groupBy("cluster", units("lat").alias("cell_u"), units("lon").alias("cell_v")).agg(
        F.sum("weight").alias("points"))
    degrees = lambda c: (F.col(c) * side / UNITS_PER_DEGREE).cast("double")
    return cells.select("cluster", "cell_u", "cell_v", degrees("cell_u").alias("lat"), degrees("cell_v").alias("lon"), "points")


def pickup_dbscan_cells(spark: SparkSession, data_dir: str, eps: int = 30) -> DataFrame:
    """The cells of 0.003 degree that each density cluster covers, for drawing its outline."""
    return cluster_cells(pickup_dbscan(spark, data_dir, eps), eps)


def pickup_dbscan_by_slot(spark: SparkSession, data_dir: str, eps: int = 100, min_samples: int = 15) -> DataFrame:
    """Density clusters per weekday-hour slot with eps 0.01 degree and 15 samples."""
    return density_clusters(with_slot(load_pickups(spark, data_dir)), ["weekday", "hour"], eps, min_samples)


def cluster_summary(labelled: DataFrame) -> DataFrame:
    """Per slot: points, clusters, noise points and share, largest cluster; all 168 slots."""
    spark = labelled.sparkSession
    sizes = labelled.groupBy("weekday", "hour", "cluster").agg(F.sum("weight").alias("_size"))
    found = F.col("cluster") >= 0
    slots = sizes.groupBy("weekday", "hour").agg(
        F.sum("_size").alias("rows"), F.sum(F.when(~found, F.col("_size"))).alias("noise_rows"),
        F.count_if(found).alias("clusters"), F.max(F.when(found, F.col("_size"))).alias("largest_cluster"))
    full = slot_grid(spark).join(slots, ["weekday", "hour"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    noise = F.coalesce(F.col("noise_rows"), F.lit(0)).cast("bigint")
    return full.select(
        "weekday", "hour", slot_label("weekday", "hour").alias("slot_label"), rows.alias("rows"),
        F.coalesce(F.col("clusters"), F.lit(0)).cast("bigint").alias("clusters"), noise.alias("noise_rows"),
        F.when(rows > 0, F.lit(100.0) * noise / rows).alias("noise_pct"),
        F.coalesce(F.col("largest_cluster"), F.lit(0)).cast("bigint").alias("largest_cluster"))


def pickup_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_summary(pickup_dbscan_by_slot(spark, data_dir))


PICKUP_INGEST_SQL = """
SELECT CAST(try_strptime(date_time, '%m/%d/%Y %H:%M:%S') AS TIMESTAMP) AS pickup_ts, lat, lon, base, source_file
FROM pickups WHERE contains(source_file, 'raw') AND contains(source_file, '2026')
"""

PICKUP_SLOT_COUNTS_SQL = f"""
WITH p AS ({PICKUP_INGEST_SQL}),
s AS (SELECT isodow(pickup_ts) - 1 AS weekday, hour(pickup_ts) AS hour FROM p WHERE pickup_ts IS NOT NULL),
g AS (SELECT CAST(d AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour FROM range(0, 7) a(d), range(0, 24) b(h)),
c AS (SELECT g.weekday, g.hour, CAST(count(s.hour) AS BIGINT) AS rows FROM g
      LEFT JOIN s ON s.weekday = g.weekday AND s.hour = g.hour GROUP BY g.weekday, g.hour)
SELECT weekday, hour,
       ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][weekday + 1] AS day_name,
       substr(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][weekday + 1], 1, 2)
         || lpad(CAST(hour AS VARCHAR), 2, '0') AS slot_label,
       rows, CAST(sum(rows) OVER (PARTITION BY weekday) AS BIGINT) AS weekday_total
FROM c
"""
