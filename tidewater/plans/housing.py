"""Property sales register: profiles, the Paris flat-sales table, geocoding and neighbourhoods.

The register is all text: one sale spans several rows (a flat plus its
outbuildings), values use a decimal comma, and address parts may be missing.
Stored geocoder answers (the gazetteer) stand in for live lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import build_address, parse_number
from tidewater.operators.profile import distinct_values as distinct_table
from tidewater.operators.profile import null_profile as null_table
from tidewater.operators.profile import table_shape as shape_of
from tidewater.operators.profile import value_counts
from tidewater.sources.tables import read_table

ADDRESS_PARTS = ["no_voie", "type_de_voie", "voie", "code_postal"]
ADDRESS_SUFFIX = " PARIS FRANCE"
CARREZ = [f"surface_carrez_du_{k}_lot" for k in ("1er", "2eme", "3eme", "4eme", "5eme")]
SALE_NATURES = ["Vente", "Vente en l'état futur d'achèvement"]
REVIEW_COLUMNS = ["nature_mutation", "type_local", "code_departement", "type_de_voie"]
DATASET_COLUMNS = ["nature_mutation", "valeur_fonciere", "type_local", "nombre_pieces_principales", "surface",
                   "adresse", "latitude", "longitude"]
# Half-sizes of the neighbourhood box around a point, in degrees.
BOX_DLAT = 0.005
BOX_DLON = 0.01


def load_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "register")


def load_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gazetteer")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type, row count and column count of the register."""
    return shape_of(load_register(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per register column, their percentage and whether any exist."""
    return null_table(load_register(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counts and sorted values of the columns reviewed before encoding."""
    return distinct_table(load_register(spark, data_dir), REVIEW_COLUMNS)


def register_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of each transaction nature, null kept as a value."""
    return value_counts(load_register(spark, data_dir).select("nature_mutation"), "nature_mutation").select(
        "nature_mutation", F.col("rows").cast("bigint"), "share")


def paris_address() -> Column:
    return build_address(ADDRESS_PARTS, ADDRESS_SUFFIX)


def number_or_zero(col: str) -> Column:
    return F.when(F.col(col).isNull(), F.lit(0.0)).otherwise(parse_number(col, thousands=None, decimal=","))


def parsed_gazetteer(gaz: DataFrame) -> DataFrame:
    return gaz.select(
        "adresse",
        F.trim(F.col("latitude")).try_cast("double").alias("latitude"),
        F.trim(F.col("longitude")).try_cast("double").alias("longitude"),
    )


def flat_sales_steps(register: DataFrame, gazetteer: DataFrame) -> tuple[list[tuple[str, DataFrame]], DataFrame]:
    """The nine steps of the flat-sales table; returns (named steps, final table)."""
    s1 = register.where(F.col("code_departement") == "75")
    s2 = s1.where(F.col("type_local") == "Appartement")
    s3 = s2.withColumn("adresse", paris_address())
    s4 = s3.where(F.col("nature_mutation").isin(SALE_NATURES))
    numbers = {c: number_or_zero(c) for c in ["valeur_fonciere", *CARREZ, "surface_reelle_bati"]}
    numbers["nombre_pieces_principales"] = F.when(F.col("nombre_pieces_principales").isNull(), F.lit(0)).otherwise(
        F.trim(F.col("nombre_pieces_principales")).try_cast("int"))
    s5 = s4.withColumns(numbers)
    carrez_sum = sum((F.col(c) for c in CARREZ[1:]), F.col(CARREZ[0]))
    s6 = s5.withColumn("surface", F.when(carrez_sum == 0, F.col("surface_reelle_bati")).otherwise(carrez_sum))
    key = ["nature_mutation", "valeur_fonciere", "type_local", "nombre_pieces_principales", "surface", "adresse"]
    s7 = s6.select(*key).distinct()
    rooms = F.col("nombre_pieces_principales")
    s8 = s7.where((rooms > 0) & (rooms < 8) & (F.col("surface") < 260))
    gaz = parsed_gazetteer(gazetteer)
    s9 = s8.join(gaz, "adresse", "inner").where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    steps = [("paris", s1), ("flats", s2), ("address", s3), ("sales", s4), ("numbers", s5), ("surface", s6),
             ("distinct", s7), ("plausible", s8), ("located", s9)]
    return steps, s9.select(*DATASET_COLUMNS)


def flat_sales(register: DataFrame, gazetteer: DataFrame) -> DataFrame:
    return flat_sales_steps(register, gazetteer)[1]


def flat_sales_report(register: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Row count after each step, and how many distinct addresses had no coordinates."""
    spark = register.sparkSession
    steps, _ = flat_sales_steps(register, gazetteer)
    rows = [(i + 1, name, df.count()) for i, (name, df) in enumerate(steps)]
    return spark.createDataFrame(rows, "step int, name string, rows bigint")


def property_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, plausible, geocoded Paris flat sales with parsed value, rooms and surface."""
    return flat_sales(load_register(spark, data_dir), load_gazetteer(spark, data_dir))


def property_dataset_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each of the nine steps that build the flat-sales table."""
    return flat_sales_report(load_register(spark, data_dir), load_gazetteer(spark, data_dir))


def address_status(register: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Each distinct Paris address once, with its uses and geocoding status."""
    addrs = (
        register.where(F.col("code_departement") == "75")
        .select(paris_address().alias("adresse"))
        .where(F.col("adresse").isNotNull())
        .groupBy("adresse")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    gaz = parsed_gazetteer(gazetteer).withColumn("_matched", F.lit(True))
    joined = addrs.join(gaz, "adresse", "left")
    resolved = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    status = F.when(F.col("_matched").isNull(), "missing").when(resolved, "resolved").otherwise("unresolved")
    return joined.select(
        "adresse", F.col("uses").cast("bigint"), status.alias("status"),
        F.when(resolved, F.col("latitude")).alias("latitude"),
        F.when(resolved, F.col("longitude")).alias("longitude"),
    )


def address_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    return address_status(load_register(spark, data_dir), load_gazetteer(spark, data_dir))


def status_counts(statuses: DataFrame) -> DataFrame:
    """Addresses per status (the 'missing' ones are the queue still to geocode)."""
    return statuses.groupBy("status").agg(F.count(F.lit(1)).alias("addresses"))


def address_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct Paris addresses per geocoding status: resolved, unresolved, never looked up."""
    return status_counts(address_enrichment(spark, data_dir)).select(
        "status", F.col("addresses").cast("bigint"))


def _cell(lat: Column, lon: Column) -> tuple[Column, Column]:
    return F.floor(lat / F.lit(BOX_DLAT)).cast("bigint"), F.floor(lon / F.lit(BOX_DLON)).cast("bigint")


def neighbourhood(points: DataFrame, sales: DataFrame, key: str, lat: str = "latitude",
                  lon: str = "longitude") -> DataFrame:
    """Per point, statistics of sales strictly inside the box of +-0.005 lat, +-0.01 lon.

    Sales are first collapsed by exact coordinates (many sales share a
    building), then bucketed into box-sized grid cells. Each point is copied to
    its 3 x 3 neighbouring cells, so the join is an equi-join on the cell with
    a residual box predicate instead of a nested loop over all pairs.
    """
    rooms = F.col("nombre_pieces_principales")
    sales_at = sales.groupBy(F.col("latitude").alias("_slat"), F.col("longitude").alias("_slon")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("valeur_fonciere").alias("_price"),
        F.sum("surface").alias("_surface"),
        *[F.count_if(rooms == k).alias(f"_r{k}") for k in range(1, 8)],
    )
    scl, scn = _cell(F.col("_slat"), F.col("_slon"))
    sales_cells = sales_at.withColumn("_cl", scl).withColumn("_cn", scn)
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    probes = points.select(key, F.col(lat).alias("_plat"), F.col(lon).alias("_plon"),
                           F.explode(offsets).alias("_o")).select(
        key, "_plat", "_plon", (pcl_expr("_plat") + F.col("_o.a")).alias("_cl"),
        (pcn_expr("_plon") + F.col("_o.b")).alias("_cn"))
    near = probes.join(sales_cells, ["_cl", "_cn"], "inner").where(
        (F.abs(F.col("_slat") - F.col("_plat")) < BOX_DLAT) & (F.abs(F.col("_slon") - F.col("_plon")) < BOX_DLON))
    agg = near.groupBy(key).agg(
        F.sum("_n").alias("n_sales"), F.sum("_price").alias("_price"), F.sum("_surface").alias("_surface"),
        *[F.sum(f"_r{k}").alias(f"rooms_{k}") for k in range(1, 8)])
    out = points.select(key).join(agg, key, "left")
    n = F.coalesce(F.col("n_sales"), F.lit(0))
    mean_price = F.when(n > 0, F.col("_price") / n)
    mean_surface = F.when(n > 0, F.col("_surface") / n)
    return out.select(
        key, n.cast("bigint").alias("n_sales"), mean_price.alias("mean_price"), mean_surface.alias("mean_surface"),
        F.try_divide(mean_price, mean_surface).alias("price_per_m2"),
        *[F.coalesce(F.col(f"rooms_{k}"), F.lit(0)).cast("bigint").alias(f"rooms_{k}") for k in range(1, 8)])


def pcl_expr(col: str) -> Column:
    return F.floor(F.col(col) / F.lit(BOX_DLAT)).cast("bigint")


def pcn_expr(col: str) -> Column:
    return F.floor(F.col(col) / F.lit(BOX_DLON)).cast("bigint")


def neighbourhood_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each geocoded address, the flat sales in its box: counts, means, price per m2, rooms."""
    gaz = parsed_gazetteer(load_gazetteer(spark, data_dir))
    subjects = gaz.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    sales = property_dataset(spark, data_dir)
    return neighbourhood(subjects, sales, "adresse")


TABLE_SHAPE_SQL = """
SELECT CAST(column_index AS INTEGER) AS position, column_name AS column,
       CASE WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'BIGINT' THEN 'bigint'
            WHEN data_type = 'DOUBLE' THEN 'double' WHEN data_type = 'INTEGER' THEN 'int' ELSE lower(data_type) END
         AS type,
       (SELECT CAST(count(*) AS BIGINT) FROM register) AS rows,
       CAST((SELECT count(*) FROM duckdb_columns() WHERE table_name = 'register') AS INTEGER) AS columns
FROM (SELECT column_index - 1 AS column_index, column_name, data_type FROM duckdb_columns()
      WHERE table_name = 'register')
"""

REGISTER_VALUE_COUNTS_SQL = """
SELECT nature_mutation, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM register GROUP BY nature_mutation
"""

_ADDRESS_SQL = ("CASE WHEN no_voie IS NULL OR type_de_voie IS NULL OR voie IS NULL OR code_postal IS NULL "
                "THEN NULL ELSE no_voie || ' ' || type_de_voie || ' ' || voie || ' ' || code_postal "
                "|| ' PARIS FRANCE' END")


def _num(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN 0.0 ELSE TRY_CAST(replace(trim({c}), ',', '.') AS DOUBLE) END"


PROPERTY_DATASET_SQL = f"""
WITH s AS (
  SELECT nature_mutation, {_num('valeur_fonciere')} AS valeur_fonciere, type_local,
         CASE WHEN nombre_pieces_principales IS NULL THEN 0
              ELSE TRY_CAST(trim(nombre_pieces_principales) AS INTEGER) END AS nombre_pieces_principales,
         {" + ".join(_num(c) for c in CARREZ)} AS carrez, {_num('surface_reelle_bati')} AS bati,
         {_ADDRESS_SQL} AS adresse
  FROM register
  WHERE code_departement = '75' AND type_local = 'Appartement'
    AND nature_mutation IN ('Vente', 'Vente en l''état futur d''achèvement')),
d AS (SELECT DISTINCT nature_mutation, valeur_fonciere, type_local, nombre_pieces_principales,
             CASE WHEN carrez = 0 THEN bati ELSE carrez END AS surface, adresse FROM s),
g AS (SELECT adresse, TRY_CAST(trim(latitude) AS DOUBLE) AS latitude,
             TRY_CAST(trim(longitude) AS DOUBLE) AS longitude FROM gazetteer)
SELECT d.nature_mutation, d.valeur_fonciere, d.type_local, d.nombre_pieces_principales, d.surface, d.adresse,
       g.latitude, g.longitude
FROM d JOIN g ON d.adresse = g.adresse
WHERE d.nombre_pieces_principales > 0 AND d.nombre_pieces_principales < 8 AND d.surface < 260
  AND g.latitude IS NOT NULL AND g.longitude IS NOT NULL
"""

ADDRESS_ENRICHMENT_SQL = f"""
WITH a AS (SELECT {_ADDRESS_SQL} AS adresse FROM register WHERE code_departement = '75'),
u AS (SELECT adresse, count(*) AS uses FROM a WHERE adresse IS NOT NULL GROUP BY adresse),
g AS (SELECT adresse, TRY_CAST(trim(latitude) AS DOUBLE) AS latitude,
             TRY_CAST(trim(longitude) AS DOUBLE) AS longitude, TRUE AS matched FROM gazetteer)
SELECT u.adresse, CAST(u.uses AS BIGINT) AS uses,
       CASE WHEN g.matched IS NULL THEN 'missing'
            WHEN g.latitude IS NOT NULL AND g.longitude IS NOT NULL THEN 'resolved' ELSE 'unresolved' END AS status,
       CASE WHEN g.latitude IS NOT NULL AND g.longitude IS NOT NULL THEN g.latitude END AS latitude,
       CASE WHEN g.latitude IS NOT NULL AND g.longitude IS NOT NULL THEN g.longitude END AS longitude
FROM u LEFT JOIN g ON u.adresse = g.adresse
"""

NEIGHBOURHOOD_STATS_SQL = f"""
WITH sales AS ({PROPERTY_DATASET_SQL}),
p AS (SELECT adresse, TRY_CAST(trim(latitude) AS DOUBLE) AS lat, TRY_CAST(trim(longitude) AS DOUBLE) AS lon
      FROM gazetteer),
p2 AS (SELECT * FROM p WHERE lat IS NOT NULL AND lon IS NOT NULL),
j AS (SELECT p2.adresse, s.valeur_fonciere, s.surface, s.nombre_pieces_principales AS r
      FROM p2 LEFT JOIN sales s ON abs(s.latitude - p2.lat) < {BOX_DLAT} AND abs(s.longitude - p2.lon) < {BOX_DLON})
SELECT adresse, CAST(count(r) AS BIGINT) AS n_sales, avg(valeur_fonciere) AS mean_price, avg(surface) AS mean_surface,
       avg(valeur_fonciere) / avg(surface) AS price_per_m2,
""" + ",\n".join(f"       CAST(count(*) FILTER (WHERE r = {k}) AS BIGINT) AS rooms_{k}" for k in range(1, 8)) + """
FROM j GROUP BY adresse
"""


def _null_profile_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column, CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS nulls, "
        f"CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) END AS null_pct, "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL) > 0 AS any_null FROM {table}" for c in columns)


REGISTER_COLUMNS = [
    "no_disposition", "date_mutation", "nature_mutation", "valeur_fonciere", "no_voie", "btq", "type_de_voie",
    "code_voie", "voie", "code_postal", "commune", "code_departement", "code_commune", "section", "no_plan",
    *CARREZ, "nombre_de_lots", "code_type_local", "type_local", "surface_reelle_bati",
    "nombre_pieces_principales", "nature_culture", "surface_terrain",
]

NULL_PROFILE_SQL = _null_profile_sql("register", REGISTER_COLUMNS)

DISTINCT_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct, "
    f"coalesce(list_sort(list(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL)), []) AS values FROM register"
    for c in REVIEW_COLUMNS)

ADDRESS_STATUS_COUNTS_SQL = f"""
SELECT status, CAST(count(*) AS BIGINT) AS addresses FROM ({ADDRESS_ENRICHMENT_SQL}) GROUP BY status
"""
