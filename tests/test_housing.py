from __future__ import annotations

import pytest

from tests.conftest import compare_with_sql
from tidewater.plans import housing as P

CASES = [
    ("table_shape", "TABLE_SHAPE_SQL"),
    ("null_profile", "NULL_PROFILE_SQL"),
    ("distinct_values", "DISTINCT_VALUES_SQL"),
    ("register_value_counts", "REGISTER_VALUE_COUNTS_SQL"),
    ("property_dataset", "PROPERTY_DATASET_SQL"),
    ("address_enrichment", "ADDRESS_ENRICHMENT_SQL"),
    ("address_status_counts", "ADDRESS_STATUS_COUNTS_SQL"),
    ("neighbourhood_stats", "NEIGHBOURHOOD_STATS_SQL"),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
@pytest.mark.parametrize("job,sql", CASES)
def test_property_jobs_match_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    compare_with_sql(getattr(P, job)(spark, d), d, getattr(P, sql), rel=1e-9)


def test_neighbourhood_box_is_strict(spark):
    points = spark.createDataFrame([("a", 48.85, 2.35)], "adresse string, latitude double, longitude double")
    sales = spark.createDataFrame(
        [(48.85 + 0.0049, 2.35, 100.0, 10.0, 1), (48.85, 2.35 - 0.0099, 300.0, 30.0, 7),
         (48.85 + 0.0051, 2.35, 1e6, 1.0, 2), (48.85, 2.3601, 1e6, 1.0, 3)],
        "latitude double, longitude double, valeur_fonciere double, surface double, nombre_pieces_principales int")
    r = P.neighbourhood(points, sales, "adresse").collect()[0]
    assert r.n_sales == 2 and r.mean_price == 200.0 and r.mean_surface == 20.0 and r.price_per_m2 == 10.0
    assert r.rooms_1 == 1 and r.rooms_7 == 1 and r.rooms_2 == 0


def test_empty_neighbourhood(spark):
    points = spark.createDataFrame([("a", 10.0, 10.0)], "adresse string, latitude double, longitude double")
    sales = spark.createDataFrame([(48.85, 2.35, 1.0, 1.0, 1)],
                                  "latitude double, longitude double, valeur_fonciere double, surface double, "
                                  "nombre_pieces_principales int")
    r = P.neighbourhood(points, sales, "adresse").collect()[0]
    assert r.n_sales == 0 and r.mean_price is None and r.price_per_m2 is None and r.rooms_3 == 0


def test_dataset_steps_end_with_the_table(spark, small_dir):
    steps = P.property_dataset_steps(spark, small_dir).collect()
    assert [r.step for r in steps] == list(range(1, 10))
    rows = [r.rows for r in steps]
    assert all(rows[i] >= rows[i + 1] for i in range(len(rows) - 1) if steps[i + 1].name != "address")
    assert rows[-1] == P.property_dataset(spark, small_dir).count()
