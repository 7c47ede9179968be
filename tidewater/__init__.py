"""tidewater: PySpark jobs for tabular data-science work at scale.

The package turns raw tables into profiles, cleaned feature tables, fitted
models, clusters and scored predictions, all as Spark DataFrame plans.

Layout:

* ``sources``   readers and writers (Parquet tables, CSV, workbooks, zip archives,
  stored HTML and JSON responses, catalog tables).
* ``functions`` column expressions (number parsing, dates, seeded hashes, text).
* ``operators`` reusable DataFrame operators (profiling, splits, encoders,
  metrics, clustering, spatial joins).
* ``plans``     the named jobs, each a function ``(spark, data_dir) -> DataFrame``.
* ``streaming`` Structured Streaming versions of jobs that must keep up with
  arriving data.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
