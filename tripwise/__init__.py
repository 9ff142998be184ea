"""Ride-hailing operations analytics on Spark.

Every report is a plain function from DataFrames to a DataFrame, built only from
Spark's own operators, so the same code runs on a laptop sample or a cluster.

Subpackages:

- ``sources``: table schemas, Parquet and CSV readers, landing-file validation.
- ``functions``: Column expressions shared by the reports (exact rounding,
  month keys, labels, text formats).
- ``operators``: reusable table operators (top and bottom, share of total,
  latest row per key, hot-key-safe joins, exact medians).
- ``plans``: the reports and derived tables themselves.
- ``streaming``: Structured Streaming jobs over arriving trips and landing files.
- ``jobs``: one ``(spark, tables_dir)`` entry point per report.
"""

__version__ = "0.1.0"
