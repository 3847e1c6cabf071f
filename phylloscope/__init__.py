"""Image triage and prediction analytics on Apache Spark.

The library finds inbox image files, validates their headers, classifies
them with a deterministic rule-and-hash stub or a supplied model, records
runs, files, predictions, errors and review flags as partitioned Parquet
tables, and answers the analytics and review questions asked of those
tables.  Every operator is a plain ``DataFrame -> DataFrame`` function so
that Catalyst can optimise whole plans.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
