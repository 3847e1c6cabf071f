"""Store jobs: integrity checks, conformed writes, purges and SQL over the lineage tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


from phylloscope.operators import integrity as G

from phylloscope.session import configure, fresh_dir
from phylloscope.sinks import lineage as store_sink
from phylloscope.sources.tables import read_lineage


def check_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return G.check_integrity(read_lineage(spark, tables_dir))


def write_lineage(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Conform and check the five tables and write them to a store partitioned by run."""
    configure(spark)
    target = store or f"{fresh_dir(spark, 'lineage_store')}/store"
    return store_sink.write_lineage(spark, read_lineage(spark, tables_dir), target)


def purge_runs(spark: SparkSession, tables_dir: str, run_ids: list[str] | None = None,
               store: str | None = None) -> DataFrame:
    """Remove runs (by default the unfinished ones) with their dependents; publish the survivors.

    The surviving tables are written as a new store version in which the
    purged runs have no partitions.  Returns kept and removed row counts.
    """
    configure(spark)
    tables = read_lineage(spark, tables_dir)
    chosen = None
    if run_ids is not None:
        chosen = spark.createDataFrame([(r,) for r in run_ids], "run_id string")
    survivors, summary = G.purge_runs(tables, chosen)
    target = store or f"{fresh_dir(spark, 'purged_store')}/store"
    store_sink.write_store(spark, target, survivors)
    return summary


# The statement the lineage SQL job runs by default: predictions and low-confidence
# predictions per run for runs started on or after a bound parameter.
DEFAULT_LINEAGE_SQL = """
SELECT r.run_id, r.started_at, COUNT(p.prediction_id) AS predictions,
       COUNT_IF(p.is_low_confidence) AS low_confidence
FROM runs r LEFT JOIN predictions p ON p.run_id = r.run_id
WHERE r.started_at >= :since
GROUP BY r.run_id, r.started_at
"""


def run_lineage_sql(spark: SparkSession, tables: Mapping[str, DataFrame], query: str,
                    args: Mapping[str, Any] | list[Any] | None = None) -> DataFrame:
    """Run a parameterised SQL statement (Spark SQL dialect) over the lineage tables.

    The tables are exposed as temporary views under their names; parameters
    are bound with ``spark.sql(query, args=...)``, never spliced into text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args)


def lineage_sql(spark: SparkSession, tables_dir: str, query: str = DEFAULT_LINEAGE_SQL,
                args: Mapping[str, Any] | list[Any] | None = None) -> DataFrame:
    configure(spark)
    bound = args if args is not None else {
        "since": dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)}
    return run_lineage_sql(spark, read_lineage(spark, tables_dir), query, bound)


