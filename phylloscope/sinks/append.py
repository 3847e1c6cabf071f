"""Append a delivery of lineage rows to a store in use, with its keys and references enforced.

Keys and parents are looked up among the stored rows as well as the delivered
ones.  Only the key columns of the store are read, each once, and joins drop stored
keys that no delivered row names.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phylloscope import schemas
from phylloscope.session import materialize
from phylloscope.sinks.exports import is_written
from phylloscope.sinks.lineage import by_run, ensure_tables, read_store, store_path
from phylloscope.sinks.run_files import add_runs
from phylloscope.sources.tables import conform

# Parents of each table's rows, in an order in which parents come first.
PARENTS = {
    "runs": (),
    "files": (("runs", "run_id"),),
    "errors": (("runs", "run_id"),),
    "predictions": (("runs", "run_id"), ("files", "file_id")),
    "review_flags": (("runs", "run_id"), ("files", "file_id")),
}
REFUSED = "refused_rows"
ADDED, REPEATED = "added", "repeated"


def _judge(rows: DataFrame, name: str, stored: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` with ``_fate``: added, repeated, or the reason why a row is refused."""
    pk = schemas.PRIMARY_KEYS[name]
    keys = rows.select(pk).distinct()
    known = stored.join(keys, pk, "left_semi").withColumn("_stored", F.lit(True))
    # Repeated rows are gone, so a key on two rows here stands for rows that differ.
    shared = rows.groupBy(pk).count().where("count > 1").select(pk, F.lit(True).alias("_shared"))
    judged = rows.join(known, pk, "left").join(shared, pk, "left")
    fate = F.when(F.col(pk).isNull(), f"null_key:{pk}").when(F.col("_stored"), REPEATED).when(
        F.col("_shared"), f"conflicting_key:{pk}")
    for parent, column in PARENTS[name]:
        found = parents[parent].withColumn(f"_{parent}", F.lit(True))
        judged = judged.join(found, column, "left")
        fate = fate.when(F.col(f"_{parent}").isNull(), f"missing_parent:{column}")
    return judged.select(*rows.columns, fate.otherwise(ADDED).alias("_fate"))


def append_rows(spark: SparkSession, delivery: Mapping[str, DataFrame], store: str) -> DataFrame:
    """Add the new rows of ``delivery`` to ``store`` and count what became of all rows.

    Exact repeats within the delivery count once.  A row whose key is stored
    already is repeated and changes nothing.  A row is refused if its key is NULL or
    shared with a row that differs, or if a parent is neither stored nor added
    itself; so the children of a refused row are refused too.  Refused rows are
    kept with the reason in the table ``refused_rows`` of the store.

    Stored files are never rewritten.  Rows of a run are written before its ``runs`` row; after an
    interruption the same delivery adds what is missing.  Returns ``table_name``, ``run_id``,
    ``rows_added``, ``rows_repeated`` and ``rows_refused``.
    """
    ensure_tables(spark, store)
    # Opening a run's small files is what takes time, so each table's keys are read once.
    stored = {name: materialize(read_store(spark, store, name).select(schemas.PRIMARY_KEYS[name]).distinct())
              for name in PARENTS}
    judged: dict[str, DataFrame] = {}
    parents: dict[str, DataFrame] = {}
    for name in PARENTS:
        rows = conform(delivery[name], name).distinct()
        judged[name] = materialize(_judge(rows, name, stored[name], parents))
        if name in ("runs", "files"):
            pk = schemas.PRIMARY_KEYS[name]
            parents[name] = stored[name].union(
                judged[name].where(F.col("_fate") == ADDED).select(pk)).where(F.col(pk).isNotNull()).distinct()
    # All rows are judged before the first is written.
    _keep_refused(spark, judged, store)
    for name in schemas.WRITE_ORDER:
        new = judged[name].where(F.col("_fate") == ADDED).drop("_fate")
        if not new.isEmpty():
            add_runs(by_run(new), store_path(store, name))
    fates = None
    for name, rows in judged.items():
        part = rows.select(F.lit(name).alias("table_name"), "run_id", "_fate")
        fates = part if fates is None else fates.union(part)
    return fates.groupBy("table_name", "run_id").agg(
        F.count_if(F.col("_fate") == ADDED).alias("rows_added"),
        F.count_if(F.col("_fate") == REPEATED).alias("rows_repeated"),
        F.count_if(~F.col("_fate").isin(ADDED, REPEATED)).alias("rows_refused"))


def _keep_refused(spark: SparkSession, judged: Mapping[str, DataFrame], store: str) -> None:
    """Add refused rows to the store's table of them, each once."""
    refused = None
    for name, rows in judged.items():
        part = rows.where(~F.col("_fate").isin(ADDED, REPEATED)).select(
            F.lit(name).alias("table_name"), F.col("_fate").alias("reason"),
            F.to_json(F.struct(*[c for c in rows.columns if c != "_fate"])).alias("row_json"))
        refused = part if refused is None else refused.union(part)
    path = store_path(store, REFUSED)
    if is_written(spark, path):
        known = spark.read.schema(refused.schema).parquet(path)
        refused = refused.join(known, refused.columns, "left_anti")
    refused.write.mode("append").parquet(path)
