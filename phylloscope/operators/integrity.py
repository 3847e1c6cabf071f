"""Key and foreign-key checks over the lineage tables, and cascading purges of runs.

Parquet tables enforce no keys, so the constraints of the store are checked
as data: every violation is a row.  Checks are aggregates and anti joins, so
they scale with the tables and never pull rows to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phylloscope.schemas import PRIMARY_KEYS

# Columns that must not be NULL besides the primary key, per table.
REQUIRED = {
    "runs": (),
    "files": ("run_id",),
    "predictions": ("run_id", "file_id"),
    "errors": ("run_id",),
    "review_flags": ("run_id", "file_id"),
}

# Foreign keys: (table, column) -> (parent table, parent column).
FOREIGN_KEYS = (
    ("files", "run_id", "runs", "run_id"),
    ("predictions", "run_id", "runs", "run_id"),
    ("predictions", "file_id", "files", "file_id"),
    ("errors", "run_id", "runs", "run_id"),
    ("review_flags", "run_id", "runs", "run_id"),
    ("review_flags", "file_id", "files", "file_id"),
)

VIOLATION_COLUMNS = ("table_name", "violation", "key_value", "detail", "row_count")


def _violations(rows: DataFrame, table: str, violation: str, detail) -> DataFrame:
    pk = PRIMARY_KEYS[table]
    return (rows.groupBy(F.col(pk).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), F.lit(violation).alias("violation"),
                    "key_value", F.lit(detail).alias("detail"), "row_count"))


def duplicate_keys(df: DataFrame, table: str) -> DataFrame:
    """Key values on two or more rows: 'identical' when all those rows are equal, else 'conflicting'.

    Repeated keys are found first with a hash count on the key alone; whole
    rows are compared (``min`` against ``max`` of the row struct) only for
    the rows of those keys, so the full table is never sorted.
    """
    pk = PRIMARY_KEYS[table]
    keyed = df.where(F.col(pk).isNotNull())
    repeated = (keyed.groupBy(pk).agg(F.count(F.lit(1)).alias("row_count"))
                .where(F.col("row_count") > 1))
    whole = F.struct(*[F.col(c) for c in df.columns])
    compared = (keyed.join(repeated.select(pk), pk, "left_semi")
                .groupBy(pk).agg(F.min(whole).alias("_lo"), F.max(whole).alias("_hi")))
    grouped = repeated.join(compared, pk)
    return grouped.select(
        F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("violation"),
        F.col(pk).cast("string").alias("key_value"),
        F.when(F.col("_lo").eqNullSafe(F.col("_hi")), F.lit("identical"))
        .otherwise(F.lit("conflicting")).alias("detail"),
        "row_count")


def null_keys(df: DataFrame, table: str) -> DataFrame:
    """NULL key and required columns, from one pass over the table."""
    pk = PRIMARY_KEYS[table]
    columns = (pk, *REQUIRED[table])
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
                       lambda x: x.isNotNull())
    rows = (df.where(F.exists(F.array(*[F.col(c).isNull() for c in columns]), lambda x: x))
            .select(F.col(pk).cast("string").alias("key_value"),
                    F.explode(missing).alias("detail")))
    return (rows.groupBy("key_value", "detail").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), F.lit("null_key").alias("violation"),
                    "key_value", "detail", "row_count"))


def missing_parents(tables: Mapping[str, DataFrame], table: str) -> Iterable[DataFrame]:
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child != table:
            continue
        # An anti join never repeats left rows, so parent keys need no de-duplication.
        keys = tables[parent].select(F.col(parent_column).alias(column)).where(
            F.col(column).isNotNull())
        orphans = (tables[child].where(F.col(column).isNotNull())
                   .join(keys, column, "left_anti"))
        yield _violations(orphans, child, "missing_parent", column)


def check_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Primary-key, not-null and foreign-key violations of the five lineage tables, one row per group."""
    parts: list[DataFrame] = []
    for table in PRIMARY_KEYS:
        df = tables[table]
        parts.append(duplicate_keys(df, table))
        parts.append(null_keys(df, table))
        parts.extend(missing_parents(tables, table))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*VIOLATION_COLUMNS)


def purge_runs(tables: Mapping[str, DataFrame], run_ids: DataFrame | None = None
               ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove runs and everything that depends on them; returns surviving tables and a count table.

    ``run_ids`` is a one-column frame of ids; by default every run that
    never finished.  Files of removed runs take their predictions and flags
    with them, whatever run those name.  Orphans elsewhere and exact repeats
    are kept.
    """
    runs = tables["runs"]
    if run_ids is None:
        run_ids = runs.where(F.col("finished_at").isNull()).select("run_id")
    doomed = run_ids.select("run_id").where(F.col("run_id").isNotNull()).distinct()
    kept: dict[str, DataFrame] = {}
    removed_files = tables["files"].join(doomed, "run_id", "left_semi").select("file_id")
    for name, df in tables.items():
        survivors = df.join(doomed, "run_id", "left_anti")
        if name in ("predictions", "review_flags"):
            survivors = survivors.join(removed_files, "file_id", "left_anti")
        kept[name] = survivors.select(*df.columns)
    counts = None
    for name in PRIMARY_KEYS:
        part = (tables[name].select(F.lit(name).alias("table_name"), F.lit(1).alias("_all"),
                                    F.lit(0).alias("_kept"))
                .unionByName(kept[name].select(F.lit(name).alias("table_name"),
                                               F.lit(0).alias("_all"), F.lit(1).alias("_kept"))))
        counts = part if counts is None else counts.unionByName(part)
    summary = (counts.groupBy("table_name")
               .agg(F.sum("_kept").cast("long").alias("rows_kept"),
                    (F.sum("_all") - F.sum("_kept")).cast("long").alias("rows_removed")))
    return kept, summary
