"""Read lineage tables and raw inputs with their declared schemas.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
A lineage *store* written by :mod:`phylloscope.sinks.lineage` holds one folder
per table, partitioned by ``run_id``.  Both are read with explicit schemas, so
no inference pass runs and columns keep their declared types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phylloscope import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a table folder, with its declared schema."""
    return spark.read.schema(schemas.ALL_TABLES[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in names}


def read_lineage(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five lineage tables of a table folder."""
    return read_tables(spark, tables_dir, *schemas.LINEAGE)


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table folder's table read as a file stream with its declared schema.

    File streams list a directory, so the table's files are picked out of the
    folder by name: ``<table>.parquet`` and files appended later as
    ``<table>-<anything>.parquet``, each taken in once as it arrives.  If
    ``<table>.parquet`` is itself a folder of part files, that folder is streamed.
    """
    reader = spark.readStream.schema(schemas.ALL_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if filesystem.exists(path) and filesystem.getFileStatus(path).isDirectory():
        return reader.parquet(table_path(tables_dir, name))
    return (reader.option("pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}")
            .parquet(tables_dir))


def run_filter(df: DataFrame, run_id: str | None) -> DataFrame:
    """Restrict a lineage table to one run, compared exactly; ``None`` keeps all runs.

    On a store partitioned by ``run_id`` the equality prunes partitions; on a
    plain Parquet file it is pushed into the scan as a row-group filter.
    """
    if run_id is None:
        return df
    return df.where(F.col("run_id") == F.lit(run_id))


def latest_run(runs: DataFrame) -> DataFrame:
    """The most recently started run: ``started_at`` descending, NULLs last, then ``run_id`` descending.

    Planned as a top-1 (``TakeOrderedAndProject``): each task keeps its best
    row and only those rows meet, so no full sort of ``runs`` happens.
    """
    return runs.orderBy(F.col("started_at").desc_nulls_last(), F.col("run_id").desc()).limit(1)


def latest_run_id(runs: DataFrame) -> DataFrame:
    """One row holding the id of the most recently started run; no rows if there are no runs."""
    return latest_run(runs).select("run_id")


def scan_run(predictions: DataFrame, run_id: str | None = None) -> DataFrame:
    """The predictions of one run, by its exact id, or of all runs; exact repeats are kept."""
    return run_filter(predictions, run_id)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast and order a frame's columns to a table's declared schema; missing columns become NULL."""
    schema = schemas.ALL_TABLES[name]
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
