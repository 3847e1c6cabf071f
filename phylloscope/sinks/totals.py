"""Stored prediction totals that follow a store whose runs are added, repeated and purged.

Every update is a folder of its own with the totals of the runs it names, so nothing
that is stored gets replaced, and an interrupted update leaves no trace for
readers.  For each run the last update counts.  Each ``WHOLE``-th update holds the totals of
all runs, so that readers need only the folders from there on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phylloscope.operators.totals import run_totals
from phylloscope.session import materialize

SCHEMA = ("run_id string, prediction_date date, predicted_class string, model_version string, "
          "prediction_count long, low_confidence_count long, confidence_count long, confidence_sum double")
WHOLE = 32


def finished_updates(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the updates that were written to their end, in ascending order."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/update=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(one.getPath().getParent().getName().partition("=")[2]) for one in found or [])


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """The present totals: one row for each run, day, class and model version that has predictions."""
    updates = finished_updates(spark, path)
    if not updates:
        return spark.createDataFrame([], SCHEMA)
    first = max((n for n in updates if n % WHOLE == 0), default=0)
    rows = spark.read.schema(f"{SCHEMA}, update int").option("basePath", path).parquet(
        *[f"{path}/update={n}" for n in updates if n >= first])
    last = F.max("update").over(Window.partitionBy("run_id"))
    return rows.withColumn("_last", last).where("update = _last AND prediction_count > 0").drop("update", "_last")


def update_totals(predictions: DataFrame, runs: DataFrame, path: str) -> None:
    """Bring the totals of ``runs`` (a column ``run_id``, NULL included) in line with ``predictions``.

    Of a table that is partitioned by run, only the partitions of these runs are read.  Runs
    without predictions lose their totals.  Repeating an update changes nothing.
    """
    spark = predictions.sparkSession
    changed = materialize(runs.select("run_id").distinct())
    # The comparison leaves out NULL and lets Spark skip the partitions of other runs.
    rows = predictions.join(changed.where("run_id >= ''"), "run_id", "left_semi")
    if not changed.where("run_id IS NULL").isEmpty():
        rows = rows.unionByName(predictions.where("run_id IS NULL"))
    # A row without predictions marks each run, so that earlier totals no longer count.
    marks = changed.select("run_id", F.lit(0).cast("long").alias("prediction_count"))
    new = run_totals(rows).unionByName(marks, allowMissingColumns=True)
    number = max(finished_updates(spark, path), default=0) + 1
    if number % WHOLE == 0:
        before = read_totals(spark, path)
        same = before["run_id"].eqNullSafe(changed["run_id"])
        new = new.unionByName(before.join(changed, same, "left_anti"))
    new.write.mode("overwrite").parquet(f"{path}/update={number}")
