"""Everything that happened to each file, as one timeline over all runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# In the order in which events of the same moment are listed.
EVENTS = ("discovered", "predicted", "error", "flagged", "reviewed")


def file_audit_trail(files: DataFrame, predictions: DataFrame, errors: DataFrame,
                     review_flags: DataFrame) -> DataFrame:
    """One row per event of a file, numbered in order of time; events without a time come last.

    Errors carry no file id: one belongs to every file of its run with exactly
    its file name.  An error without such a file has neither file nor position.
    Repeated table rows count once.
    """
    def events(rows: DataFrame, event: str, at: str, detail: str, source: str) -> DataFrame:
        return rows.select("file_id", F.lit(event).alias("event"), F.col(at).alias("event_at"), "run_id",
                           F.col(source).alias("source_id"), F.col(detail).alias("detail"))

    names = files.select("run_id", "filename", "file_id").distinct()
    flags = review_flags.distinct()
    found = reduce(DataFrame.unionByName, [
        events(files.distinct(), "discovered", "discovered_at", "original_path", "file_id"),
        events(predictions.distinct(), "predicted", "processed_at", "predicted_class", "prediction_id"),
        events(errors.distinct().join(names, ["run_id", "filename"], "left"),
               "error", "created_at", "error_message", "error_id"),
        events(flags, "flagged", "created_at", "reason", "review_id"),
        events(flags.where(F.col("reviewed_at").isNotNull()),
               "reviewed", "reviewed_at", "human_label", "review_id")])
    # Events without a file are not numbered; their own ids keep them from meeting in one task.
    unknown = F.col("file_id").isNull()
    order = F.array_position(F.array(*map(F.lit, EVENTS)), F.col("event"))
    place = F.row_number().over(
        Window.partitionBy("file_id", F.when(unknown, F.col("source_id")))
        .orderBy(F.col("event_at").asc_nulls_last(), order, "source_id"))
    return found.select("file_id", F.when(~unknown, place).cast("long").alias("position"), "event",
                        "event_at", "run_id", "source_id", "detail")
