"""Monitoring views: review backlog age, weekly class drift and files scored more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Age buckets of pending flags, in days since the flag was created: (label, lower bound).
AGE_BUCKETS = (("under_1d", 0), ("1d_to_7d", 1), ("7d_to_30d", 7), ("over_30d", 30))


def review_backlog_age(review_flags: DataFrame) -> DataFrame:
    """Pending flags per run and age bucket, aged against the newest time in the flag table.

    The as-of time is the latest ``created_at`` or ``reviewed_at`` of any
    flag, so the answer depends only on the table.  Flags without a creation
    time form the bucket ``unknown``.
    """
    # A single scalar, computed by a global aggregate and used as a literal.
    as_of = review_flags.agg(F.greatest(F.max("created_at"), F.max("reviewed_at")).alias("_as_of"))
    pending = review_flags.where(F.col("status") == "pending")
    aged = pending.withColumn("_as_of", F.lit(as_of.first()["_as_of"]).cast("timestamp"))
    days = (F.unix_micros(F.col("_as_of")) - F.unix_micros(F.col("created_at"))) / F.lit(
        86_400_000_000.0)
    bucket = F.when(F.col("created_at").isNull(), F.lit("unknown"))
    for label, low in reversed(AGE_BUCKETS):
        bucket = bucket.when(days >= low, F.lit(label))
    bucket = bucket.otherwise(F.lit(AGE_BUCKETS[0][0]))
    return (aged.groupBy("run_id", bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("pending_flags"),
                 F.min("created_at").alias("oldest_created_at")))


def class_drift_weekly(predictions: DataFrame) -> DataFrame:
    """Weekly share of each class per model version, next to the previous week's share.

    Weeks start on Monday (UTC).  A class that was not predicted in the week
    before has no previous share.  Repeated prediction rows count once.  The
    window runs over weekly totals, one row per version, class and week.
    """
    weekly = (predictions.where(F.col("processed_at").isNotNull())
              .dropDuplicates(["prediction_id"])
              .groupBy("model_version", F.to_date(F.date_trunc("week", "processed_at"))
                       .alias("week"), "predicted_class")
              .agg(F.count(F.lit(1)).alias("predictions")))
    totals = Window.partitionBy("model_version", "week")
    shares = weekly.withColumn("share", F.col("predictions") / F.sum("predictions").over(totals))
    previous = Window.partitionBy("model_version", "predicted_class").orderBy("week")
    week_before = F.lag("week").over(previous) == F.date_sub("week", 7)
    return (shares.withColumn("previous_share", F.when(week_before, F.lag("share").over(previous)))
            .withColumn("share_change", F.col("share") - F.col("previous_share"))
            .select("model_version", "week", "predicted_class", "predictions", "share",
                    "previous_share", "share_change"))


def file_rescore_gaps(predictions: DataFrame) -> DataFrame:
    """Files with two or more distinct predictions: how many, over what span, and whether the class changed."""
    per_prediction = predictions.dropDuplicates(["prediction_id"])
    return (per_prediction.groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("predictions"),
                 F.min("processed_at").alias("first_processed_at"),
                 F.max("processed_at").alias("last_processed_at"),
                 F.count_distinct("predicted_class").alias("_classes"),
                 F.count_if(F.col("predicted_class").isNull()).alias("_null_classes"))
            .where(F.col("predictions") > 1)
            .select("file_id", "predictions", "first_processed_at", "last_processed_at",
                    ((F.unix_micros("last_processed_at") - F.unix_micros("first_processed_at"))
                     / F.lit(3_600_000_000.0)).alias("hours_between"),
                    ((F.col("_classes") + F.when(F.col("_null_classes") > 0, 1).otherwise(0))
                     > 1).alias("class_changed")))


def inbox_backlog(candidates: DataFrame, files: DataFrame) -> DataFrame:
    """Supported inbox files not yet recorded in ``files`` (by path), per inbox directory.

    An anti join on the path, then one aggregate per directory: the number
    of waiting files, their bytes and the oldest modification time.
    """
    recorded = files.select(F.col("original_path").alias("path")).where(F.col("path").isNotNull())
    waiting = candidates.join(recorded, "path", "left_anti")
    return (waiting.groupBy("inbox_dir")
            .agg(F.count(F.lit(1)).alias("waiting_files"),
                 F.sum("size_bytes").alias("waiting_bytes"),
                 F.min("modified_at").alias("oldest_modified_at")))


def daily_run_activity(runs: DataFrame) -> DataFrame:
    """Per UTC day of run start: runs started, files they recorded, open runs and mean duration.

    Duration is in seconds over finished runs only; NULL when none finished.
    """
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return (runs.where(F.col("started_at").isNotNull())
            .groupBy(F.to_date("started_at").alias("run_date"))
            .agg(F.count(F.lit(1)).alias("runs_started"),
                 F.coalesce(F.sum("total_files"), F.lit(0)).cast("long").alias("files_recorded"),
                 F.count_if(F.col("finished_at").isNull()).alias("open_runs"),
                 F.avg(seconds).alias("mean_duration_seconds")))
