"""Run-level views: summaries, the latest run, recent runs, report rows and audits.

Child tables are always aggregated by ``run_id`` on their own before they
meet ``runs``, so every join below is one row to one row and no count is
inflated by a fan-out between children.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phylloscope.operators.analytics import is_healthy
from phylloscope.sources.tables import latest_run

RUN_COLUMNS = ("run_id", "started_at", "finished_at", "total_files", "successful_files",
               "failed_files", "avg_confidence", "notes")


def _newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("started_at").desc_nulls_last(), F.col("run_id").desc())


def recent_runs(runs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recently started runs with all stored columns."""
    return _newest_first(runs.select(*RUN_COLUMNS)).limit(n)


def child_counts(files: DataFrame, predictions: DataFrame, errors: DataFrame) -> DataFrame:
    """Per run: distinct files, predictions, errors and low-confidence predictions.

    Predictions are first reduced to one row per (run, prediction id) so
    that both prediction counts come from one shuffle instead of two
    distinct aggregates.
    """
    f = files.groupBy("run_id").agg(F.count_distinct("file_id").alias("files_discovered"))
    per_prediction = (predictions.groupBy("run_id", "prediction_id")
                      .agg(F.bool_or(F.coalesce(F.col("is_low_confidence"), F.lit(False)))
                           .alias("_low")))
    p = (per_prediction.groupBy("run_id")
         .agg(F.count("prediction_id").alias("predictions_generated"),
              F.count_if(F.col("_low") & F.col("prediction_id").isNotNull())
              .alias("low_confidence_predictions")))
    e = errors.groupBy("run_id").agg(F.count_distinct("error_id").alias("errors_logged"))
    return f, p, e


def run_summaries(runs: DataFrame, files: DataFrame, predictions: DataFrame, errors: DataFrame,
                  limit: int | None = None) -> DataFrame:
    """Stored run columns plus distinct counts of each child table, zeros for childless runs."""
    f, p, e = child_counts(files, predictions, errors)
    joined = (runs.select(*RUN_COLUMNS)
              .join(f, "run_id", "left").join(p, "run_id", "left").join(e, "run_id", "left"))
    out = joined.select(*RUN_COLUMNS,
                        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
                            "files_discovered", "predictions_generated", "errors_logged",
                            "low_confidence_predictions")])
    out = _newest_first(out)
    return out.limit(limit) if limit is not None else out


def latest_run_summary(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """The newest run's stored totals with its prediction and low-confidence counts.

    The latest run is one row, so it is broadcast and only that run's
    predictions are aggregated.
    """
    newest = latest_run(runs).select(*RUN_COLUMNS[:-1])
    counts = (predictions.join(F.broadcast(newest.select("run_id")), "run_id", "left_semi")
              .groupBy("run_id")
              .agg(F.count(F.lit(1)).alias("predictions_generated"),
                   F.count_if(F.col("is_low_confidence")).alias("low_confidence_predictions")))
    return (newest.join(F.broadcast(counts), "run_id", "left")
            .select(*RUN_COLUMNS[:-1],
                    F.coalesce("predictions_generated", F.lit(0)).cast("long")
                    .alias("predictions_generated"),
                    F.coalesce("low_confidence_predictions", F.lit(0)).cast("long")
                    .alias("low_confidence_predictions")))


TOP_CLASS_TYPE = "array<struct<predicted_class:string,count:bigint>>"


def run_report_summary(runs: DataFrame, files: DataFrame, predictions: DataFrame,
                       errors: DataFrame, review_flags: DataFrame, top_k: int = 5) -> DataFrame:
    """One report row per run: metadata, counts, top disease classes, confidence and review backlog."""
    f, p, _ = child_counts(files, predictions, errors)
    # One aggregate per (run, class) feeds both the run statistics and the
    # top classes, so predictions are scanned once for the two.
    per_class = (predictions.groupBy("run_id", "predicted_class")
                 .agg(F.count(F.lit(1)).alias("_rows"), F.sum("confidence").alias("_sum"),
                      F.count("confidence").alias("_n"),
                      F.count_if(F.col("is_low_confidence")).alias("_low")))
    stats = (per_class.groupBy("run_id")
             .agg((F.sum("_sum") / F.sum("_n")).alias("_avg"), F.sum("_low").alias("_low"),
                  F.sum("_rows").alias("_rows")))
    errs = errors.groupBy("run_id").agg(F.count(F.lit(1)).alias("errors_logged"))
    pending = (review_flags.where(F.col("status") == "pending")
               .groupBy("run_id").agg(F.count(F.lit(1)).alias("review_queue_count")))
    counts = (per_class.where(F.col("predicted_class").isNotNull()
                              & ~is_healthy(F.col("predicted_class")))
              .select("run_id", "predicted_class", F.col("_rows").alias("count")))
    ranked = Window.partitionBy("run_id").orderBy(F.col("count").desc(),
                                                  F.col("predicted_class").asc())
    top = (counts.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_k)
           .groupBy("run_id")
           .agg(F.sort_array(F.collect_list(F.struct("rank", "predicted_class", "count")))
                .alias("_ranked"))
           .select("run_id", F.transform("_ranked", lambda s: F.struct(
               s["predicted_class"].alias("predicted_class"), s["count"].alias("count")))
               .alias("top_classes")))
    zero = F.lit(0).cast("long")
    base = runs.select(*RUN_COLUMNS)
    joined = (base.join(f, "run_id", "left").join(p, "run_id", "left")
              .join(stats, "run_id", "left").join(errs, "run_id", "left")
              .join(pending, "run_id", "left").join(top, "run_id", "left"))
    return joined.select(
        "run_id", "started_at", "finished_at", "notes",
        F.coalesce("total_files", zero).alias("total_files"),
        F.coalesce("files_discovered", zero).alias("files_discovered"),
        F.coalesce("predictions_generated", zero).alias("predictions_generated"),
        F.coalesce("successful_files", zero).alias("successful_files"),
        F.coalesce("failed_files", zero).alias("failed_files"),
        F.coalesce("errors_logged", zero).alias("errors_logged"),
        F.coalesce("top_classes", F.array().cast(TOP_CLASS_TYPE)).cast(TOP_CLASS_TYPE)
        .alias("top_classes"),
        F.coalesce("_avg", F.lit(0.0)).alias("average_confidence"),
        F.coalesce(F.try_divide(F.col("_low").cast("double"), F.col("_rows").cast("double")),
                   F.lit(0.0)).alias("low_confidence_rate"),
        F.coalesce("review_queue_count", zero).alias("review_queue_count"))


def run_consistency_audit(runs: DataFrame, files: DataFrame, predictions: DataFrame,
                          errors: DataFrame) -> DataFrame:
    """Stored run totals next to what the child tables hold, for every run id seen anywhere."""
    r = runs.select("run_id", "total_files", "successful_files", F.lit(True).alias("in_runs"))
    f = files.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files_found"),
        F.count_if(F.col("status") == "processed").alias("processed_found"))
    p = predictions.groupBy("run_id").agg(F.count_distinct("prediction_id")
                                          .alias("predictions_found"))
    e = errors.groupBy("run_id").agg(F.count_distinct("error_id").alias("errors_found"))
    joined = r.join(f, "run_id", "full").join(p, "run_id", "full").join(e, "run_id", "full")
    zero = F.lit(0).cast("long")
    return joined.select(
        "run_id",
        F.coalesce("in_runs", F.lit(False)).alias("in_runs"),
        "total_files", "successful_files",
        F.coalesce("files_found", zero).alias("files_found"),
        F.coalesce("processed_found", zero).alias("processed_found"),
        F.coalesce("predictions_found", zero).alias("predictions_found"),
        F.coalesce("errors_found", zero).alias("errors_found"),
        (F.col("total_files") == F.coalesce("files_found", zero)).alias("files_match"))
