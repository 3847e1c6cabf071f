"""Aggregations over the predictions, errors and observation tables.

Every aggregate here is a partial + final hash aggregate: rows are combined
inside each task before the shuffle, so a hot class, run or day costs one
small partial row per task, not a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phylloscope.functions.text import ascii_lower, is_blank

HEALTHY = "healthy"


def is_healthy(cls: Column) -> Column:
    """Healthy when the class, with ASCII letters lower-cased, is exactly 'healthy'."""
    return ascii_lower(cls) == F.lit(HEALTHY)


def disease_counts(predictions: DataFrame) -> DataFrame:
    """Predictions per disease class (exact value), healthy in any ASCII case and NULL left out."""
    return (predictions.where(F.col("predicted_class").isNotNull()
                              & ~is_healthy(F.col("predicted_class")))
            .groupBy("predicted_class").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("predicted_class").asc()))


def healthy_vs_diseased(predictions: DataFrame) -> DataFrame:
    """One row: healthy and diseased prediction counts; NULL classes count in neither."""
    cls = F.col("predicted_class")
    return predictions.agg(
        F.count_if(is_healthy(cls)).alias("healthy"),
        F.count_if(cls.isNotNull() & ~is_healthy(cls)).alias("diseased"))


def confidence_by_class(predictions: DataFrame) -> DataFrame:
    """Mean of non-NULL confidences and row count per class, most frequent first."""
    return (predictions.where(F.col("predicted_class").isNotNull())
            .groupBy("predicted_class")
            .agg(F.avg("confidence").alias("avg_confidence"),
                 F.count(F.lit(1)).alias("prediction_count"))
            .orderBy(F.col("prediction_count").desc(), F.col("predicted_class").asc()))


def low_confidence_rate(predictions: DataFrame) -> DataFrame:
    """One row: share of rows whose stored flag is true; 0.0 when there are no rows."""
    return predictions.agg(F.coalesce(
        F.try_divide(F.count_if(F.col("is_low_confidence")).cast("double"),
                     F.count(F.lit(1)).cast("double")),
        F.lit(0.0)).alias("low_confidence_rate"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(ts)


def predictions_over_time(predictions: DataFrame) -> DataFrame:
    """Predictions per UTC day of processing and class; rows without a time drop out."""
    return (predictions.where(F.col("processed_at").isNotNull())
            .groupBy(utc_date(F.col("processed_at")).alias("prediction_date"), "predicted_class")
            .agg(F.count(F.lit(1)).alias("prediction_count"))
            .orderBy(F.col("prediction_date").asc(), F.col("predicted_class").asc_nulls_first()))


def low_confidence_trend(predictions: DataFrame) -> DataFrame:
    """Per UTC day: total and low-confidence predictions, their rate and percentage."""
    daily = (predictions.where(F.col("processed_at").isNotNull())
             .groupBy(utc_date(F.col("processed_at")).alias("prediction_date"))
             .agg(F.count(F.lit(1)).alias("total_predictions"),
                  F.count_if(F.col("is_low_confidence")).alias("low_confidence_predictions")))
    rate = F.try_divide(F.col("low_confidence_predictions").cast("double"),
                        F.col("total_predictions").cast("double"))
    return (daily.withColumn("low_confidence_rate", rate)
            .withColumn("low_confidence_percent", F.col("low_confidence_rate") * F.lit(100.0))
            .orderBy("prediction_date"))


def failure_counts(runs: DataFrame, errors: DataFrame) -> DataFrame:
    """One row: failed files as the runs recorded them, and the number of logged errors.

    Both one-row totals come out of a single aggregate over the union of the
    two tables' narrow projections, so no join is needed.
    """
    parts = (runs.select(F.col("failed_files").cast("long").alias("failed"),
                         F.lit(0).cast("long").alias("error"))
             .unionByName(errors.select(F.lit(None).cast("long").alias("failed"),
                                        F.lit(1).cast("long").alias("error"))))
    return parts.agg(F.coalesce(F.sum("failed"), F.lit(0)).cast("long").alias("failed_files"),
                     F.coalesce(F.sum("error"), F.lit(0)).cast("long").alias("errors_logged"))


def overview_totals(runs: DataFrame, predictions: DataFrame, review_flags: DataFrame) -> DataFrame:
    """One row: number of runs, predictions and review flags (any status)."""
    tag = F.col("_t")
    parts = (runs.select(F.lit(0).alias("_t"))
             .unionByName(predictions.select(F.lit(1).alias("_t")))
             .unionByName(review_flags.select(F.lit(2).alias("_t"))))
    return parts.agg(F.count_if(tag == 0).alias("total_runs"),
                     F.count_if(tag == 1).alias("total_predictions"),
                     F.count_if(tag == 2).alias("total_review_flags"))


def confidence_distribution(predictions: DataFrame) -> DataFrame:
    """Every prediction with a confidence: id, class, confidence and time, repeats kept."""
    return (predictions.where(F.col("confidence").isNotNull())
            .select("prediction_id", "predicted_class", "confidence", "processed_at"))


def confidence_histogram(predictions: DataFrame, bins: int = 20) -> DataFrame:
    """Predictions per equal confidence bin over [0, 1] and class; 1.0 falls in the last bin.

    Each confidence is read as its shortest decimal text and binned with
    decimal arithmetic, so 0.15 lands in bin 4 of 20, not bin 3.
    """
    conf = F.col("confidence")
    exact = conf.cast("string").cast("decimal(38,18)")
    bin_no = F.least(F.floor(exact * F.lit(bins)) + 1, F.lit(bins)).cast("int")
    return (confidence_distribution(predictions)
            .where((conf >= 0) & (conf <= 1))
            .groupBy(bin_no.alias("bin"), "predicted_class")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("bin",
                    ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_start"),
                    (F.col("bin") / F.lit(float(bins))).alias("bin_end"),
                    "predicted_class", "count")
            .orderBy("bin", F.col("predicted_class").asc_nulls_first()))


def predicted_classes(predictions: DataFrame) -> DataFrame:
    """Distinct stored classes that hold at least one non-white-space character, sorted."""
    return (predictions.select("predicted_class")
            .where(~is_blank(F.col("predicted_class")))
            .distinct()
            .orderBy("predicted_class"))


def class_counts_per_run(predictions: DataFrame) -> DataFrame:
    """Disease counts of every run (healthy and NULL classes left out)."""
    return (predictions.where(F.col("predicted_class").isNotNull()
                              & ~is_healthy(F.col("predicted_class")))
            .groupBy("run_id", "predicted_class").agg(F.count(F.lit(1)).alias("count")))


def top_classes(predictions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent disease classes of every run, ranked 1..k.

    The window runs over the per-run class counts, at most one row per class
    and run, never over prediction rows.
    """
    ranked = Window.partitionBy("run_id").orderBy(F.col("count").desc(),
                                                  F.col("predicted_class").asc())
    return (class_counts_per_run(predictions)
            .withColumn("rank", F.row_number().over(ranked).cast("int"))
            .where(F.col("rank") <= k)
            .select("run_id", "rank", "predicted_class", "count"))


def model_version_summary(predictions: DataFrame) -> DataFrame:
    """Per model version: volume, files covered, mean confidence, low-confidence share, active period."""
    return (predictions.groupBy("model_version")
            .agg(F.count(F.lit(1)).alias("prediction_count"),
                 F.count_distinct("file_id").alias("file_count"),
                 F.avg("confidence").alias("avg_confidence"),
                 F.count_if(F.col("is_low_confidence")).alias("_low"),
                 F.min("processed_at").alias("first_processed_at"),
                 F.max("processed_at").alias("last_processed_at"))
            .select("model_version", "prediction_count", "file_count", "avg_confidence",
                    (F.col("_low") / F.col("prediction_count")).alias("low_confidence_rate"),
                    "first_processed_at", "last_processed_at"))


PREDICTION_COLUMNS = ("prediction_id", "run_id", "file_id", "predicted_class", "confidence",
                      "model_version", "is_low_confidence", "source_type", "processed_at")


def latest_prediction_per_file(predictions: DataFrame) -> DataFrame:
    """The current prediction of each file: latest ``processed_at`` (NULL oldest), then larger id.

    A ``max`` over a struct led by the ordering keys: an aggregate that
    combines map-side, so a file scored very often does not skew a task.
    """
    rest = [c for c in PREDICTION_COLUMNS if c not in ("processed_at", "prediction_id")]
    best = F.max(F.struct(F.col("processed_at"), F.col("prediction_id"),
                          *[F.col(c) for c in rest])).alias("_best")
    return (predictions.groupBy("file_id").agg(best)
            .select(*[F.col(f"_best.{c}").alias(c) for c in PREDICTION_COLUMNS]))


def approx_confidence_quantiles(predictions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th confidence percentile per model version and class.

    ``percentile_approx`` returns values that occur in the group with a rank
    error of at most n / ``accuracy``.
    """
    q = F.percentile_approx("confidence", [0.1, 0.5, 0.9], accuracy)
    return (predictions.where(F.col("confidence").isNotNull())
            .groupBy("model_version", "predicted_class")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("model_version", "predicted_class", "n",
                    F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def error_counts_by_stage(errors: DataFrame) -> DataFrame:
    """Logged errors per run and stage (distinct ids), with first and last occurrence."""
    return (errors.groupBy("run_id", "stage")
            .agg(F.count_distinct("error_id").alias("error_count"),
                 F.min("created_at").alias("first_at"),
                 F.max("created_at").alias("last_at")))


def approx_distinct_paths_daily(observations: DataFrame, rsd: float | None = None) -> DataFrame:
    """Per UTC day of observation: distinct paths seen and the exact number of rows.

    By default the distinct count is exact: (day, path) pairs are reduced
    map-side first, so a path observed thousands of times a day crosses the
    shuffle once per task, and the answer is never off.  With ``rsd`` a
    HyperLogLog++ sketch of that relative error is used instead, which sends
    fixed-size sketches rather than distinct paths.
    """
    distinct = (F.count_distinct("path") if rsd is None
                else F.approx_count_distinct("path", rsd))
    return (observations.groupBy(utc_date(F.col("observed_at")).alias("observed_date"))
            .agg(distinct.alias("distinct_paths"),
                 F.count(F.lit(1)).alias("observations"))
            .orderBy("observed_date"))
