"""Daily totals of predictions by run, and the dashboard's figures computed from them.

Totals of different runs add up, so a figure over many runs needs their totals
only, not their predictions.  Each function here gives the same rows as the one of
the same name in :mod:`phylloscope.operators.analytics` gives over the predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phylloscope.operators.analytics import is_healthy, utc_date

KEYS = ("run_id", "prediction_date", "predicted_class", "model_version")


def run_totals(predictions: DataFrame) -> DataFrame:
    """Counts and the sum of confidences by run, UTC day, class and model version; repeated rows count."""
    return (predictions.withColumn("prediction_date", utc_date(F.col("processed_at"))).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("prediction_count"),
        F.count_if("is_low_confidence").alias("low_confidence_count"),
        F.count("confidence").alias("confidence_count"),
        F.coalesce(F.sum("confidence"), F.lit(0.0)).alias("confidence_sum")))


def disease_counts(totals: DataFrame) -> DataFrame:
    return (totals.where(F.col("predicted_class").isNotNull() & ~is_healthy(F.col("predicted_class")))
            .groupBy("predicted_class").agg(F.sum("prediction_count").alias("count"))
            .orderBy(F.col("count").desc(), "predicted_class"))


def healthy_vs_diseased(totals: DataFrame) -> DataFrame:
    def total(healthy: bool):
        chosen = is_healthy(F.col("predicted_class")) == healthy
        return F.coalesce(F.sum(F.when(chosen, F.col("prediction_count"))), F.lit(0))

    return totals.agg(total(True).alias("healthy"), total(False).alias("diseased"))


def confidence_by_class(totals: DataFrame) -> DataFrame:
    return (totals.where(F.col("predicted_class").isNotNull()).groupBy("predicted_class")
            .agg(F.try_divide(F.sum("confidence_sum"), F.sum("confidence_count")).alias("avg_confidence"),
                 F.sum("prediction_count").alias("prediction_count"))
            .orderBy(F.col("prediction_count").desc(), "predicted_class"))


def low_confidence_rate(totals: DataFrame) -> DataFrame:
    rate = F.try_divide(F.sum("low_confidence_count").cast("double"), F.sum("prediction_count").cast("double"))
    return totals.agg(F.coalesce(rate, F.lit(0.0)).alias("low_confidence_rate"))


def predictions_over_time(totals: DataFrame) -> DataFrame:
    return (totals.where(F.col("prediction_date").isNotNull()).groupBy("prediction_date", "predicted_class")
            .agg(F.sum("prediction_count").alias("prediction_count"))
            .orderBy("prediction_date", F.col("predicted_class").asc_nulls_first()))


def low_confidence_trend(totals: DataFrame) -> DataFrame:
    daily = totals.where(F.col("prediction_date").isNotNull()).groupBy("prediction_date").agg(
        F.sum("prediction_count").alias("total_predictions"),
        F.sum("low_confidence_count").alias("low_confidence_predictions"))
    rate = F.col("low_confidence_predictions").cast("double") / F.col("total_predictions").cast("double")
    return (daily.withColumn("low_confidence_rate", rate)
            .withColumn("low_confidence_percent", F.col("low_confidence_rate") * F.lit(100.0))
            .orderBy("prediction_date"))
