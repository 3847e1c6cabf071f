"""The human review queue: worksheets, bulk decisions, outcomes and calibration."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phylloscope.functions.ordering import sequence_numbers
from phylloscope.functions.text import is_blank, normalized_label, unicode_strip
from phylloscope.operators.browse import with_filename
from phylloscope.session import materialize

FLAG_COLUMNS = ("review_id", "run_id", "file_id", "reason", "suggested_label", "human_label",
                "status", "created_at", "reviewed_at")
CLOSED_STATUSES = ("reviewed", "rejected")


def recent_review_queue(review_flags: DataFrame, files: DataFrame, status: str = "pending",
                        limit: int | None = 25, run_id: str | None = None) -> DataFrame:
    """The newest ``limit`` flags of one status (optionally one run) with their file names.

    The top-k runs before the join, so only ``limit`` flags meet ``files``.
    Without a limit the whole queue is returned.
    """
    flags = review_flags.where(F.col("status") == F.lit(status))
    if run_id is not None:
        flags = flags.where(F.col("run_id") == F.lit(run_id))
    order = (F.col("created_at").desc_nulls_last(), F.col("review_id").desc())
    top = flags if limit is None else flags.orderBy(*order).limit(limit)
    return (with_filename(top, files)
            .select("review_id", "run_id", "file_id", "filename", *FLAG_COLUMNS[3:])
            .orderBy(*order))


def pending_review_details(review_flags: DataFrame, files: DataFrame,
                           predictions: DataFrame) -> DataFrame:
    """Pending flags with the file's name and each matching prediction's class and confidence."""
    pending = review_flags.where(F.col("status") == "pending")
    preds = predictions.select("run_id", "file_id", "predicted_class", "confidence")
    joined = with_filename(pending, files).join(preds, ["run_id", "file_id"], "left")
    return (joined.select("review_id", "run_id", "file_id", "filename", "predicted_class",
                          "confidence", "reason", "suggested_label", "human_label", "status",
                          "created_at", "reviewed_at")
            .orderBy(F.col("created_at").desc_nulls_last(), F.col("review_id").desc()))


def unflagged_low_confidence(predictions: DataFrame, review_flags: DataFrame,
                             files: DataFrame) -> DataFrame:
    """Low-confidence predictions no flag of any status covers (same run and file)."""
    low = predictions.where(F.col("is_low_confidence"))
    uncovered = low.join(review_flags.select("run_id", "file_id"), ["run_id", "file_id"],
                         "left_anti")
    return (with_filename(uncovered, files)
            .select("run_id", "file_id", "filename", "predicted_class", "confidence",
                    "processed_at")
            .orderBy(F.col("processed_at").desc_nulls_last()))


TEMPLATE_COLUMNS = ("review_id", "run_id", "file_id", "filename", "predicted_class",
                    "confidence", "human_label", "status")


def review_template(review_flags: DataFrame, files: DataFrame,
                    predictions: DataFrame) -> DataFrame:
    """Labeling worksheet: pending flags in context or, only if none is pending, unflagged low-confidence rows.

    Which source applies is decided by one ``isEmpty`` check on the pending
    flags (a one-row probe); the worksheet itself stays a lazy frame, and
    the two sources are never mixed.
    """
    if not review_flags.where(F.col("status") == "pending").isEmpty():
        return pending_review_details(review_flags, files, predictions).select(*TEMPLATE_COLUMNS)
    return unflagged_low_confidence(predictions, review_flags, files).select(
        F.lit(None).cast("long").alias("review_id"), "run_id", "file_id", "filename",
        "predicted_class", "confidence", F.lit(None).cast("string").alias("human_label"),
        F.lit("pending").alias("status"))


def apply_review_decisions(review_flags: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply submitted decisions to pending flags; every flag row comes back once.

    A decision counts when its stripped label is not empty and its status is
    exactly ``reviewed`` or ``rejected``.  Per flag the earliest valid
    decision wins (ties: smaller decision id), picked by an aggregate that
    combines rows before they are shuffled.  Other flags and columns are unchanged, so
    applying the same decisions again changes nothing.
    """
    label = unicode_strip(F.col("human_label"))
    valid = (decisions.where(F.col("status").isin(*CLOSED_STATUSES) & ~is_blank(label))
             .groupBy("review_id")
             .agg(F.min(F.struct("decided_at", "decision_id", label.alias("label"),
                                 F.col("status").alias("decision_status"))).alias("_d")))
    joined = review_flags.join(valid, "review_id", "left")
    apply = (F.col("status") == "pending") & F.col("_d").isNotNull()
    return joined.select(
        "review_id", "run_id", "file_id", "reason", "suggested_label",
        F.when(apply, F.col("_d.label")).otherwise(F.col("human_label")).alias("human_label"),
        F.when(apply, F.col("_d.decision_status")).otherwise(F.col("status")).alias("status"),
        "created_at",
        F.when(apply, F.col("_d.decided_at")).otherwise(F.col("reviewed_at"))
        .alias("reviewed_at"))


def review_outcomes_by_class(review_flags: DataFrame) -> DataFrame:
    """Per suggested label: reviewed and rejected counts and agreement of reviewers with the suggestion."""
    agreed = ((F.col("status") == "reviewed")
              & (normalized_label(F.col("human_label"))
                 == normalized_label(F.col("suggested_label"))))
    out = (review_flags.where(F.col("status").isin(*CLOSED_STATUSES))
           .groupBy("suggested_label")
           .agg(F.count_if(F.col("status") == "reviewed").alias("reviewed"),
                F.count_if(F.col("status") == "rejected").alias("rejected"),
                F.count_if(F.coalesce(agreed, F.lit(False))).alias("agreed")))
    return out.withColumn("agreement_rate",
                          F.try_divide(F.col("agreed").cast("double"),
                                       F.col("reviewed").cast("double")))


def approx_review_turnaround(review_flags: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of hours from flag creation to review, per status."""
    hours = ((F.unix_micros("reviewed_at") - F.unix_micros("created_at")).cast("double")
             / F.lit(3_600_000_000.0))
    q = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    return (review_flags.where(F.col("status").isin(*CLOSED_STATUSES)
                               & F.col("created_at").isNotNull()
                               & F.col("reviewed_at").isNotNull())
            .groupBy("status")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("status", "n", F.col("_q")[0].alias("p50_hours"),
                    F.col("_q")[1].alias("p90_hours")))


def calibration_rows(review_flags: DataFrame, predictions: DataFrame) -> DataFrame:
    """Reviewed flags joined to their predictions: ``model_version, confidence, y``.

    One row per distinct (flag, prediction); ``y`` is 1 when the reviewer's
    label equals the suggestion after stripping and lower-casing.
    """
    flags = (review_flags.where((F.col("status") == "reviewed") & ~is_blank(F.col("human_label")))
             .select("review_id", "run_id", "file_id",
                     (normalized_label(F.col("human_label"))
                      == normalized_label(F.col("suggested_label"))).alias("_agree")))
    preds = (predictions.where(F.col("confidence").isNotNull())
             .select("prediction_id", "run_id", "file_id", "model_version", "confidence"))
    # Repeated prediction rows are copies; removing them after the join only
    # touches the reviewed rows instead of shuffling the whole table twice.
    return (flags.join(preds, ["run_id", "file_id"])
            .dropDuplicates(["review_id", "prediction_id"])
            .select("model_version", "confidence",
                    F.when(F.coalesce(F.col("_agree"), F.lit(False)), 1).otherwise(0)
                    .cast("long").alias("y")))


def pool_adjacent_violators(y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Weighted non-decreasing least-squares fit of ``y`` (already sorted by x)."""
    means: list[float] = []
    weights: list[float] = []
    sizes: list[int] = []
    for value, weight in zip(y.tolist(), w.tolist()):
        means.append(value)
        weights.append(weight)
        sizes.append(1)
        while len(means) > 1 and means[-2] > means[-1]:
            total = weights[-2] + weights[-1]
            merged = (means[-2] * weights[-2] + means[-1] * weights[-1]) / total
            size = sizes[-2] + sizes[-1]
            means[-2:], weights[-2:], sizes[-2:] = [merged], [total], [size]
    return np.repeat(np.array(means, dtype="float64"), sizes)


CALIBRATION_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("calibrated", T.DoubleType()),
    T.StructField("n", T.LongType()),
])


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("confidence", kind="mergesort")
    y = (pdf["agree"].to_numpy(dtype="float64") / pdf["n"].to_numpy(dtype="float64"))
    fitted = pool_adjacent_violators(y, pdf["n"].to_numpy(dtype="float64"))
    return pd.DataFrame({"model_version": pdf["model_version"].to_numpy(),
                         "confidence": pdf["confidence"].to_numpy(dtype="float64"),
                         "calibrated": fitted,
                         "n": pdf["n"].to_numpy(dtype="int64")})


def calibrate_confidence(review_flags: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per model version, the non-decreasing map from confidence to the chance a reviewer agrees.

    Isotonic least squares is solved on the per-confidence totals: rows are
    first reduced to one row per (model version, distinct confidence) with a
    weight, which the fit treats exactly like the repeated rows.  Confidences
    are stored with four decimals, so a version holds at most 10,001 such
    points however many reviews it has, and the per-version fit stays small.
    """
    points = (calibration_rows(review_flags, predictions)
              .groupBy("model_version", "confidence")
              .agg(F.sum("y").alias("agree"), F.count(F.lit(1)).alias("n")))
    return points.groupBy("model_version").applyInPandas(_fit_group, CALIBRATION_SCHEMA)


DEFAULT_SWEEP = tuple(round(0.50 + 0.05 * i, 2) for i in range(10))


def review_threshold_sweep(predictions: DataFrame, review_flags: DataFrame,
                           thresholds: Sequence[float] = DEFAULT_SWEEP) -> DataFrame:
    """For each candidate threshold: share of predictions below it and reviewer corrections below it.

    Each side is one pass with one conditional count per threshold; the
    two small result sets meet on the threshold value.
    """
    conf = F.col("confidence")
    flagged = (predictions.where(conf.isNotNull())
               .agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(conf < F.lit(t)).alias(f"_f{i}")
                      for i, t in enumerate(thresholds)]))
    flagged = flagged.select(F.inline(F.array(*[F.struct(
        F.lit(t).alias("threshold"),
        F.try_divide(F.col(f"_f{i}").cast("double"), F.col("_n").cast("double"))
        .alias("flagged_share")) for i, t in enumerate(thresholds)])))
    rows = calibration_rows(review_flags, predictions)
    below = rows.agg(*[F.count_if(conf < F.lit(t)).alias(f"_r{i}")
                       for i, t in enumerate(thresholds)],
                     *[F.count_if((conf < F.lit(t)) & (F.col("y") == 0)).alias(f"_c{i}")
                       for i, t in enumerate(thresholds)])
    below = below.select(F.inline(F.array(*[F.struct(
        F.lit(t).alias("threshold"),
        F.col(f"_r{i}").alias("reviewed_below"),
        F.col(f"_c{i}").alias("corrected_below")) for i, t in enumerate(thresholds)])))
    return (flagged.join(below, "threshold")
            .select("threshold", "flagged_share", "reviewed_below", "corrected_below",
                    F.try_divide(F.col("corrected_below").cast("double"),
                                 F.col("reviewed_below").cast("double")).alias("correction_rate"))
            .orderBy("threshold"))


def calibrated_at(points: DataFrame, calibration: DataFrame) -> DataFrame:
    """``points`` (distinct ``model_version``, ``confidence``) with the ``calibrated`` value that holds there.

    That is the value at the largest calibrated confidence not above the point, or at the smallest
    one if all are above; versions that were never calibrated drop out.  Confidences have
    four decimals, so a version has at most 10,001 rows on each side.
    """
    both = calibration.select("model_version", "confidence", "calibrated", F.lit(False).alias("_asked")).unionByName(
        points.select("model_version", "confidence", F.lit(True).alias("_asked")), allowMissingColumns=True)
    order = Window.partitionBy("model_version").orderBy("confidence", "_asked")
    below = F.last("calibrated", ignorenulls=True).over(order)
    least = F.first("calibrated", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (both.withColumn("calibrated", F.coalesce(below, least)).where("_asked AND calibrated IS NOT NULL")
            .select("model_version", "confidence", "calibrated"))


def prioritize_review_queue(review_flags: DataFrame, predictions: DataFrame) -> DataFrame:
    """The pending flags, those whose prediction is most likely wrong first.

    ``error_chance`` comes from :func:`calibrate_confidence` over the finished reviews, for the
    latest prediction of the flag's run and file.  It is NULL, and the flag comes last, where there is no
    confidence or the model version has no reviews yet.  Newer flags go first among equals.
    """
    pending = review_flags.where(F.col("status") == "pending").select(
        "review_id", "run_id", "file_id", "suggested_label", "created_at")
    latest = (predictions.join(pending.select("run_id", "file_id").distinct(), ["run_id", "file_id"], "left_semi")
              .groupBy("run_id", "file_id")
              .agg(F.max(F.struct("processed_at", "prediction_id", "model_version", "confidence")).alias("_p"))
              .select("run_id", "file_id", "_p.model_version", "_p.confidence"))
    queue = materialize(pending.join(latest, ["run_id", "file_id"], "left"))
    chances = calibrated_at(queue.where("model_version IS NOT NULL AND confidence IS NOT NULL")
                            .select("model_version", "confidence").distinct(),
                            calibrate_confidence(review_flags, predictions))
    ranked = materialize(
        queue.join(chances, ["model_version", "confidence"], "left")
        .withColumn("error_chance", F.round(1 - F.col("calibrated"), 9))
        .withColumns({"_unknown": F.col("error_chance").isNull(), "_likely": -F.col("error_chance"),
                      "_undated": F.col("created_at").isNull(), "_newest": -F.unix_micros("created_at"),
                      "_key": -F.col("review_id")}))
    positions = sequence_numbers(ranked, "_key", {"position": F.lit(True)},
                                 order=["_unknown", "_likely", "_undated", "_newest"])
    return ranked.join(positions, "_key").select(
        "position", "review_id", "run_id", "file_id", "suggested_label", "model_version", "confidence",
        "error_chance").orderBy("position")
