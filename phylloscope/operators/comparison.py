"""Compare predictions: between model versions, against human labels, and against the days before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phylloscope.functions.ordering import sequence_numbers
from phylloscope.functions.text import is_blank, normalized_label, unicode_strip
from phylloscope.operators.analytics import HEALTHY, is_healthy, latest_prediction_per_file, utc_date
from phylloscope.session import materialize


def latest_class_per_version(predictions: DataFrame) -> DataFrame:
    """``model_version``, ``file_id`` and the class that version last gave the file, in any run.

    The latest ``processed_at`` wins (NULL is oldest), then the larger id.
    """
    last = F.max(F.struct("processed_at", "prediction_id", "predicted_class"))
    return (predictions.where(F.col("model_version").isNotNull())
            .groupBy("model_version", "file_id").agg(last.alias("_last"))
            .select("model_version", "file_id", F.col("_last.predicted_class").alias("predicted_class")))


def model_disagreement_rate(predictions: DataFrame) -> DataFrame:
    """Per pair of model versions: files scored by both and the share whose latest classes differ.

    Classes are compared without surrounding white space and case.  Files with
    the same versions and the same pattern of agreement are counted together
    first, so versions are paired once per pattern and not once per file.
    """
    scored = latest_class_per_version(predictions).select(
        "file_id", F.struct("model_version", normalized_label(F.col("predicted_class")).alias("label"))
        .alias("scored"))
    per_file = (scored.groupBy("file_id").agg(F.sort_array(F.collect_list("scored")).alias("scored"))
                .withColumn("labels", F.col("scored.label")))
    # Each version with the place of the first equal label; 0 stands for NULL labels.
    pattern = F.transform("scored", lambda s: F.struct(
        s["model_version"].alias("version"),
        F.coalesce(F.array_position(F.col("labels"), s["label"]), F.lit(0)).alias("same")))
    patterns = per_file.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("n"))

    def with_later(one: Column, place: Column) -> Column:
        later = F.slice("pattern", place + 2, F.size("pattern"))
        return F.transform(later, lambda other: F.struct(
            one["version"].alias("version_a"), other["version"].alias("version_b"),
            (one["same"] != other["same"]).alias("differs")))

    pairs = patterns.select("n", F.explode(F.flatten(F.transform("pattern", with_later))).alias("pair"))
    return (pairs.groupBy("pair.version_a", "pair.version_b")
            .agg(F.sum("n").alias("common_files"),
                 F.sum(F.when(F.col("pair.differs"), F.col("n")).otherwise(0)).alias("differing_files"))
            .withColumn("disagreement_rate", F.col("differing_files") / F.col("common_files")))


def human_labels(review_flags: DataFrame) -> DataFrame:
    """Per file the label of its latest finished review: ``file_id, review_id, human_label, reviewed_at``.

    A flag counts if its status is exactly ``reviewed`` and its label is not
    blank.  The latest ``reviewed_at`` wins (NULL is oldest), then the larger id.
    """
    last = F.max(F.struct("reviewed_at", "review_id", "human_label"))
    return (review_flags.where((F.col("status") == "reviewed") & ~is_blank(F.col("human_label")))
            .groupBy("file_id").agg(last.alias("_last"))
            .select("file_id", "_last.review_id", "_last.human_label", "_last.reviewed_at"))


def model_scorecard(predictions: DataFrame, review_flags: DataFrame) -> DataFrame:
    """Precision and recall of each model version per class, against human labels.

    Only files with both a human label and a prediction of the version count.
    A missing or blank prediction is a miss for the true class.
    """
    truth = human_labels(review_flags).select(
        "file_id", normalized_label(F.col("human_label")).alias("actual"))
    judged = latest_class_per_version(predictions).join(truth, "file_id").select(
        "model_version", "actual",
        F.when(~is_blank(F.col("predicted_class")), normalized_label(F.col("predicted_class")))
        .alias("predicted"))
    counted = judged.groupBy("model_version", "actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    sides = F.explode(F.array(
        F.struct(F.col("actual").alias("class"), F.lit(True).alias("is_actual")),
        F.struct(F.col("predicted").alias("class"), F.lit(False).alias("is_actual"))))
    per_class = (counted.select("*", sides.alias("side")).where(F.col("side.class").isNotNull())
                 .groupBy("model_version", F.col("side.class").alias("class")))
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    actual = F.col("side.is_actual")
    ratio = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))
    return (per_class.agg(
        total(actual).alias("true_files"), total(~actual).alias("predicted_files"),
        total(actual & (F.col("actual") == F.col("predicted"))).alias("correct_files"))
        .withColumn("precision", ratio("correct_files", "predicted_files"))
        .withColumn("recall", ratio("correct_files", "true_files")))


def final_diagnoses(predictions: DataFrame, review_flags: DataFrame) -> DataFrame:
    """The final class of every file: its human label if it has one, else its latest prediction.

    ``is_corrected`` tells whether the human label differs from the prediction
    in more than case and surrounding white space.
    """
    predicted = latest_prediction_per_file(predictions).select(
        "file_id", "predicted_class", "model_version")
    labels = human_labels(review_flags)
    joined = predicted.join(labels, "file_id", "full")
    differs = ~normalized_label(F.col("human_label")).eqNullSafe(normalized_label(F.col("predicted_class")))
    return (joined.withColumn("is_corrected", F.col("human_label").isNotNull() & differs)
            .withColumn("human_label", unicode_strip(F.col("human_label")))
            .select("file_id", "predicted_class", "model_version", "review_id", "human_label", "reviewed_at",
                    F.coalesce("human_label", "predicted_class").alias("final_class"), "is_corrected"))


def disease_trend_alerts(predictions: DataFrame, days: int = 28, deviations: float = 3.0) -> DataFrame:
    """Days on which a disease's share of predictions is above its share in the ``days`` days before.

    The limit is the earlier share plus ``deviations`` standard errors of a
    share at the day's volume.  Healthy and missing classes count only in the
    totals.  Without predictions in the days before there is no limit.
    """
    daily = (predictions.where(F.col("processed_at").isNotNull()).distinct()
             .groupBy(utc_date(F.col("processed_at")).alias("prediction_date"), "predicted_class")
             .agg(F.count(F.lit(1)).alias("class_count")))
    totals = daily.groupBy("prediction_date").agg(F.sum("class_count").alias("day_total"))

    def before(counts: DataFrame, value: str, *keys: str) -> DataFrame:
        """Sum of ``value`` over the days before each date: every day adds to the dates after it."""
        after = F.sequence(F.date_add("prediction_date", 1), F.date_add("prediction_date", days))
        return (counts.select(*keys, value, F.explode(after).alias("prediction_date"))
                .groupBy("prediction_date", *keys).agg(F.sum(value).alias(f"earlier_{value}")))

    diseases = daily.where(F.col("predicted_class").isNotNull() & ~is_healthy(F.col("predicted_class")))
    share = F.coalesce("earlier_class_count", F.lit(0)) / F.col("earlier_day_total")
    p = F.col("baseline_share")
    return (diseases.join(totals, "prediction_date")
            .join(before(diseases, "class_count", "predicted_class"),
                  ["prediction_date", "predicted_class"], "left")
            .join(before(totals, "day_total"), "prediction_date", "left")
            .withColumn("baseline_share", share)
            .withColumn("upper_limit", p + F.lit(deviations) * F.sqrt(p * (1 - p) / F.col("day_total")))
            .select("prediction_date", "predicted_class", "class_count", "day_total", "baseline_share",
                    "upper_limit",
                    (F.col("class_count") / F.col("day_total") > F.col("upper_limit")).alias("is_alert")))


def disease_spread(files: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Where each disease was found: how common it is at each place and in what order it arrived there.

    A place is the folder that a file came from.  ``diagnoses`` has ``file_id`` and ``final_class``,
    compared without case and surrounding white space.  Files without a diagnosis or a
    path are left out; healthy ones count in ``place_files`` only.  ``arrival`` numbers a disease's
    places from 1 by the first file seen there, places without any time last.
    """
    known = diagnoses.select("file_id", normalized_label(F.col("final_class")).alias("disease")).where("disease != ''")
    place = F.regexp_extract("original_path", r"(?s)^(.*)[/\\]", 1)
    found = (files.where(F.col("original_path").isNotNull()).select("file_id", "discovered_at", place.alias("place"))
             .join(known, "file_id").groupBy("disease", "place")
             .agg(F.count(F.lit(1)).alias("file_count"), F.min("discovered_at").alias("first_seen"),
                  F.max("discovered_at").alias("last_seen")))
    spread = materialize(
        found.join(found.groupBy("place").agg(F.sum("file_count").alias("place_files")), "place")
        .where(F.col("disease") != HEALTHY)
        .withColumns({"_unseen": F.col("first_seen").isNull(),
                      "_key": F.concat(F.length("disease"), F.lit(":"), "disease", "place")}))
    # Numbered over all diseases in parallel, then from 1 within each.
    numbered = spread.join(sequence_numbers(spread, "_key", {"_n": F.lit(True)},
                                            order=["disease", "_unseen", "first_seen", "place"]), "_key")
    starts = numbered.groupBy("disease").agg(F.min("_n").alias("_first"))
    return numbered.join(starts, "disease").select(
        "disease", "place", "file_count", "place_files",
        (F.col("file_count") / F.col("place_files")).alias("share"), "first_seen", "last_seen",
        (F.col("_n") - F.col("_first") + 1).alias("arrival"))
