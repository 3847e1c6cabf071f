"""Prediction browsing: details with file names, search filters and display text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phylloscope.functions.numeric import round_half_even_units
from phylloscope.functions.text import is_blank

DETAIL_COLUMNS = ("prediction_id", "run_id", "filename", "predicted_class", "confidence",
                  "model_version", "is_low_confidence", "processed_at")

DASH = "—"  # em dash shown for missing values


def with_filename(df: DataFrame, files: DataFrame) -> DataFrame:
    """Left-join ``filename`` from ``files`` on ``file_id``; ``file_id`` is unique in ``files``.

    ``files`` is projected to its two needed columns before the join, and the
    join stays a shuffle (or a broadcast chosen by adaptive execution from
    measured sizes), never a forced broadcast of an unbounded table.
    """
    names = files.select("file_id", "filename")
    return df.join(names, "file_id", "left")


def unordered_details(predictions: DataFrame, files: DataFrame) -> DataFrame:
    """Every prediction with its file's name."""
    return with_filename(predictions, files).select(*DETAIL_COLUMNS)


def prediction_details(predictions: DataFrame, files: DataFrame) -> DataFrame:
    """Every prediction with its file's name, newest first (NULL times last), then id descending."""
    return (unordered_details(predictions, files)
            .orderBy(F.col("processed_at").desc_nulls_last(), F.col("prediction_id").desc()))


def search_predictions(details: DataFrame, search_text: str = "", selected_class: str = "All",
                       min_confidence: float = 0.0) -> DataFrame:
    """Filter prediction details by a regex on name or class, an exact class and a minimum confidence.

    The search text is stripped and lower-cased and matched as a Java
    regular expression anywhere in the lower-cased filename or class (NULL
    as ''); a blank text skips that filter, and ``All`` skips the class one.
    """
    out = details
    needle = search_text.strip().lower()
    if needle:
        out = out.where(_lowered(F.col("filename")).rlike(needle)
                        | _lowered(F.col("predicted_class")).rlike(needle))
    if selected_class != "All":
        out = out.where(F.col("predicted_class") == F.lit(selected_class))
    return out.where(F.coalesce(F.col("confidence"), F.lit(0.0)) >= F.lit(min_confidence))


def _lowered(col: Column) -> Column:
    return F.lower(F.coalesce(col, F.lit("")))


def _text_or_dash(col: Column) -> Column:
    return F.when(is_blank(col), F.lit(DASH)).otherwise(col)


def percent_text(confidence: Column) -> Column:
    """Confidence x 100 with two decimals (exact, halves to even) and '%'."""
    units = round_half_even_units(confidence * F.lit(100.0), 2)
    sign = F.when(units < 0, F.lit("-")).otherwise(F.lit(""))
    mag = F.abs(units)
    return F.concat(sign, (mag / 100).cast("long").cast("string"), F.lit("."),
                    F.lpad(F.pmod(mag, F.lit(100)).cast("string"), 2, "0"), F.lit("%"))


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 UTC text, with microseconds only when they are not zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.concat(whole, F.when(micros != "000000", F.concat(F.lit("."), micros))
                    .otherwise(F.lit("")), F.lit("+00:00"))


def format_for_display(details: DataFrame) -> DataFrame:
    """Prediction details as display text: percentage, Yes/No flag, em dash for missing values."""
    return details.select(
        "prediction_id", "run_id",
        _text_or_dash(F.col("filename")).alias("filename_text"),
        _text_or_dash(F.col("predicted_class")).alias("class_text"),
        F.when(F.col("confidence").isNull(), F.lit(DASH))
        .otherwise(percent_text(F.col("confidence"))).alias("confidence_text"),
        F.when(F.col("is_low_confidence"), F.lit("Yes")).otherwise(F.lit("No"))
        .alias("low_confidence_text"),
        F.when(F.col("processed_at").isNull(), F.lit(DASH))
        .otherwise(iso_utc_text(F.col("processed_at"))).alias("processed_text"))
