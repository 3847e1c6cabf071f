"""Inbox jobs: discovery, validation, header facts, classification and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phylloscope import schemas
from phylloscope.operators import inference as I
from phylloscope.operators import lineage as L
from phylloscope.plans.analytics import _read
from phylloscope.sources import inbox as X


def discover_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    (listing,) = _read(spark, tables_dir, "inbox_files")
    return X.discover_files(listing)


def select_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored paths, in scoring order, resolved against the inbox."""
    scores, listing = _read(spark, tables_dir, "raw_scores", "inbox_files")
    return X.select_paths(scores.select("path", "scored_at", "score_id"),
                          X.discover_files(listing), order=["scored_at"], key="score_id")


def validate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    (listing,) = _read(spark, tables_dir, "inbox_files")
    return I.validate_images(listing)


def image_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    (listing,) = _read(spark, tables_dir, "inbox_files")
    return I.image_metadata(listing)


def classify_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    (listing,) = _read(spark, tables_dir, "inbox_files")
    return I.classify_by_keyword(X.discover_files(listing))


def classify_by_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    (listing,) = _read(spark, tables_dir, "inbox_files")
    return I.classify_by_hash(X.discover_files(listing))


def score_with_model(spark: SparkSession, tables_dir: str,
                     model: I.Model = I.STUB_MODEL) -> DataFrame:
    """Raw predictions of a model for every valid inbox image, stamped with its version."""
    (listing,) = _read(spark, tables_dir, "inbox_files")
    valid = I.scored_candidates(listing, model=model).where(F.col("is_valid"))
    return valid.select(
        "path", "filename", "model_version", "predicted_class", "confidence", "source_type",
        "notes", "error")


def normalize_predictions(spark: SparkSession, tables_dir: str,
                          threshold: float = schemas.DEFAULT_THRESHOLD) -> DataFrame:
    (raw,) = _read(spark, tables_dir, "raw_scores")
    return I.normalize_predictions(raw, threshold).select(
        "score_id", "path", "model_version", "predicted_class", "confidence",
        "is_low_confidence", "source_type", "notes", "scored_at")


def flag_for_review(spark: SparkSession, tables_dir: str,
                    threshold: float = schemas.DEFAULT_THRESHOLD) -> DataFrame:
    (raw,) = _read(spark, tables_dir, "raw_scores")
    normalized = I.normalize_predictions(raw, threshold)
    return L.flag_for_review(normalized.select("score_id", "path", "predicted_class",
                                               "confidence"), threshold).select(
        "score_id", "path", "reason", "suggested_label", "human_label", "status",
        "created_at", "reviewed_at")


def predict_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    (listing,) = _read(spark, tables_dir, "inbox_files")
    return I.predict_images(listing)


def inbox_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox files waiting to be recorded, per inbox directory."""
    from phylloscope.operators.monitoring import inbox_backlog as backlog
    listing, files = _read(spark, tables_dir, "inbox_files", "files")
    return backlog(X.discover_files(listing), files)
