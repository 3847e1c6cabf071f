"""Schemas of the lineage store and of the raw inputs, plus shared defaults."""

from __future__ import annotations

from pyspark.sql import types as T

DEFAULT_THRESHOLD = 0.6
DEFAULT_SUFFIXES = (".jpg", ".jpeg", ".png")
DEFAULT_STABLE_SECONDS = 3.0
STUB_MODEL_VERSION = "stub-v1"
FALLBACK_MODEL_VERSION = "stub-fallback-v1"

RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("total_files", T.LongType()),
    T.StructField("successful_files", T.LongType()),
    T.StructField("failed_files", T.LongType()),
    T.StructField("avg_confidence", T.DoubleType()),
    T.StructField("notes", T.StringType()),
])

FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("original_path", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("extension", T.StringType()),
    T.StructField("file_size_bytes", T.LongType()),
    T.StructField("discovered_at", T.TimestampType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

PREDICTIONS = T.StructType([
    T.StructField("prediction_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("predicted_class", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("is_low_confidence", T.BooleanType()),
    T.StructField("source_type", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
])

ERRORS = T.StructType([
    T.StructField("error_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

REVIEW_FLAGS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("suggested_label", T.StringType()),
    T.StructField("human_label", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("reviewed_at", T.TimestampType()),
])

REVIEW_DECISIONS = T.StructType([
    T.StructField("decision_id", T.LongType()),
    T.StructField("review_id", T.LongType()),
    T.StructField("human_label", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("decided_at", T.TimestampType()),
])

INBOX_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("inbox_dir", T.StringType()),
    T.StructField("is_dir", T.BooleanType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

RAW_SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("predicted_class", T.StringType()),
    T.StructField("confidence", T.StringType()),
    T.StructField("source_type", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
])

FILE_OBSERVATIONS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("mtime_ns", T.LongType()),
    T.StructField("observed_at", T.TimestampType()),
])

LINEAGE = {
    "runs": RUNS,
    "files": FILES,
    "predictions": PREDICTIONS,
    "errors": ERRORS,
    "review_flags": REVIEW_FLAGS,
}

INPUTS = {
    "review_decisions": REVIEW_DECISIONS,
    "inbox_files": INBOX_FILES,
    "raw_scores": RAW_SCORES,
    "file_observations": FILE_OBSERVATIONS,
}

ALL_TABLES = {**LINEAGE, **INPUTS}

# Primary key of each lineage table.
PRIMARY_KEYS = {
    "runs": "run_id",
    "files": "file_id",
    "predictions": "prediction_id",
    "errors": "error_id",
    "review_flags": "review_id",
}

# Commit order of a run: child tables first, the runs row last.
WRITE_ORDER = ("files", "predictions", "errors", "review_flags", "runs")
