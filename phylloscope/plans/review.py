"""Review-queue jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phylloscope.operators import comparison as C
from phylloscope.operators import review as V
from phylloscope.plans.analytics import _read
from phylloscope.session import fresh_dir
from phylloscope.sinks import exports
from phylloscope.sinks import lineage as store_sink


def recent_review_queue(spark: SparkSession, tables_dir: str, status: str = "pending",
                        limit: int = 25, run_id: str | None = None) -> DataFrame:
    flags, files = _read(spark, tables_dir, "review_flags", "files")
    return V.recent_review_queue(flags, files, status, limit, run_id)


def pending_review_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.pending_review_details(*_read(spark, tables_dir, "review_flags", "files",
                                           "predictions"))


def unflagged_low_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.unflagged_low_confidence(*_read(spark, tables_dir, "predictions", "review_flags",
                                             "files"))


def review_template(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """The labeling worksheet, also written as the CSV file ``destination``."""
    sheet = V.review_template(*_read(spark, tables_dir, "review_flags", "files", "predictions"))
    exports.export_csv(sheet, destination or f"{fresh_dir(spark, 'worksheet')}/worksheet.csv")
    return sheet


def _decided_flags(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Apply the submitted decisions and store the flags in place of the ones in ``store``."""
    flags, decisions = _read(spark, tables_dir, "review_flags", "review_decisions")
    store_sink.ensure_tables(spark, store)
    stored = store_sink.read_store(spark, store, "review_flags")
    if not stored.isEmpty():
        flags = stored
    return store_sink.replace_rows(spark, store, "review_flags",
                                   V.apply_review_decisions(flags, decisions))


def apply_review_decisions(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Apply the submitted decisions to the flags of ``store``, or of the tables if it has none yet."""
    return _decided_flags(spark, tables_dir, store or f"{fresh_dir(spark, 'reviews')}/store")


def write_back_corrections(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Store the decided flags and, in a table ``corrections``, the files whose class they change.

    Returns the final diagnosis of every file.  Predictions are left as they are.
    """
    target = store or f"{fresh_dir(spark, 'reviews')}/store"
    flags = _decided_flags(spark, tables_dir, target)
    (predictions,) = _read(spark, tables_dir, "predictions")
    final = C.final_diagnoses(predictions, flags)
    final.where("is_corrected").write.mode("overwrite").parquet(
        store_sink.store_path(target, "corrections"))
    return final


def review_outcomes_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    (flags,) = _read(spark, tables_dir, "review_flags")
    return V.review_outcomes_by_class(flags)


def approx_review_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    (flags,) = _read(spark, tables_dir, "review_flags")
    return V.approx_review_turnaround(flags)


def calibrate_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.calibrate_confidence(*_read(spark, tables_dir, "review_flags", "predictions"))


def review_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.review_threshold_sweep(*_read(spark, tables_dir, "predictions", "review_flags"))


def review_backlog_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    from phylloscope.operators.monitoring import review_backlog_age as backlog
    (flags,) = _read(spark, tables_dir, "review_flags")
    return backlog(flags)


def prioritize_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pending review queue, most likely mistakes first."""
    return V.prioritize_review_queue(*_read(spark, tables_dir, "review_flags", "predictions"))


def disease_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each disease by the folders its photos came from; reviewers' labels count before the model's."""
    files, predictions, flags, decisions = _read(
        spark, tables_dir, "files", "predictions", "review_flags", "review_decisions")
    decided = V.apply_review_decisions(flags, decisions)
    return C.disease_spread(files, C.final_diagnoses(predictions, decided))
