"""Rows a triage run records: outcomes, ids, files, predictions, errors, flags, totals and routing.

A run's outcome frame holds one row per inbox candidate with its validity,
header facts and prediction.  Every record table is a projection of it, so
the inbox is read and classified once per run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phylloscope import schemas
from phylloscope.functions import numeric, paths
from phylloscope.functions.ordering import sequence_numbers
from phylloscope.session import materialize
from phylloscope.operators.inference import (STUB_MODEL, Model, checked_candidates, clock_column,
                                             normalize_predictions, scored_candidates)

PROCESSED = "processed"
FAILED = "failed"
VALIDATION_FAILED = "validation_failed"
PREDICTION_FAILED = "prediction_failed"
PENDING = "pending"


def score_outcomes(listing: DataFrame, raw_scores: DataFrame,
                   threshold: float = schemas.DEFAULT_THRESHOLD,
                   suffixes: Sequence[str] = schemas.DEFAULT_SUFFIXES) -> DataFrame:
    """Like :func:`run_outcomes`, with predictions taken from a table of raw model scores.

    A valid file gets the latest score of exactly its path (ties go to the
    larger id).  A file without one fails in prediction.
    """
    columns = [c for c in raw_scores.columns if c not in ("path", "scored_at", "score_id")]
    latest = (raw_scores.groupBy("path")
              .agg(F.max(F.struct("scored_at", "score_id", *columns)).alias("_last"))
              .select("path", "_last.score_id", *[f"_last.{c}" for c in columns]))
    scores = normalize_predictions(latest, threshold).withColumn("is_scored", F.lit(True))
    found = F.col("is_valid") & F.col("is_scored").isNotNull()
    fields = [c for c in scores.columns if c not in ("path", "is_scored")]
    status = (F.when(~F.col("is_valid"), F.lit(VALIDATION_FAILED))
              .when(~found, F.lit(PREDICTION_FAILED)).otherwise(F.lit(PROCESSED)))
    return checked_candidates(listing, suffixes).join(scores, "path", "left").select(
        "path", "inbox_dir", "filename", "suffix", "size_bytes", "modified_at", "has_content",
        "is_valid", "format", "width", "height", "mode",
        F.when(~F.col("is_valid"), F.lit("validate")).when(~found, F.lit("predict")).alias("stage"),
        F.when(~F.col("is_valid"), F.col("error_message"))
        .when(~found, F.concat(F.lit("No model score for "), F.col("path"))).alias("error"),
        *[F.when(found, F.col(c)).alias(c) for c in fields], status.alias("file_status"))


def run_outcomes(listing: DataFrame, threshold: float = schemas.DEFAULT_THRESHOLD,
                 suffixes: Sequence[str] = schemas.DEFAULT_SUFFIXES,
                 model: Model = STUB_MODEL) -> DataFrame:
    """One row per inbox candidate: validity, prediction, failing stage and review flag."""
    scored = scored_candidates(listing, suffixes, model)
    valid = F.col("is_valid")
    predicted = valid & F.col("error").isNull()
    conf = numeric.clamp_round4(F.col("confidence").cast("double"))
    return scored.select(
        "path", "inbox_dir", "filename", "suffix", "size_bytes", "modified_at", "has_content",
        "is_valid", "format", "width", "height", "mode", "model_version",
        F.when(~valid, F.lit("validate")).when(~predicted, F.lit("predict")).alias("stage"),
        F.when(~valid, F.col("error_message")).when(~predicted, F.col("error")).alias("error"),
        F.when(predicted, F.coalesce("predicted_class", F.lit("unknown"))).alias("predicted_class"),
        F.when(predicted, conf).alias("confidence"),
        F.when(predicted, F.coalesce("source_type", F.lit("unknown"))).alias("source_type"),
        F.when(predicted, F.coalesce("notes", F.lit(""))).alias("notes"),
        F.when(predicted, conf < F.lit(threshold)).alias("is_low_confidence"),
        F.when(valid, F.when(predicted, F.lit(PROCESSED)).otherwise(F.lit(PREDICTION_FAILED)))
        .otherwise(F.lit(VALIDATION_FAILED)).alias("file_status"))


def stored_max(df: DataFrame | None, column: str, run_id: str | None = None) -> int:
    """Largest stored id, 0 for an empty table; a replayed run's own rows are left out."""
    if df is None:
        return 0
    if run_id is not None:
        df = df.where(~F.col("run_id").eqNullSafe(F.lit(run_id)))
    value = df.agg(F.max(column)).first()[0]
    return int(value or 0)


ID_COLUMNS = ("file_id", "prediction_id", "error_id", "review_id")
ID_TABLES = {"file_id": "files", "prediction_id": "predictions", "error_id": "errors",
             "review_id": "review_flags"}


def stored_maxima(stored: Mapping[str, DataFrame], run_id: str | None = None) -> dict[str, int]:
    """Largest stored id of each id column (0 for a missing or empty table), in one job.

    A replayed run's own rows are left out, so replaying it reuses its ids.
    """
    parts = []
    for column, table in ID_TABLES.items():
        df = stored.get(table)
        if df is None:
            continue
        if run_id is not None:
            df = df.where(~F.col("run_id").eqNullSafe(F.lit(run_id)))
        parts.append(df.agg(F.max(column).cast("long").alias("value"))
                     .select(F.lit(column).alias("column"), "value"))
    found = {}
    if parts:
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        found = {r["column"]: r["value"] for r in union.collect()}
    return {c: int(found.get(c) or 0) for c in ID_COLUMNS}


def assign_ids(outcomes: DataFrame, stored: Mapping[str, DataFrame] | None = None,
               run_id: str | None = None) -> DataFrame:
    """Ids for a new batch that continue the stored ids and follow processing order (path ascending).

    ``file_id`` numbers every candidate; ``prediction_id``, ``error_id`` and
    ``review_id`` number the processed, failed and flagged ones.  Numbers
    come from a range-partitioned sequence, so no single task sees all rows.
    """
    base = stored_maxima(stored or {}, run_id)
    processed = F.col("file_status") == PROCESSED
    counters = {
        "file_id": F.lit(True),
        "prediction_id": processed,
        "error_id": ~processed,
        "review_id": processed & F.coalesce(F.col("is_low_confidence"), F.lit(False)),
    }
    ranks = sequence_numbers(outcomes, "path", counters)
    return ranks.select("path", *[(F.col(c) + F.lit(base[c])).alias(c) for c in ID_COLUMNS])


BATCH_COLUMNS = ("run_id", "file_id", "path", "filename", "status", "stage", "error",
                 "predicted_class", "confidence", "source_type", "is_low_confidence",
                 "review_flagged")


def batch_rows(outcomes: DataFrame, ids: DataFrame, run_id: str) -> DataFrame:
    """Outcomes with their ids and the run id: the per-candidate rows of a run."""
    return (outcomes.join(ids, "path")
            .withColumn("run_id", F.lit(run_id))
            .withColumn("status", F.when(F.col("file_status") == PROCESSED, F.lit(PROCESSED))
                        .otherwise(F.lit(FAILED)))
            .withColumn("review_flagged", F.col("is_low_confidence")))


def run_results(batch: DataFrame) -> DataFrame:
    """The per-candidate result columns of a run."""
    return batch.select(*BATCH_COLUMNS)


def file_records(batch: DataFrame, clock: dt.datetime | Column | None = None) -> DataFrame:
    """``files`` rows: every candidate with its final status; no size when the file was gone."""
    now = clock_column(clock)
    return batch.select(
        "file_id", "run_id", F.col("path").alias("original_path"), "filename",
        F.col("suffix").alias("extension"),
        F.when(F.col("has_content"), F.col("size_bytes")).alias("file_size_bytes"),
        now.alias("discovered_at"),
        F.when(F.col("file_status") != VALIDATION_FAILED, now).alias("processed_at"),
        F.col("file_status").alias("status"))


def prediction_records(batch: DataFrame, clock: dt.datetime | Column | None = None) -> DataFrame:
    """``predictions`` rows: one per classified candidate; notes are not stored."""
    return (batch.where(F.col("prediction_id").isNotNull())
            .select("prediction_id", "run_id", "file_id", "predicted_class", "confidence",
                    "model_version", "is_low_confidence", "source_type",
                    clock_column(clock).alias("processed_at")))


def error_records(batch: DataFrame, clock: dt.datetime | Column | None = None) -> DataFrame:
    """``errors`` rows for candidates that failed; a failure never stops the run."""
    return (batch.where(F.col("error_id").isNotNull())
            .select("error_id", "run_id", "filename", "stage",
                    F.col("error").alias("error_message"),
                    clock_column(clock).alias("created_at")))


def move_error_records(batch: DataFrame, routed: DataFrame, first_error_id: int,
                       clock: dt.datetime | Column | None = None) -> DataFrame:
    """``errors`` rows with stage ``move`` for every routing step that failed.

    A file that already failed validation and then fails to move logs a
    second error.  Ids continue from ``first_error_id`` in path order.
    """
    failed = (routed.where(~F.col("success")).select("file_id", "step", "error")
              .join(batch.select("file_id", "path", "run_id", "filename"), "file_id"))
    numbered = sequence_numbers(failed.withColumn("_k", F.concat_ws("\u0000", "path", "step")),
                                "_k", {"n": F.lit(True)})
    return (failed.withColumn("_k", F.concat_ws("\u0000", "path", "step"))
            .join(numbered, "_k")
            .select((F.col("n") + F.lit(first_error_id - 1)).alias("error_id"), "run_id",
                    "filename", F.lit("move").alias("stage"),
                    F.col("error").alias("error_message"),
                    clock_column(clock).alias("created_at")))


def review_reason(confidence: Column, threshold: float) -> Column:
    """Flag reason such as 'low confidence (0.5700 < 0.6000)'."""
    return F.format_string("low confidence (%.4f < %.4f)", confidence, F.lit(float(threshold)))


def flag_for_review(predictions: DataFrame, threshold: float = schemas.DEFAULT_THRESHOLD,
                    clock: dt.datetime | Column | None = None) -> DataFrame:
    """A pending flag for every normalised prediction strictly below the threshold.

    Non-flag columns of the input (ids, paths) are carried along.
    """
    conf = F.col("confidence")
    keep = [c for c in predictions.columns
            if c not in ("confidence", "predicted_class", "is_low_confidence", "source_type",
                         "notes", "model_version", "scored_at", "processed_at")]
    return predictions.where(conf < F.lit(threshold)).select(
        *keep,
        review_reason(conf, threshold).alias("reason"),
        F.col("predicted_class").alias("suggested_label"),
        F.lit(None).cast("string").alias("human_label"),
        F.lit(PENDING).alias("status"),
        clock_column(clock).alias("created_at"),
        F.lit(None).cast("timestamp").alias("reviewed_at"))


def review_flag_records(batch: DataFrame, threshold: float = schemas.DEFAULT_THRESHOLD,
                        clock: dt.datetime | Column | None = None) -> DataFrame:
    """``review_flags`` rows of a run: one pending flag per low-confidence prediction."""
    flagged = batch.where(F.col("review_id").isNotNull())
    return flag_for_review(flagged.select("review_id", "run_id", "file_id", "confidence",
                                          "predicted_class"), threshold, clock).select(
        "review_id", "run_id", "file_id", "reason", "suggested_label", "human_label", "status",
        "created_at", "reviewed_at")


def exact_mean_4(confidence: Column) -> Column:
    """Aggregate: mean of 4-decimal values, rounded exactly to 4 decimals, halves to even; 0.0 if none.

    Values are summed as integer units of 0.0001, so the mean is exact and
    does not depend on the order in which tasks combine their sums.
    """
    units = F.sum(numeric.round_half_even_units(confidence, 4))
    n = F.count(confidence)
    q = F.floor(units / n).cast("long")
    rem = units - q * n
    up = (rem * 2 > n) | ((rem * 2 == n) & (F.pmod(q, F.lit(2)) == 1))
    rounded = (q + F.when(up, 1).otherwise(0)) / F.lit(10000.0)
    return F.when(n > 0, rounded).otherwise(F.lit(0.0))


def run_rollup(batch: DataFrame, run_id: str, started_at: dt.datetime | Column | None = None,
               finished_at: dt.datetime | Column | None = None,
               extra: Sequence[Column] = ()) -> DataFrame:
    """The run's totals: candidates, successes, failures and exact mean confidence of successes.

    A global aggregate, so an empty inbox still gives its one row of zeros.
    ``extra`` aggregates (aliased) are computed in the same pass.
    """
    ok = F.col("status") == PROCESSED
    started = clock_column(started_at)
    finished = clock_column(finished_at) if finished_at is not None else started
    out = batch.agg(
        F.count(F.lit(1)).alias("total_files"),
        F.count_if(ok).alias("successful_files"),
        exact_mean_4(F.when(ok, F.col("confidence"))).alias("avg_confidence"),
        *extra)
    return out.select(
        F.lit(run_id).alias("run_id"), started.alias("started_at"),
        F.greatest(finished, started).alias("finished_at"),
        "total_files", "successful_files",
        (F.col("total_files") - F.col("successful_files")).alias("failed_files"),
        "avg_confidence", *[c for c in out.columns if c not in (
            "total_files", "successful_files", "avg_confidence")])


def runs_record(rollup: DataFrame, notes: str | None = None) -> DataFrame:
    """The ``runs`` row of a run from its rollup."""
    return rollup.withColumn("notes", F.lit(notes).cast("string"))


ROUTE_COLUMNS = ("path", "file_id", "step", "destination")


def plan_file_routing(batch: DataFrame, stored_files: DataFrame | None, run_id: str,
                      processed_dir: str = "processed", review_dir: str = "review",
                      archive_dir: str | None = None) -> DataFrame:
    """Where each candidate goes: a review copy for flagged files, then a move that never overwrites.

    With an ``archive_dir``, every moved file is copied there too, under its new name.

    A candidate keeps its name in ``processed/`` unless a stored file or an
    earlier candidate already took it; then it gets ``<stem>_<file_id><suffix>``.
    Only the first candidate of a name can keep it, so the rule is settled
    with one aggregate per name.  A fallback name can equal a later
    candidate's own name; those rare chains are resolved by iterating on the
    (usually empty) set of such links until nothing changes.
    """
    cands = batch.select("path", "file_id", "filename", "review_flagged",
                         F.concat(paths.stem(F.col("filename")), F.lit("_"),
                                  F.col("file_id").cast("string"),
                                  paths.suffix(F.col("filename"))).alias("fallback"))
    first = cands.groupBy("filename").agg(F.min("file_id").alias("_first_id"))
    taken = cands.join(first, "filename", "left")
    if stored_files is not None:
        names = (stored_files.select(F.col("filename")).where(F.col("filename").isNotNull())
                 .distinct().withColumn("_stored", F.lit(True)))
        taken = taken.join(names, "filename", "left")
    else:
        taken = taken.withColumn("_stored", F.lit(None).cast("boolean"))
    resolved = taken.withColumn(
        "_fallback", (F.col("file_id") != F.col("_first_id")) | F.coalesce("_stored", F.lit(False)))
    q = cands.select(F.col("fallback").alias("filename"), F.col("file_id").alias("_q"))
    links = (cands.select("filename", F.col("file_id").alias("_p")).join(q, "filename")
             .where(F.col("_q") < F.col("_p")).select("_p", "_q"))
    if not links.isEmpty():
        resolved = materialize(resolved)
        while True:
            fallen = resolved.where("_fallback").select(F.col("file_id").alias("_q"))
            newly = (links.join(fallen, "_q", "left_semi").select(F.col("_p").alias("file_id"))
                     .distinct().withColumn("_new", F.lit(True)))
            updated = materialize(
                resolved.join(newly, "file_id", "left")
                .withColumn("_fallback", F.col("_fallback") | F.coalesce("_new", F.lit(False)))
                .drop("_new"))
            if updated.where("_fallback").count() == resolved.where("_fallback").count():
                resolved = updated
                break
            resolved = updated
    move = resolved.select(
        "path", "file_id", F.lit("move").alias("step"),
        F.concat(F.lit(processed_dir + "/"),
                 F.when(F.col("_fallback"), F.col("fallback")).otherwise(F.col("filename")))
        .alias("destination"))
    copy = resolved.where(F.col("review_flagged")).select(
        "path", "file_id", F.lit("review_copy").alias("step"),
        F.concat(F.lit(f"{review_dir}/{run_id}/"), F.col("filename")).alias("destination"))
    plan = copy.unionByName(move)
    if archive_dir is None:
        return plan
    name = F.substring("destination", len(processed_dir) + 2, 1 << 30)
    return plan.unionByName(move.select(
        "path", "file_id", F.lit("archive_copy").alias("step"),
        F.concat(F.lit(archive_dir + "/"), name).alias("destination")))


def file_results(batch: DataFrame, routed: DataFrame | None = None) -> DataFrame:
    """Per candidate: status, stage, error, prediction, flags and the outcome of moving the file.

    Without routing outcomes the move columns are NULL.  A failed move turns
    a processed file into a failure at stage ``move``; an already failed file
    keeps its first stage.
    """
    base = batch.select("file_id", "path", "filename", "status", "stage", "error",
                        "predicted_class", "confidence", "is_low_confidence", "review_flagged")
    if routed is None:
        return base.withColumn("move_status", F.lit(None).cast("string")) \
                   .withColumn("move_error", F.lit(None).cast("string"))
    moves = routed.where(F.col("step") == "move").select(
        "file_id", F.when(F.col("success"), F.lit("moved")).otherwise(F.lit("failed"))
        .alias("move_status"), F.col("error").alias("move_error"))
    joined = base.join(moves, "file_id", "left")
    move_failed = F.col("move_status") == "failed"
    first_failure = move_failed & (F.col("status") == PROCESSED)
    return joined.select(
        "file_id", "path", "filename",
        F.when(first_failure, F.lit(FAILED)).otherwise(F.col("status")).alias("status"),
        F.when(first_failure, F.lit("move")).otherwise(F.col("stage")).alias("stage"),
        F.when(first_failure, F.col("move_error")).otherwise(F.col("error")).alias("error"),
        "predicted_class", "confidence", "is_low_confidence", "review_flagged",
        "move_status", "move_error")
