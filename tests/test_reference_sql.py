"""Every query that has reference SQL returns the same rows as DuckDB over the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from phylloscope.plans import analytics, inbox, review, store
from phylloscope.plans.sql import available, reference_sql
from phylloscope.streaming import jobs as streaming
from tests.compare import diff
from tests.conftest import data_root

JOBS = {
    "disease_counts": analytics.disease_counts,
    "healthy_vs_diseased": analytics.healthy_vs_diseased,
    "confidence_by_class": analytics.confidence_by_class,
    "low_confidence_rate": analytics.low_confidence_rate,
    "predictions_over_time": analytics.predictions_over_time,
    "low_confidence_trend": analytics.low_confidence_trend,
    "failure_counts": analytics.failure_counts,
    "overview_totals": analytics.overview_totals,
    "confidence_distribution": analytics.confidence_distribution,
    "confidence_histogram": analytics.confidence_histogram,
    "predicted_classes": analytics.predicted_classes,
    "top_classes": analytics.top_classes,
    "model_version_summary": analytics.model_version_summary,
    "latest_prediction_per_file": analytics.latest_prediction_per_file,
    "error_counts_by_stage": analytics.error_counts_by_stage,
    "latest_run_id": analytics.latest_run_id,
    "scan_run": analytics.scan_run,
    "recent_runs": analytics.recent_runs,
    "run_summaries": analytics.run_summaries,
    "run_report_summary": analytics.run_report_summary,
    "latest_run_summary": analytics.latest_run_summary,
    "run_consistency_audit": analytics.run_consistency_audit,
    "prediction_details": analytics.prediction_details,
    "search_predictions": analytics.search_predictions,
    "format_for_display": analytics.format_for_display,
    "recent_review_queue": review.recent_review_queue,
    "pending_review_details": review.pending_review_details,
    "unflagged_low_confidence": review.unflagged_low_confidence,
    "review_template": review.review_template,
    "apply_review_decisions": review.apply_review_decisions,
    "write_back_corrections": review.write_back_corrections,
    "review_outcomes_by_class": review.review_outcomes_by_class,
    "discover_files": inbox.discover_files,
    "select_paths": inbox.select_paths,
    "classify_by_keyword": inbox.classify_by_keyword,
    "classify_by_hash": inbox.classify_by_hash,
    "normalize_predictions": inbox.normalize_predictions,
    "flag_for_review": inbox.flag_for_review,
    "check_integrity": store.check_integrity,
    "stable_files": streaming.stable_files,
    "once_per_path": streaming.once_per_path,
    "stream_inbox": streaming.stream_inbox,
    "stream_daily_class_counts": streaming.stream_daily_class_counts,
    "stream_error_counts": streaming.stream_error_counts,
    "review_backlog_age": review.review_backlog_age,
    "class_drift_weekly": analytics.class_drift_weekly,
    "file_rescore_gaps": analytics.file_rescore_gaps,
    "inbox_backlog": inbox.inbox_backlog,
    "daily_run_activity": analytics.daily_run_activity,
    "disease_trend_alerts": analytics.disease_trend_alerts,
    "file_audit_trail": analytics.file_audit_trail,
    "model_disagreement_rate": analytics.model_disagreement_rate,
    "model_scorecard": analytics.model_scorecard,
    "disease_spread": review.disease_spread,
}

# Columns a query stamps with the job's clock, left out of the comparison.
CLOCK_COLUMNS = {"flag_for_review": ("created_at", "reviewed_at")}


def test_every_reference_sql_has_a_job():
    assert set(available()) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, folder):
    if name not in available():
        pytest.skip("no reference SQL")
    tables_dir = os.path.join(data_root(), folder)
    df = JOBS[name](spark, tables_dir)
    drop = CLOCK_COLUMNS.get(name, ())
    df = df.select(*[c for c in df.columns if c not in drop])
    only_ours, only_theirs = diff(df, tables_dir, reference_sql(name))
    assert not only_ours and not only_theirs, (
        f"{name}: {sum(only_ours.values())} rows only in Spark, e.g. {list(only_ours)[:3]}; "
        f"{sum(only_theirs.values())} only in DuckDB, e.g. {list(only_theirs)[:3]}")
