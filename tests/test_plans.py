"""Physical plans: classification stays in the JVM, scans are pruned, windows are partitioned."""

from __future__ import annotations

import pytest

from phylloscope.plans import analytics, inbox, review

LAZY_JOBS = {name: getattr(module, name) for module, names in (
    (analytics, ("disease_counts", "healthy_vs_diseased", "confidence_by_class",
                 "low_confidence_rate", "predictions_over_time", "low_confidence_trend",
                 "failure_counts", "overview_totals", "confidence_histogram", "predicted_classes",
                 "top_classes", "model_version_summary", "latest_prediction_per_file",
                 "approx_confidence_quantiles", "error_counts_by_stage",
                 "approx_distinct_paths_daily", "scan_run", "latest_run_id", "recent_runs",
                 "run_summaries", "latest_run_summary", "run_report_summary",
                 "run_consistency_audit", "prediction_details", "search_predictions",
                 "format_for_display", "class_drift_weekly", "file_rescore_gaps")),
    (review, ("recent_review_queue", "pending_review_details", "unflagged_low_confidence",
              "apply_review_decisions", "review_outcomes_by_class", "approx_review_turnaround",
              "review_threshold_sweep")),
    (inbox, ("discover_files", "validate_images", "classify_by_keyword", "classify_by_hash",
             "normalize_predictions", "flag_for_review")),
) for name in names}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["classify_by_keyword", "classify_by_hash",
                                  "normalize_predictions", "flag_for_review", "discover_files"])
def test_no_python_in_rule_classification_and_parsing(spark, sf001, name):
    plan = _plan(LAZY_JOBS[name](spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_windows_are_partitioned(spark, sf001, name):
    lines = _plan(LAZY_JOBS[name](spark, sf001)).splitlines()
    for i, line in enumerate(lines):
        if "Window [" in line:
            below = next((x for x in lines[i + 1:] if "Exchange" in x), "")
            assert "SinglePartition" not in below, (name, line)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(analytics.disease_counts(spark, sf001))
    assert "ReadSchema: struct<predicted_class:string>" in plan
    plan = _plan(analytics.scan_run(spark, sf001, run_id="run-x"))
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,run-x)]" in plan


def test_only_valid_candidates_reach_the_jpeg_walk(spark, sf001):
    plan = _plan(inbox.image_metadata(spark, sf001))
    # One walk over leading bytes and one over the files whose frame lies beyond them; no copies of either.
    late, early = [line for line in plan.splitlines() if "ArrowEvalPython" in line]
    assert early.count("_jpeg_frames(") == late.count("_late_jpeg_frames(") == 1
    assert "substring(" in early
