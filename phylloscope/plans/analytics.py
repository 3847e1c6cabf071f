"""Analytics jobs over the lineage tables, for all runs unless a run id is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phylloscope.operators import analytics as A
from phylloscope.operators import browse as B
from phylloscope.operators import comparison as C
from phylloscope.operators import runs as R
from phylloscope.operators import timeline
from phylloscope.session import configure
from phylloscope.sources import tables as S


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    found = S.read_tables(spark, tables_dir, *names)
    return [found[n] for n in names]


def _predictions(spark: SparkSession, tables_dir: str, run_id: str | None) -> DataFrame:
    (predictions,) = _read(spark, tables_dir, "predictions")
    return S.run_filter(predictions, run_id)


def disease_counts(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    return A.disease_counts(_predictions(spark, tables_dir, run_id))


def healthy_vs_diseased(spark: SparkSession, tables_dir: str,
                        run_id: str | None = None) -> DataFrame:
    return A.healthy_vs_diseased(_predictions(spark, tables_dir, run_id))


def confidence_by_class(spark: SparkSession, tables_dir: str,
                        run_id: str | None = None) -> DataFrame:
    return A.confidence_by_class(_predictions(spark, tables_dir, run_id))


def low_confidence_rate(spark: SparkSession, tables_dir: str,
                        run_id: str | None = None) -> DataFrame:
    return A.low_confidence_rate(_predictions(spark, tables_dir, run_id))


def predictions_over_time(spark: SparkSession, tables_dir: str,
                          run_id: str | None = None) -> DataFrame:
    return A.predictions_over_time(_predictions(spark, tables_dir, run_id))


def low_confidence_trend(spark: SparkSession, tables_dir: str,
                         run_id: str | None = None) -> DataFrame:
    return A.low_confidence_trend(_predictions(spark, tables_dir, run_id))


def failure_counts(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    runs, errors = _read(spark, tables_dir, "runs", "errors")
    return A.failure_counts(S.run_filter(runs, run_id), S.run_filter(errors, run_id))


def overview_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.overview_totals(*_read(spark, tables_dir, "runs", "predictions", "review_flags"))


def confidence_distribution(spark: SparkSession, tables_dir: str,
                            run_id: str | None = None) -> DataFrame:
    return A.confidence_distribution(_predictions(spark, tables_dir, run_id))


def confidence_histogram(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                         bins: int = 20) -> DataFrame:
    return A.confidence_histogram(_predictions(spark, tables_dir, run_id), bins)


def predicted_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.predicted_classes(_predictions(spark, tables_dir, None))


def top_classes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return A.top_classes(_predictions(spark, tables_dir, None), k)


def model_version_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.model_version_summary(_predictions(spark, tables_dir, None))


def latest_prediction_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.latest_prediction_per_file(_predictions(spark, tables_dir, None))


def approx_confidence_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_confidence_quantiles(_predictions(spark, tables_dir, None))


def error_counts_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    (errors,) = _read(spark, tables_dir, "errors")
    return A.error_counts_by_stage(errors)


def approx_distinct_paths_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    (observations,) = _read(spark, tables_dir, "file_observations")
    return A.approx_distinct_paths_daily(observations)


def scan_run(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Predictions of one run, or of all runs when none is named."""
    (predictions,) = _read(spark, tables_dir, "predictions")
    return S.scan_run(predictions, run_id)


def latest_run_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    (runs,) = _read(spark, tables_dir, "runs")
    return S.latest_run_id(runs)


def recent_runs(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    (runs,) = _read(spark, tables_dir, "runs")
    return R.recent_runs(runs, n)


def run_summaries(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    return R.run_summaries(*_read(spark, tables_dir, "runs", "files", "predictions", "errors"),
                           limit=limit)


def latest_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latest_run_summary(*_read(spark, tables_dir, "runs", "predictions"))


def run_report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.run_report_summary(*_read(spark, tables_dir, "runs", "files", "predictions",
                                       "errors", "review_flags"))


def run_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.run_consistency_audit(*_read(spark, tables_dir, "runs", "files", "predictions",
                                          "errors"))


def prediction_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.prediction_details(*_read(spark, tables_dir, "predictions", "files"))


def search_predictions(spark: SparkSession, tables_dir: str, search_text: str = " Spot ",
                       selected_class: str = "All", min_confidence: float = 0.55) -> DataFrame:
    details = B.prediction_details(*_read(spark, tables_dir, "predictions", "files"))
    return B.search_predictions(details, search_text, selected_class, min_confidence)


def format_for_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    details = B.unordered_details(*_read(spark, tables_dir, "predictions", "files"))
    return B.format_for_display(details)


def class_drift_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    from phylloscope.operators.monitoring import class_drift_weekly as drift
    return drift(_predictions(spark, tables_dir, None))


def file_rescore_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    from phylloscope.operators.monitoring import file_rescore_gaps as gaps
    return gaps(_predictions(spark, tables_dir, None))


def daily_run_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    from phylloscope.operators.monitoring import daily_run_activity as activity
    (runs,) = _read(spark, tables_dir, "runs")
    return activity(runs)


def disease_trend_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.disease_trend_alerts(_predictions(spark, tables_dir, None))


def model_disagreement_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.model_disagreement_rate(_predictions(spark, tables_dir, None))


def model_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.model_scorecard(*_read(spark, tables_dir, "predictions", "review_flags"))


def file_audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.file_audit_trail(*_read(spark, tables_dir, "files", "predictions", "errors",
                                            "review_flags"))
