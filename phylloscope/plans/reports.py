"""Report jobs: JSON summaries, Markdown documents, the per-run bundle and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phylloscope.operators import analytics as A
from phylloscope.operators import review as V
from phylloscope.operators import runs as R
from phylloscope.plans.analytics import _read
from phylloscope.session import fresh_dir, materialize
from phylloscope.sinks import exports
from phylloscope.sinks import reports as K
from phylloscope.sources.tables import latest_run_id, run_filter

LINEAGE = ("runs", "files", "predictions", "errors", "review_flags")


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.run_report_summary(*_read(spark, tables_dir, *LINEAGE))


def export_report_json(spark: SparkSession, tables_dir: str, destination: str | None = None
                       ) -> DataFrame:
    """Each run's report summary as one JSON document, also written one document per run."""
    docs = materialize(exports.report_json(_summary(spark, tables_dir)))
    exports.write_json_lines(docs, "summary_json",
                             destination or f"{fresh_dir(spark, 'report_json')}/summaries")
    return docs


def render_run_reports(spark: SparkSession, tables_dir: str, destination: str | None = None
                       ) -> DataFrame:
    """One Markdown report per run, also written one document per run."""
    docs = materialize(K.render_run_reports(_summary(spark, tables_dir)))
    exports.write_documents(docs, "report_markdown",
                            destination or f"{fresh_dir(spark, 'report_markdown')}/reports")
    return docs


def export_report_bundle(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                         destination: str | None = None) -> DataFrame:
    """Write one run's report bundle; the latest run by default, nothing if there are no runs.

    The bundle holds the summary JSON, the Markdown report and CSVs of
    disease counts, confidence by class, daily predictions and the pending
    review queue, plus the data behind the charts (healthy split, daily
    low-confidence trend and confidence histogram).  Returns a manifest.
    """
    runs, files, predictions, errors, flags = _read(spark, tables_dir, *LINEAGE)
    if run_id is None:
        first = latest_run_id(runs).first()
        if first is None:
            return spark.createDataFrame([], "run_id string, artifact string, path string")
        run_id = first["run_id"]
    folder = f"{destination or fresh_dir(spark, 'report_bundle')}/reports/{run_id}"
    run_preds = run_filter(predictions, run_id)
    summary = materialize(R.run_report_summary(run_filter(runs, run_id), run_filter(files, run_id),
                                               run_preds, run_filter(errors, run_id),
                                               run_filter(flags, run_id)))
    artifacts = {
        "summary_json": exports.report_json(summary).select("summary_json"),
        "report_markdown": K.render_run_reports(summary).select("report_markdown"),
        "disease_counts": A.disease_counts(run_preds),
        "confidence_by_class": A.confidence_by_class(run_preds),
        "predictions_over_time": A.predictions_over_time(run_preds),
        "review_queue": V.recent_review_queue(flags, files, limit=None, run_id=run_id),
        "healthy_vs_diseased": A.healthy_vs_diseased(run_preds),
        "low_confidence_trend": A.low_confidence_trend(run_preds),
        "confidence_histogram": A.confidence_histogram(run_preds),
    }
    rows = []
    for name, df in artifacts.items():
        if name in ("summary_json", "report_markdown"):
            ext = "json" if name == "summary_json" else "md"
            path = exports.export_text(df, f"{folder}/{name}.{ext}")
        else:
            path = exports.export_csv(df, f"{folder}/{name}.csv")
        rows.append((run_id, name, path))
    return spark.createDataFrame(rows, "run_id string, artifact string, path string")


def export_csv(spark: SparkSession, tables_dir: str, destination: str | None = None
               ) -> DataFrame:
    """Export the labeling worksheet as one CSV file; returns the file's path and row count."""
    worksheet = materialize(V.review_template(*_read(spark, tables_dir, "review_flags", "files",
                                                     "predictions")))
    path = exports.export_csv(worksheet, destination or
                              f"{fresh_dir(spark, 'export_csv')}/review_worksheet.csv")
    return worksheet.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(path).alias("path"), "rows")
