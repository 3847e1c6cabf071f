"""Run reports: Markdown documents and the per-run report bundle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phylloscope.operators.browse import iso_utc_text

NA = "N/A"


def _time_text(c: str) -> Column:
    return F.coalesce(iso_utc_text(F.col(c)), F.lit(NA))


def _count_line(label: str, c: str) -> Column:
    return F.concat(F.lit(f"| {label} | "), F.col(c).cast("string"), F.lit(" |"))


def report_markdown() -> Column:
    """Markdown text of one run's report summary row (a column expression over its fields)."""
    classes = F.when(F.size("top_classes") > 0, F.array_join(F.transform(
        "top_classes", lambda s: F.concat(F.lit("| "), s["predicted_class"], F.lit(" | "),
                                          s["count"].cast("string"), F.lit(" |"))), "\n"))
    classes = F.coalesce(classes, F.lit("| (no disease predictions) | 0 |"))
    rate = F.format_string("%.2f%%", F.col("low_confidence_rate") * F.lit(100.0))
    mean = F.format_string("%.4f", F.col("average_confidence"))
    lines = [
        F.concat(F.lit("# Triage report for run "), F.col("run_id")),
        F.lit(""),
        F.lit("## Run"),
        F.concat(F.lit("- Started: "), _time_text("started_at")),
        F.concat(F.lit("- Finished: "), _time_text("finished_at")),
        F.concat(F.lit("- Notes: "), F.coalesce(F.col("notes"), F.lit(NA))),
        F.lit(""),
        F.lit("## Counts"),
        F.lit("| Measure | Value |"),
        F.lit("|---|---|"),
        _count_line("Files in run", "total_files"),
        _count_line("Files discovered", "files_discovered"),
        _count_line("Predictions", "predictions_generated"),
        _count_line("Successful files", "successful_files"),
        _count_line("Failed files", "failed_files"),
        _count_line("Errors logged", "errors_logged"),
        _count_line("Pending reviews", "review_queue_count"),
        F.lit(""),
        F.lit("## Confidence"),
        F.concat(F.lit("- Mean confidence: "), mean),
        F.concat(F.lit("- Low-confidence rate: "), rate),
        F.lit(""),
        F.lit("## Most frequent disease classes"),
        F.lit("| Class | Predictions |"),
        F.lit("|---|---|"),
        classes,
    ]
    return F.concat_ws("\n", *lines)


def render_run_reports(summary: DataFrame) -> DataFrame:
    """One Markdown document per run: ``run_id, report_markdown``."""
    return summary.select("run_id", report_markdown().alias("report_markdown"))
