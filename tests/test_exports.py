"""Exports: report JSON documents, single CSV files, Markdown reports and the report bundle."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os

from phylloscope.operators import runs as R
from phylloscope.plans import reports
from phylloscope.sinks import reports as K
from phylloscope.sources.tables import read_lineage


def _keys_sorted(value) -> bool:
    if isinstance(value, dict):
        return list(value) == sorted(value) and all(_keys_sorted(v) for v in value.values())
    if isinstance(value, list):
        return all(_keys_sorted(v) for v in value)
    return True


def test_report_json_matches_summary(spark, sf001, scratch):
    docs = {r.run_id: json.loads(r.summary_json) for r in
            reports.export_report_json(spark, sf001, f"{scratch}/json").collect()}
    summary = {r.run_id: r for r in R.run_report_summary(*read_lineage(spark, sf001).values())
               .collect()}
    assert set(docs) == set(summary)
    for run_id, doc in docs.items():
        s = summary[run_id]
        assert _keys_sorted(doc)
        assert set(doc) == {"average_confidence", "low_confidence_rate", "processed_counts",
                            "review_queue_count", "run_id", "run_metadata", "success_failure",
                            "top_classes"}
        assert "notes" in doc["run_metadata"] and "finished_at" in doc["run_metadata"]
        if s.finished_at is None:
            assert doc["run_metadata"]["finished_at"] is None
        else:
            parsed = dt.datetime.fromisoformat(doc["run_metadata"]["finished_at"])
            assert parsed.replace(tzinfo=None) == s.finished_at
        assert doc["processed_counts"]["files_discovered"] == s.files_discovered
        assert doc["success_failure"]["errors_logged"] == s.errors_logged
        assert [(c["predicted_class"], c["count"]) for c in doc["top_classes"]] == [
            (c.predicted_class, c["count"]) for c in s.top_classes]
        assert doc["average_confidence"] == s.average_confidence
    lines = spark.read.text(f"{scratch}/json").count()
    assert lines == len(docs)


def test_markdown_reports(spark, sf001):
    summary = R.run_report_summary(*read_lineage(spark, sf001).values())
    docs = {r.run_id: r.report_markdown for r in K.render_run_reports(summary).collect()}
    assert len(docs) == summary.count()
    for text in docs.values():
        assert text.startswith("# Triage report for run ")
        assert "## Most frequent disease classes" in text
        assert "healthy |" not in text.lower().replace("unhealthy", "")


def test_report_bundle_for_latest_run(spark, sf001, scratch):
    manifest = {r.artifact: r.path for r in
                reports.export_report_bundle(spark, sf001, destination=scratch).collect()}
    for name in ("summary_json", "report_markdown", "disease_counts", "confidence_by_class",
                 "predictions_over_time", "review_queue"):
        assert os.path.isfile(manifest[name].removeprefix("file:")), name
    with open(manifest["summary_json"].removeprefix("file:"), encoding="utf-8") as handle:
        doc = json.loads(handle.read())
    latest = reports.latest_run_id(read_lineage(spark, sf001)["runs"]).first().run_id
    assert doc["run_id"] == latest
