"""Stores, moves, streams and reports that must not lose or mix up rows and files."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from phylloscope import schemas
from phylloscope.operators.monitoring import class_drift_weekly
from phylloscope.operators.review import recent_review_queue
from phylloscope.sources.tables import read_lineage
from phylloscope.streaming import jobs


@pytest.mark.parametrize("parts", [3, 0])
def test_streams_read_folders_and_empty_tables(spark, sf0001, scratch, parts):
    errors = read_lineage(spark, sf0001)["errors"]
    (errors.repartition(parts) if parts else errors.limit(0)).write.parquet(f"{scratch}/errors.parquet")
    found = jobs.stream_error_counts(spark, scratch)
    want = jobs.stream_error_counts(spark, sf0001).collect() if parts else []
    assert sorted(found.collect(), key=str) == sorted(want, key=str)


def test_a_missing_week_has_no_previous_share(spark):
    days = [(1, 1), (2, 8), (3, 22)]  # Mondays of January 2024
    rows = spark.createDataFrame([(i, "m", "rust", datetime(2024, 1, d)) for i, d in days],
                                 "prediction_id long, model_version string, predicted_class string, "
                                 "processed_at timestamp")
    found = {r.week.day: r.previous_share for r in class_drift_weekly(rows).collect()}
    assert found == {1: None, 8: 1.0, 22: None}


def test_the_whole_review_queue_is_returned_without_a_limit(spark):
    flags = spark.createDataFrame([(i, "r", i, "pending") for i in range(40)],
                                  "review_id long, run_id string, file_id long, status string")
    for field in schemas.LINEAGE["review_flags"].fields:
        if field.name not in flags.columns:
            flags = flags.selectExpr("*", f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}")
    files = spark.createDataFrame([], schemas.LINEAGE["files"])
    assert recent_review_queue(flags, files, limit=None).count() == 40
    assert recent_review_queue(flags, files).count() == 25


def test_a_late_row_moves_a_done_path_to_its_earlier_stable_moment(spark, scratch):
    at = lambda second: datetime(2024, 5, 1, 12, 0, second)
    def queue(folder, seconds):
        spark.createDataFrame([("/in/a.png", 5, 1, at(s)) for s in seconds], schemas.FILE_OBSERVATIONS) \
            .write.parquet(f"{scratch}/{folder}/file_observations.parquet")
        return jobs.once_per_path(spark, f"{scratch}/{folder}", f"{scratch}/done").collect()
    (first,) = queue("on_time", [10, 12, 14])
    (second,) = queue("with_late_rows", [4, 6, 8, 10, 12, 14])
    assert second.ready_at < first.ready_at
    assert queue("later_only", [30, 32, 34, 36]) == [second]


def test_late_rows_withdraw_a_done_moment(spark, scratch):
    at = lambda second: datetime(2024, 5, 1, 12, 0, second)
    def queue(folder, rows):
        spark.createDataFrame([("/in/a.png", size, size, at(s)) for s, size in rows], schemas.FILE_OBSERVATIONS) \
            .write.parquet(f"{scratch}/{folder}/file_observations.parquet")
        return [r.ready_at for r in jobs.once_per_path(spark, f"{scratch}/{folder}", f"{scratch}/done").collect()]
    assert queue("on_time", [(1, 5), (5, 5)]) == [at(5)]
    # The file was still growing in between.
    assert queue("late", [(3, 4)]) == []
    assert queue("later", [(12, 6), (20, 6)]) == [at(20)]
