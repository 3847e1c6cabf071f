"""Stored totals after additions, repeats and purges against figures over all predictions."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from phylloscope.operators import analytics, totals
from phylloscope.sinks import totals as stored
from phylloscope.sources.tables import read_table

FIGURES = ("disease_counts", "healthy_vs_diseased", "confidence_by_class", "low_confidence_rate",
           "predictions_over_time", "low_confidence_trend")


def rounded(frame):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in frame.collect()), key=repr)


@pytest.fixture(scope="module")
def predictions(spark, sf0001):
    rows = read_table(spark, sf0001, "predictions")
    # Odd rows made up for the test: no run, an empty run id, no values at all.
    odd = rows.limit(3).withColumns({"run_id": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double")})
    blank = rows.limit(2).withColumns({"run_id": F.lit(""), "predicted_class": F.lit(None).cast("string"),
                                       "processed_at": F.lit(None).cast("timestamp")})
    return rows.union(odd).union(blank).union(blank).cache()


def test_figures_from_totals_equal_those_from_predictions(spark, predictions):
    for rows in (predictions, predictions.limit(0)):
        kept = totals.run_totals(rows)
        for name in FIGURES:
            whole, summed = getattr(analytics, name)(rows), getattr(totals, name)(kept)
            assert summed.dtypes == whole.dtypes, name
            assert rounded(summed) == rounded(whole), name


def test_updates_follow_additions_repeats_and_purges(spark, predictions, scratch, monkeypatch):
    monkeypatch.setattr(stored, "WHOLE", 3)
    path = f"{scratch}/totals"
    assert stored.read_totals(spark, path).count() == 0
    runs = predictions.select("run_id").distinct()
    some = runs.where("run_id IS NULL OR pmod(hash(run_id), 2) = 0")
    others = runs.where("run_id IS NOT NULL AND pmod(hash(run_id), 2) = 1")

    def check(left):
        assert rounded(stored.read_totals(spark, path)) == rounded(totals.run_totals(left))

    stored.update_totals(predictions, some, path)
    check(predictions.where("run_id IS NULL OR pmod(hash(run_id), 2) = 0"))
    stored.update_totals(predictions, others, path)
    stored.update_totals(predictions, others, path)
    check(predictions)
    left = predictions.where("pmod(hash(run_id), 2) = 1")
    stored.update_totals(left, some, path)
    check(left)
    # An update that was cut off has no end mark: readers leave it out and the next one replaces it.
    left.limit(0).select("run_id").write.parquet(f"{path}/update=5")
    os.remove(f"{path}/update=5/_SUCCESS")
    check(left)
    stored.update_totals(predictions, some, path)
    check(predictions)
    assert stored.finished_updates(spark, path) == [1, 2, 3, 4, 5]
