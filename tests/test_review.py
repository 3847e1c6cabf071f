"""Review queue: decisions, worksheet branches, calibration, threshold sweep and quantiles."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from phylloscope import schemas
from phylloscope.operators import review as V
from phylloscope.plans import review as jobs
from phylloscope.sources.tables import read_table
from tests.conftest import data_root

T0 = dt.datetime(2026, 1, 1)  # naive times are UTC: the tests run with TZ=UTC


def _t(h):
    return T0 + dt.timedelta(hours=h)


def _flags(spark, rows):
    return spark.createDataFrame(rows, schemas.REVIEW_FLAGS)


def test_apply_review_decisions(spark):
    flags = _flags(spark, [
        (1, "r", 1, "x", "rust", None, "pending", _t(0), None),
        (2, "r", 2, "x", "scab", None, "Pending", _t(0), None),
        (3, "r", 3, "x", "scab", "scab", "reviewed", _t(0), _t(1)),
        (4, "r", 4, "x", "blight", None, "pending", None, None),
        (5, "r", 5, "x", "blight", None, "pending", None, None),
    ])
    decisions = spark.createDataFrame([
        (10, 1, "  Rust　", "reviewed", _t(5)),
        (11, 1, "scab", "rejected", _t(5)),          # same instant, larger id loses
        (9, 1, "blight", "reviewed", _t(6)),
        (12, 2, "scab", "reviewed", _t(2)),          # flag is not exactly 'pending'
        (13, 3, "rust", "rejected", _t(2)),          # flag already closed
        (14, 4, "   ", "reviewed", _t(2)),           # blank label
        (15, 4, "leaf_spot", "approved", _t(3)),     # unknown status
        (16, 99, "rust", "reviewed", _t(2)),         # unknown flag
        (17, 5, None, "reviewed", _t(1)),
        (18, 5, "blight", "Reviewed", _t(2)),
    ], schemas.REVIEW_DECISIONS)
    out = V.apply_review_decisions(flags, decisions)
    got = {r.review_id: (r.human_label, r.status, r.reviewed_at) for r in out.collect()}
    assert got[1] == ("Rust", "reviewed", _t(5))
    assert got[2] == (None, "Pending", None)
    assert got[3] == ("scab", "reviewed", _t(1))
    assert got[4] == (None, "pending", None)
    assert got[5] == (None, "pending", None)
    assert out.count() == 5
    again = V.apply_review_decisions(out, decisions)
    assert sorted(again.collect()) == sorted(out.collect())


def test_review_template_falls_back_when_nothing_is_pending(spark):
    files = spark.createDataFrame([(1, "a.jpg"), (2, "b.jpg")], "file_id long, filename string")
    preds = spark.createDataFrame([
        (1, "r", 1, "rust", 0.5, "stub-v1", True, "stub_hash", _t(1)),
        (2, "r", 2, "scab", 0.55, "stub-v1", True, "stub_hash", _t(2)),
    ], schemas.PREDICTIONS)
    closed = _flags(spark, [(7, "r", 1, "x", "rust", "rust", "reviewed", _t(0), _t(1))])
    rows = V.review_template(closed, files, preds).collect()
    assert [(r.review_id, r.file_id, r.filename, r.status) for r in rows] == [
        (None, 2, "b.jpg", "pending")]
    pending = _flags(spark, [(8, "r", 1, "x", "rust", None, "pending", _t(0), None)])
    rows = V.review_template(pending, files, preds).collect()
    assert [(r.review_id, r.file_id, r.predicted_class) for r in rows] == [(8, 1, "rust")]


def _isotonic_brute(x, y):
    """Weighted-free isotonic fit by the max-min formula, for small inputs."""
    order = np.argsort(x, kind="mergesort")
    xs, ys = np.asarray(x)[order], np.asarray(y, dtype=float)[order]
    ux = np.unique(xs)
    sums = np.array([ys[xs == u].sum() for u in ux])
    cnts = np.array([(xs == u).sum() for u in ux])
    fit = {}
    for i, u in enumerate(ux):
        best = -np.inf
        for a in range(i + 1):
            low = np.inf
            for b in range(i, len(ux)):
                low = min(low, sums[a:b + 1].sum() / cnts[a:b + 1].sum())
            best = max(best, low)
        fit[u] = best
    return fit


def test_calibrate_confidence_is_isotonic_least_squares(spark):
    rng = np.random.default_rng(3)
    n = 120
    conf = np.round(rng.uniform(0.3, 0.99, n), 2)
    agree = rng.uniform(size=n) < conf
    flags = _flags(spark, [(i, "r", i, "x", "rust", " RUST " if a else "scab", "reviewed",
                            _t(0), _t(1)) for i, a in enumerate(agree)])
    preds = spark.createDataFrame(
        [(1000 + i, "r", i, "rust", float(c), "m1", bool(c < 0.6), "model", _t(0))
         for i, c in enumerate(conf)], schemas.PREDICTIONS)
    got = {r.confidence: (r.calibrated, r.n) for r in
           V.calibrate_confidence(flags, preds).collect()}
    expected = _isotonic_brute(conf, agree.astype(float))
    assert set(got) == set(float(k) for k in expected)
    for k, v in expected.items():
        assert abs(got[float(k)][0] - v) < 1e-9
    values = [got[k][0] for k in sorted(got)]
    assert all(a <= b + 1e-12 for a, b in zip(values, values[1:]))


def test_review_threshold_sweep_brute_force(spark, sf001):
    preds = pd.read_parquet(os.path.join(sf001, "predictions.parquet"))
    flags = pd.read_parquet(os.path.join(sf001, "review_flags.parquet"))
    rows = {r.threshold: r for r in jobs.review_threshold_sweep(spark, sf001).collect()}
    conf = preds["confidence"].dropna()
    reviewed = flags[(flags["status"] == "reviewed")
                     & flags["human_label"].fillna("").str.strip().ne("")]
    joined = reviewed.merge(preds[preds["confidence"].notna()], on=["run_id", "file_id"])
    joined = joined.drop_duplicates(["review_id", "prediction_id"])
    y = (joined["human_label"].str.strip().str.lower()
         == joined["suggested_label"].fillna("<null>").str.strip().str.lower())
    for i in range(10):
        t = round(0.5 + 0.05 * i, 2)
        r = rows[t]
        assert abs(r.flagged_share - (conf < t).mean()) < 1e-12
        below = joined["confidence"] < t
        assert r.reviewed_below == int(below.sum())
        assert r.corrected_below == int((below & ~y).sum())


def _rank_ok(values, v, q, n):
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_approx_quantiles_meet_rank_error(spark, sf001):
    preds = pd.read_parquet(os.path.join(sf001, "predictions.parquet"))
    preds = preds[preds["confidence"].notna()]
    from phylloscope.plans import analytics
    for r in analytics.approx_confidence_quantiles(spark, sf001).collect():
        g = preds[(preds["model_version"].fillna("<null>") == ("<null>" if r.model_version is None else r.model_version))
                  & (preds["predicted_class"].fillna("<null>") == ("<null>" if r.predicted_class is None else r.predicted_class))]
        vals = list(g["confidence"])
        assert r.n == len(vals)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, v, q, len(vals)), (r, q)


def test_review_turnaround_meets_rank_error(spark, sf001):
    flags = pd.read_parquet(os.path.join(sf001, "review_flags.parquet"))
    for r in jobs.approx_review_turnaround(spark, sf001).collect():
        g = flags[(flags["status"] == r.status) & flags["created_at"].notna()
                  & flags["reviewed_at"].notna()]
        hours = list((g["reviewed_at"] - g["created_at"]).dt.total_seconds() / 3600)
        assert r.n == len(hours)
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            assert any(abs(v - h) < 1e-9 for h in hours)
            below = sum(1 for h in hours if h < v - 1e-9)
            at = sum(1 for h in hours if h <= v + 1e-9)
            assert below <= (q + 0.01) * len(hours) and at >= (q - 0.01) * len(hours)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_review_queue_by_chance_of_error(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    flags, predictions = (read_table(spark, tables_dir, n) for n in ("review_flags", "predictions"))
    points: dict = {}
    for r in V.calibrate_confidence(flags, predictions).collect():
        points.setdefault(r.model_version, []).append((r.confidence, r.calibrated))
    latest: dict = {}
    for r in predictions.collect():
        age = (r.processed_at is not None, r.processed_at, r.prediction_id)
        key = (r.run_id, r.file_id)
        if key not in latest or age > latest[key][0]:
            latest[key] = (age, r.model_version, r.confidence)
    expected = []
    for f in flags.where("status = 'pending'").collect():
        _, version, confidence = latest.get((f.run_id, f.file_id), (None, None, None))
        chance = None
        if version in points and version is not None and confidence is not None:
            fitted = sorted(points[version])
            value = ([c for at, c in fitted if at <= confidence] or [fitted[0][1]])[-1]
            chance = round(1 - value, 9)
        made = f.created_at.timestamp() if f.created_at else None
        expected.append(((chance is None, -(chance or 0), made is None, -(made or 0), -f.review_id),
                         (f.review_id, f.run_id, f.file_id, f.suggested_label, version, confidence, chance)))
    expected.sort(key=lambda e: e[0])
    got = [tuple(r) for r in V.prioritize_review_queue(flags, predictions).collect()]
    assert len(got) > 0
    assert got == [(i, *row) for i, (_, row) in enumerate(expected, 1)]


def test_review_queue_without_reviews(spark):
    flags = spark.createDataFrame([(1, "r", 1, "rust", None, "pending", None)],
                                  "review_id long, run_id string, file_id long, suggested_label string, "
                                  "human_label string, status string, created_at timestamp")
    none = spark.createDataFrame([], "prediction_id long, run_id string, file_id long, model_version string, "
                                     "confidence double, processed_at timestamp")
    assert [tuple(r) for r in V.prioritize_review_queue(flags, none).collect()] == [
        (1, 1, "r", 1, "rust", None, None, None)]
    assert V.prioritize_review_queue(flags.limit(0), none).count() == 0
