"""Streams end as their batch twins, and restarting from a checkpoint repeats and loses nothing."""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil
from collections import Counter

from pyspark.sql import functions as F

from phylloscope import schemas
from phylloscope.streaming import jobs


def _obs(spark, rows):
    base = dt.datetime(2026, 1, 1)  # naive times are UTC: the tests run with TZ=UTC
    return spark.createDataFrame([(p, s, m, base + dt.timedelta(seconds=t)) for p, s, m, t in rows],
                                 schemas.FILE_OBSERVATIONS)


CASES = [
    ("a.jpg", 1, 1, 0), ("a.jpg", 2, 2, 1), ("a.jpg", 2, 2, 2), ("a.jpg", 2, 2, 4),
    ("a.jpg", 2, 2, 4), ("a.jpg", 2, 2, 9),                         # ready at 4, exact repeat
    ("b.jpg", 5, 5, 0), ("b.jpg", 5, 5, 2), ("b.jpg", None, None, 3), ("b.jpg", 5, 5, 4),
    ("b.jpg", 5, 5, 7),                                              # vanished, then ready at 7
    ("c.jpg", 1, 1, 0), ("c.jpg", 1, 9, 3), ("c.jpg", 1, 9, 6),      # touched: ready at 6
    ("d.tmp", 1, 1, 0), ("d.tmp", 1, 1, 10),
    ("e.jpg", 3, 3, 10), ("e.jpg", 3, 3, 0), ("e.jpg", 4, 4, 5),     # out of order: never stable
    ("f.jpg", 1, 1, 3590), ("f.jpg", 1, 1, 3601), ("f.jpg", 2, 2, 3605), ("f.jpg", 2, 2, 7300),
]


def test_daily_counts_restart_does_not_double_count(spark, sf001, scratch):
    base = f"{scratch}/counts"
    a = Counter(map(tuple, jobs.stream_daily_class_counts(spark, sf001, base=base).collect()))
    b = Counter(map(tuple, jobs.stream_daily_class_counts(spark, sf001, base=base).collect()))
    assert a == b and a


def test_stream_inbox_restart(spark, sf001, scratch):
    base = f"{scratch}/inbox"
    a = jobs.stream_inbox(spark, sf001, base=base).count()
    b = jobs.stream_inbox(spark, sf001, base=base).count()
    assert a == b > 0


def _write_part(df, folder: str, name: str) -> None:
    """Write a frame as one Parquet file called ``name`` inside ``folder``."""
    staging = f"{folder}/.staging-{name}"
    df.coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.startswith("part-")][0]
    os.replace(f"{staging}/{part}", f"{folder}/{name}")


def test_daily_counts_take_late_rows_and_replays_once(spark, sf001, scratch):
    preds = spark.read.schema(schemas.PREDICTIONS).parquet(
        os.path.join(sf001, "predictions.parquet"))
    data = f"{scratch}/tables"
    os.makedirs(data)
    early = preds.where(F.col("prediction_id") % 2 == 0)
    # The second file replays some rows of the first and brings the rest, late.
    late = preds.where(F.col("prediction_id") % 2 == 1).unionByName(
        early.where(F.col("prediction_id") % 6 == 0))
    _write_part(early, data, "predictions.parquet")
    base = f"{scratch}/counts"
    jobs.stream_daily_class_counts(spark, data, base=base)
    _write_part(late, data, "predictions-2.parquet")
    got = Counter(map(tuple, jobs.stream_daily_class_counts(spark, data, base=base).collect()))
    want = Counter(map(tuple, preds.where(F.col("processed_at").isNotNull())
                       .groupBy(F.to_date("processed_at").alias("d"), "predicted_class")
                       .agg(F.count_distinct("prediction_id")).collect()))
    assert got == want
