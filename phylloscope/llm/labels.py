"""Choose the labelled rows that a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """A stable fold from 0 to ``folds - 1`` by the key's text; NULL keys are in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def learning_rows(labels: DataFrame, key: str, label: str, folds: int, held_out: int,
                  most: int) -> DataFrame:
    """``_id`` and ``_label`` (0 or 1) of labelled rows outside the held-out fold, about ``most`` of them.

    A larger table is thinned by a hash of the key, which picks the same rows
    each time.  Rows without a key or label are skipped; of repeated keys the
    higher label counts.
    """
    rows = labels.where((fold(F.col(key), folds) != held_out) & F.col(label).isin(0, 1)
                        & F.col(key).isNotNull())
    share = min(1.0, most / max(1, rows.count()))
    return (rows.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < share * 1_000_000)
            .groupBy(F.col(key).alias("_id")).agg(F.max(label).cast("double").alias("_label")))
