"""Dense 1-based sequence numbers in a global order, computed without a single-partition sort.

The frame is range-partitioned on the order key and sorted within each
partition; each partition counts its own rows in one pass, the per-partition
totals (one small row per partition) give the offsets, and a number is the
partition's offset plus the local count.  The locally numbered frame is
checkpointed first, so that the range boundaries, which come from sampling,
are fixed before offsets are taken from them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phylloscope.session import materialize

_PID = "_seq_partition"


def _flag(name: str) -> str:
    return f"_seq_flag_{name}"


def _local(name: str) -> str:
    return f"_seq_local_{name}"


def sequence_numbers(df: DataFrame, key: str, counters: Mapping[str, Column],
                     order: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Number rows in ascending order of ``order`` then ``key``, once per counter.

    ``key`` must be unique, so the order is total.  For every
    ``name -> condition`` in ``counters`` the result has a column ``name``
    holding the 1-based rank of the row among the rows meeting the
    condition, and NULL on the others.  The result holds ``key`` and the
    counter columns only.
    """
    spark = df.sparkSession
    names = list(counters)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c) for c in (*order, key)]
    staged = (df.select(*[F.col(c) for c in (*order, key)],
                        *[F.coalesce(c, F.lit(False)).alias(_flag(k)) for k, c in counters.items()])
              .repartitionByRange(n, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn(_PID, F.spark_partition_id()))
    key_type = df.schema[key].dataType
    out_schema = T.StructType(
        [T.StructField(key, key_type), T.StructField(_PID, T.IntegerType())]
        + [T.StructField(_local(k), T.LongType()) for k in names])

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        running = dict.fromkeys(names, 0)
        for pdf in batches:
            out = pdf[[key, _PID]].copy()
            for k in names:
                flags = pdf[_flag(k)].astype(bool)
                ranks = flags.cumsum() + running[k]
                out[_local(k)] = pd.array(ranks.where(flags), dtype="Int64")
                running[k] += int(flags.sum())
            yield out

    local = materialize(staged.mapInPandas(number, out_schema))
    totals = {row[_PID]: row for row in local.groupBy(_PID).agg(
        *[F.max(_local(k)).alias(k) for k in names]).collect()}
    result = local
    for k in names:
        offsets, acc = [], 0
        for pid in range(max(totals, default=-1) + 1):
            offsets.append(acc)
            acc += (totals[pid][k] or 0) if pid in totals else 0
        offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets] or [F.lit(0)]),
                              F.col(_PID) + 1) if offsets else F.lit(0).cast("long")
        result = result.withColumn(k, offset + F.col(_local(k)))
    return result.select(key, *names)
