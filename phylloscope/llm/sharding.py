"""Place records into weighted shards by rendezvous hashing of a stable key.

Every (key, shard) pair gets a pseudo-random score and the record goes to the
shard with the highest one.  The score of a pair does not depend on the other
shards, so adding a shard moves records only into it, and removing one moves
only its own records.  All of it is built-in column arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Numbering groups per shard; each group is numbered on its own, so one shard's
# rows are never ordered in a single task.
SLOT_GROUPS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that ``key`` belongs to; NULL is a key like any other.

    With u uniform in (0, 1), ``-w / ln(u)`` is highest for a shard with
    probability proportional to its weight w.
    """
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("weights must be non-negative and not all zero")
    scores = []
    for shard, weight in enumerate(weights):
        mixed = F.xxhash64(F.xxhash64(key, F.lit(shard)), F.lit(shard))
        uniform = (F.shiftrightunsigned(mixed, 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
        scores.append(F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"),
                               F.lit(shard).alias("shard")))
    best = scores[0] if len(scores) == 1 else F.greatest(*scores)
    return best["shard"]


def shard_records(records: DataFrame, key: str, weights: Sequence[float],
                  payload: dict[str, Column] | None = None,
                  groups: int = SLOT_GROUPS) -> DataFrame:
    """Shard of each record, its gapless slot in the shard, and its shard after one more is added.

    Returns ``key``, the ``payload`` columns, ``shard``, ``slot`` (from 0 in
    each shard) and ``grown_shard``, the placement with one more shard of mean
    weight.  Repeated keys share a shard and get slots of their own; an empty
    table gives no rows.  Other columns are not read.
    """
    payload = payload or {}
    kept = [f"_payload{i}" for i in range(len(payload))]
    mean = sum(weights) / len(weights)
    group = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(groups)).cast("int")
    placed = records.select(
        F.col(key).alias("_key"), *[c.alias(name) for name, c in zip(kept, payload.values())],
        rendezvous_shard(F.col(key), weights).alias("_shard"),
        rendezvous_shard(F.col(key), [*weights, mean]).alias("_grown"), group.alias("_group"))
    # At most shards x groups rows whatever the input's size, hence the broadcast below.
    before = Window.partitionBy("_shard").orderBy("_group").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_shard", "_group").count()
              .select("_shard", "_group",
                      F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("_shard", "_group").orderBy("_key", *kept)
    numbered = placed.withColumn("_row", F.row_number().over(within) - 1)
    return (numbered.join(F.broadcast(starts), ["_shard", "_group"])
            .select(F.col("_key").alias(key),
                    *[F.col(name).alias(out) for name, out in zip(kept, payload)],
                    F.col("_shard").cast("int").alias("shard"),
                    (F.col("_start") + F.col("_row")).cast("long").alias("slot"),
                    F.col("_grown").cast("int").alias("grown_shard")))
