"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phylloscope.session import discard_dir, fresh_dir

# The folder of each table written here, while its frame is in use.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def write_table(rows: DataFrame, purpose: str, *spent: DataFrame) -> DataFrame:
    """Write rows once to the shared work folder and read them back, which cuts their lineage.

    ``spent`` are earlier tables that nothing reads any more once this one is
    written; they are removed.
    """
    spark = rows.sparkSession
    folder = fresh_dir(spark, purpose)
    rows.write.parquet(f"{folder}/rows")
    for table in spent:
        discard_dir(spark, _FOLDERS.pop(table))
    written = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _FOLDERS[written] = folder
    return written


# One Bloom filter takes 8 MB, whatever the input.  It still drops most rows of a join when the
# other side has 30 million keys; beyond that it drops fewer, and the join stays exact.
_BLOOM = "spark.sql.optimizer.runtime.bloomFilter."
BLOOM_CONF = {
    _BLOOM + "enabled": "true",
    _BLOOM + "applicationSideScanSizeThreshold": "0",
    _BLOOM + "creationSideThreshold": "1g",
    _BLOOM + "expectedNumItems": "32000000",
    _BLOOM + "maxNumItems": "32000000",
    _BLOOM + "numBits": "67108864",
}


@contextmanager
def filtered_joins(spark: SparkSession) -> Iterator[None]:
    """Let joins that are planned inside drop rows without a partner before they are shuffled.

    Spark makes the filter from the side that has a comparison in a ``where``.
    """
    before = {key: spark.conf.get(key) for key in BLOOM_CONF}
    try:
        for key, value in BLOOM_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of each node at the smallest of them: those above the node, or the others."""
    if larger:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        both = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
    moved = both.join(least, "u")
    moved = moved.where(F.col("v") > F.col("u")) if larger else moved.select(
        F.explode(F.array("u", "v")).alias("v"), "least")
    return (moved.select(F.col("v").alias("u"), F.col("least").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def components(edges: DataFrame, purpose: str = "components", spent: bool = False) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node with an edge.

    ``edges`` has the columns ``u`` and ``v`` of one type.  Turns of larger and
    smaller stars shrink each component to a star around its smallest node; the
    number of turns grows with the logarithm of a component's size.  ``spent`` says that ``edges``
    is a written table that nothing else reads.
    """
    now = write_table(edges.select("u", "v").where("u != v").distinct(), purpose, *([edges] if spent else []))
    state = None
    while True:
        now = write_table(_star(_star(now, True), False), purpose, now)
        last, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == last:
            break
    tips = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return tips.union(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
