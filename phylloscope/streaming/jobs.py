"""Streaming and observation jobs over a table folder.

Streams read the folder's table files with an explicit schema and run with
an ``availableNow`` trigger: they take in everything present, stop, and
resume from their checkpoint when started again.  Each job returns the
result table read back from its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phylloscope.plans.analytics import _read
from phylloscope.plans.batch import run_batch
from phylloscope.session import configure, fresh_dir
from phylloscope.sinks.lineage import ensure_tables, read_store
from phylloscope.sources.inbox import DISCOVERED_COLUMNS, inbox_entries, supported
from phylloscope.sources.tables import stream_table
from phylloscope.streaming import counts as C
from phylloscope.streaming import stability as S
from phylloscope.streaming import watch as W


def stable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    (observations,) = _read(spark, tables_dir, "file_observations")
    return S.stable_files(observations)


def once_per_path(spark: SparkSession, tables_dir: str, done_table: str | None = None
                  ) -> DataFrame:
    """Each path's first stable moment, with the done paths and their observations kept in a table.

    A done path is never queued again, even when it changes later.  Starting
    again on the same ``done_table`` takes the new observations in with those kept
    there.  If rows that arrived late show that a path was still changing, or was
    stable earlier, its moment is corrected or withdrawn: the result is that of all rows at once.
    """
    (observations,) = _read(spark, tables_dir, "file_observations")
    done_path = done_table or f"{fresh_dir(spark, 'once_per_path')}/done"
    W.take_in(observations, W.next_batch(spark, done_path), done_path)
    return W.handed_off(spark, done_path).select(*S.ONCE_COLUMNS)


def _result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stream's result table; an empty one if no row ever arrived and nothing was written."""
    if not C._exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stream_inbox(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Inbox files taken in as a stream, each supported path once, read back from the sink."""
    configure(spark)
    base = base or fresh_dir(spark, "stream_inbox")
    listing = stream_table(spark, tables_dir, "inbox_files")
    intake = (inbox_entries(listing).where(supported(F.col("suffix")))
              .select(*DISCOVERED_COLUMNS).dropDuplicates(["path"]))
    query = (intake.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start(f"{base}/intake"))
    query.awaitTermination()
    return _result(spark, f"{base}/intake", intake.schema).select(*DISCOVERED_COLUMNS)


def _daily_counts(spark: SparkSession, tables_dir: str, table: str, id_col: str, time_col: str,
                  group_col: str, day_name: str, count_name: str, base: str | None) -> DataFrame:
    configure(spark)
    base = base or fresh_dir(spark, f"stream_{table}_daily")
    counts = C.daily_distinct_counts(stream_table(spark, tables_dir, table), id_col, time_col,
                                     group_col, day_name, count_name)
    query = C.start_daily_counts(counts, f"{base}/result", f"{base}/checkpoint", day_name,
                                 [day_name, group_col])
    query.awaitTermination()
    return _result(spark, f"{base}/result", counts.schema).select(day_name, group_col, count_name)


def stream_daily_class_counts(spark: SparkSession, tables_dir: str, base: str | None = None
                              ) -> DataFrame:
    return _daily_counts(spark, tables_dir, "predictions", "prediction_id", "processed_at",
                         "predicted_class", "prediction_date", "prediction_count", base)


def stream_error_counts(spark: SparkSession, tables_dir: str, base: str | None = None
                        ) -> DataFrame:
    return _daily_counts(spark, tables_dir, "errors", "error_id", "created_at", "stage",
                         "error_date", "error_count", base)


def watch_inbox_stream(spark: SparkSession, tables_dir: str, base: str | None = None,
                       run_batches: bool = True) -> DataFrame:
    """Watch observations as a stream; each non-empty trigger hands its ready paths to one run.

    The run takes the inbox listing rows of the ready paths, so a path that
    became stable but is not in the listing still counts as handed off.
    Run ids are derived from the checkpoint folder and the batch id, so a
    retried batch replays the same run.
    """
    configure(spark)
    base = base or fresh_dir(spark, "watch_inbox")
    listing, *stored = _read(spark, tables_dir, "inbox_files", "files", "predictions", "errors",
                             "review_flags")
    stored_tables = dict(zip(("files", "predictions", "errors", "review_flags"), stored))
    tag = base.rstrip("/").rsplit("/", 1)[-1][:8]

    def on_ready(rows: DataFrame, batch_id: int) -> None:
        if not run_batches:
            return
        ready_listing = listing.join(rows.select("path"), "path", "left_semi")
        # Ids continue those of the given tables and of the watcher's earlier runs.
        ensure_tables(spark, f"{base}/store")
        taken = {name: table.unionByName(read_store(spark, f"{base}/store", name))
                 for name, table in stored_tables.items()}
        run_batch(ready_listing, f"{base}/store", taken, run_id=f"watch-{tag}-{batch_id}")

    query = W.watch_inbox(stream_table(spark, tables_dir, "file_observations"),
                          f"{base}/handed_off", f"{base}/checkpoint", on_ready)
    query.awaitTermination()
    return W.handed_off(spark, f"{base}/handed_off")
