"""Session helpers: time zone, adaptive execution and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# All lineage times are UTC instants; day buckets are UTC calendar days.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Python tasks hold several copies of a batch.  By default only its rows are
    # limited, so the memory of a task would follow the length of the texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # The store has a folder for each run.  By default Spark starts a task for nearly
    # every folder that it lists, which takes far longer than the listing.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    # Streaming state (seen ids, per-path episodes) lives off-heap in RocksDB,
    # so it can outgrow executor memory without garbage-collection pauses.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Settings for a large cluster (hundreds of executors, tables of many terabytes).
# Shuffles start wide and adaptive execution merges small partitions towards the
# advisory size, so one setting serves both small and very large stages; skewed
# join partitions are split; scans read splits of about 256 MB; joins broadcast
# only sides measured below 64 MB at run time.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "phylloscope",
                  extra: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create or fetch a session configured the way the library expects.

    ``cluster=True`` adds :data:`CLUSTER_CONF`; ``extra`` settings win over both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**SESSION_CONF, **(CLUSTER_CONF if cluster else {}),
                "spark.ui.enabled": "false",
                # Checkpoint files go once nothing refers to their frame any more.
                "spark.cleaner.referenceTracking.cleanCheckpoints": "true", **(extra or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators rely on to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    The cluster names it in ``spark.checkpoint.dir``.  Only when that is unset
    and Spark runs in local mode is a private folder created, so that tests
    and laptops work; on a cluster a missing setting is an error, because a
    machine-local folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            configured = current
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="phylloscope-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


# Folders made by this process.
_MADE_DIRS: set[str] = set()


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the work folder for one job's outputs."""
    path = f"{work_dir(spark)}/phylloscope/{purpose}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    _MADE_DIRS.add(path)
    return path


def discard_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`fresh_dir` made in this process, once nothing reads it any more."""
    _MADE_DIRS.remove(path)  # an error for any other folder
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


# Spark applications (by id) that already received the package archive.
_SHIPPED_APPS: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per Spark application.

    Pandas UDFs and ``mapInPandas`` functions defined here are pickled as
    imports of this package, so executors must be able to import it.  A zip of it
    is written to the shared work folder and added with ``addPyFile``, the
    same as ``--py-files`` at submit time.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_APPS:
        return
    import zipfile
    package_dir = os.path.dirname(os.path.abspath(__file__))
    shared = work_dir(spark)
    if "://" in shared and not shared.startswith("file:"):
        # addPyFile uploads from the driver, so the archive only has to exist
        # where the driver runs; executors fetch it from Spark, not from disk.
        target = tempfile.mkdtemp(prefix="phylloscope-pyfiles-")
    else:
        target = fresh_dir(spark, "pyfiles").removeprefix("file:")
    archive = os.path.join(target, "phylloscope.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED_APPS.add(sc.applicationId)


def materialize(df):
    """Cut a frame's lineage: write it once to the reliable checkpoint folder and read it back.

    The frame is persisted first, so that its plan runs once: a bare
    checkpoint computes it a second time to write the files, which doubles
    the work and would repeat side effects such as file moves.  After the
    checkpoint the persisted copy is released; the result reads the
    checkpoint files, which survive the loss of any executor.
    """
    from pyspark import StorageLevel
    work_dir(df.sparkSession)  # makes sure the checkpoint folder is set
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out
