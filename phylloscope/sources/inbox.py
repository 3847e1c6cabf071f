"""The inbox: regular files directly inside each inbox directory.

An inbox listing is a table ``(path, inbox_dir, is_dir, size_bytes,
modified_at[, content])``, recursive or not.  It can come from a stored
listing table or from :func:`list_directories`, which lists directories on
the executors.  Only direct entries of ``inbox_dir`` count; entries of
subdirectories such as thumbnails or trash folders are not part of the inbox.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phylloscope import schemas
from phylloscope.functions import paths
from phylloscope.functions.images import header_excerpt
from phylloscope.functions.ordering import sequence_numbers


def supported(suffix_col: Column, suffixes: Sequence[str] = schemas.DEFAULT_SUFFIXES) -> Column:
    return suffix_col.isin(*[s.lower() for s in suffixes])


def inbox_entries(listing: DataFrame) -> DataFrame:
    """Non-directory entries directly inside their inbox directory, with name and lower-cased suffix.

    Listing rows are kept as they are (repeats included), so that callers can
    derive per-file facts before removing repeats on a narrow projection.
    """
    name = paths.direct_child_name(F.col("path"), F.col("inbox_dir"))
    return (listing.where(~F.col("is_dir"))
            .withColumn("filename", name)
            .where(F.col("filename").isNotNull())
            .withColumn("suffix", F.lower(paths.suffix(F.col("filename")))))


DISCOVERED_COLUMNS = ("path", "inbox_dir", "filename", "suffix", "size_bytes", "modified_at")


def discover_files(listing: DataFrame,
                   suffixes: Sequence[str] = schemas.DEFAULT_SUFFIXES) -> DataFrame:
    """Supported files directly inside each inbox directory, one row per path.

    Hidden, '_'-prefixed, empty and unreadable files are included: only the
    suffix (lower-cased, from the last '.' that is not the first character)
    decides.  Repeated listing rows give one row.
    """
    # Listing rows with the same path are copies, so removing repeated whole
    # rows is a hash aggregate on narrow columns rather than a sort by path.
    return (inbox_entries(listing)
            .where(supported(F.col("suffix"), suffixes))
            .select(*DISCOVERED_COLUMNS)
            .distinct())


def select_paths(requested: DataFrame, candidates: DataFrame,
                 order: Sequence[str], key: str) -> DataFrame:
    """Resolve an explicit path list against the inbox, keeping the given order.

    ``requested`` holds a ``path`` column, the ``order`` columns that sort
    the list and a unique ``key`` that breaks ties.  Entries whose path
    (compared exactly) is not an inbox candidate are dropped, a path listed
    several times keeps only its first position, and positions run 1..n.
    """
    kept = requested.join(candidates.select("path"), "path", "left_semi")
    # First occurrence per path as a hash aggregate: no per-path sort, and a
    # path listed very often is combined map-side before the shuffle.
    first = (kept.groupBy("path")
             .agg(F.min(F.struct(*[F.col(c) for c in (*order, key)])).alias("_first"))
             .select("path", *[F.col(f"_first.{c}").alias(c) for c in (*order, key)]))
    numbered = sequence_numbers(first, key, {"position": F.lit(True)}, order=order)
    return first.join(numbered, key).select("path", "position")


def _filesystem(uri: str):
    """The ``pyarrow`` filesystem of a path or URI and the path inside it."""
    from pyarrow import fs as pafs
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri


def _file_bytes(uri: str, headers_only: bool) -> bytes | None:
    """A file's bytes or its header excerpt; None if it can't be read."""
    filesystem, path = _filesystem(uri)
    try:
        if headers_only:
            with filesystem.open_input_file(path) as handle:
                return header_excerpt(handle)
        with filesystem.open_input_stream(path) as handle:
            return handle.read()
    except OSError:
        return None


def list_directories(spark: SparkSession, directories: Iterable[str],
                     with_content: bool = False, headers_only: bool = False) -> DataFrame:
    """List directories on the executors into an inbox listing.

    Each directory is listed by one task with ``pyarrow.fs`` (hidden and
    empty files included; a missing directory gives no rows).  File bytes,
    when asked for, are read in a second step spread over tasks by path, so
    a directory holding a large share of the files is not read by one task
    (see :func:`read_content`, also for ``headers_only``).
    """
    meta = T.StructType([f for f in schemas.INBOX_FILES.fields if f.name != "content"])
    dirs = spark.createDataFrame([(d,) for d in directories], "inbox_dir string")
    dirs = dirs.repartition(max(1, dirs.count()), "inbox_dir")

    def list_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs
        for pdf in batches:
            rows = []
            for directory in pdf["inbox_dir"]:
                filesystem, root = _filesystem(directory)
                try:
                    infos = filesystem.get_file_info(pafs.FileSelector(root, recursive=False))
                except (FileNotFoundError, NotADirectoryError):
                    continue
                for info in infos:
                    rows.append({
                        "path": f"{directory.rstrip('/')}/{info.base_name}",
                        "inbox_dir": directory.rstrip("/"),
                        "is_dir": info.type == pafs.FileType.Directory,
                        "size_bytes": int(info.size or 0),
                        # Spark timestamps hold microseconds.
                        "modified_at": pd.Timestamp((info.mtime_ns or 0) // 1000, unit="us",
                                                    tz="UTC"),
                    })
            yield pd.DataFrame(rows, columns=meta.names)

    listing = dirs.mapInPandas(list_batch, meta)
    if not (with_content or headers_only):
        return listing.withColumn("content", F.lit(None).cast("binary"))
    return read_content(listing, headers_only)


def read_content(listing: DataFrame, headers_only: bool = False) -> DataFrame:
    """``listing`` with the bytes of its files as ``content``, read by tasks that share them by path.

    With ``headers_only``, content is an excerpt of at most 26 bytes from which validation and
    header facts come out the same, and image data is not read from storage; a model that looks
    at pixels needs the whole files.  Directories and unreadable files get NULL content.
    """
    def read_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(content=[None if is_dir else _file_bytes(path, headers_only)
                                      for path, is_dir in zip(pdf["path"], pdf["is_dir"])])

    narrow = listing.drop("content")
    schema = T.StructType([*narrow.schema.fields, T.StructField("content", T.BinaryType())])
    return narrow.repartition("path").mapInPandas(read_batch, schema)


def list_paths(paths: DataFrame, headers_only: bool = False) -> DataFrame:
    """An inbox listing, content included, of the files that the column ``path`` names.

    A file that is gone or cannot be read has size 0 and NULL content.  ``headers_only`` is
    that of :func:`read_content`.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path in pdf["path"]:
                filesystem, local = _filesystem(path)
                info = filesystem.get_file_info(local)
                rows.append((path, path.rpartition("/")[0], False, int(info.size or 0),
                             pd.Timestamp((info.mtime_ns or 0) // 1000, unit="us", tz="UTC"),
                             _file_bytes(path, headers_only)))
            yield pd.DataFrame(rows, columns=schemas.INBOX_FILES.names)

    return paths.select("path").distinct().mapInPandas(read, schemas.INBOX_FILES)


def from_binary_files(files: DataFrame) -> DataFrame:
    """An inbox listing from Spark's ``binaryFile`` source (batch or stream).

    ``binaryFile`` lists files only, so ``inbox_dir`` is each file's parent
    folder and ``is_dir`` is false.  The source skips empty files and names
    starting with '_' or '.', and a ``key=value`` subfolder switches on
    partition discovery; an executor-side listing (:func:`list_directories`)
    sees every entry.  ``path`` keeps the source's URI form.
    """
    parent = F.regexp_extract(F.col("path"), r"^(.*)/[^/]*$", 1)
    return files.select(
        F.col("path"), parent.alias("inbox_dir"), F.lit(False).alias("is_dir"),
        F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"),
        F.col("content"))


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def read_binary_inbox(spark: SparkSession, directory: str) -> DataFrame:
    """The files directly inside ``directory`` through ``binaryFile``, as an inbox listing."""
    files = (spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA)
             .option("recursiveFileLookup", "false").load(directory))
    return from_binary_files(files)


def stream_binary_inbox(spark: SparkSession, directory: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving in ``directory`` as a stream, each taken once, as an inbox listing.

    Suited to files that arrive complete (written elsewhere and moved in);
    files still being written are better watched through observations.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return from_binary_files(reader.load(directory))
