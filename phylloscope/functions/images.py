"""Image header facts read from file bytes: format, width, height and colour mode.

PNG headers sit at fixed offsets and are read with built-in binary functions.
JPEG frames must be found by walking the segment chain, whose length is not
known in advance, so that walk is a small Arrow-batched pandas UDF.  It sees the
leading bytes of files that start like a JPEG, and the whole file only if no
frame is found in them.  No pixels are decoded.  Files in storage need not be read
whole: :func:`header_excerpt` seeks to the few bytes that these checks look at.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PNG_SIGNATURE = "89504E470D0A1A0A"
PNG_IHDR = "49484452"  # 'IHDR'
JPEG_SOI = "FFD8"

# PNG colour type at bit depth 8 -> mode name.
PNG_MODES = {0: "L", 2: "RGB", 3: "P", 4: "LA", 6: "RGBA"}
# JPEG component count -> mode name.
JPEG_MODES = {1: "L", 3: "RGB", 4: "CMYK"}
# Start-of-frame markers are C0-CF except DHT (C4), JPG (C8) and DAC (CC).
_NOT_FRAME = (0xC4, 0xC8, 0xCC)
_START_OF_SCAN = 0xDA
# Bytes in which nearly all files have their frame; one metadata segment takes up to 64 KiB.
LEADING_BYTES = 80 * 1024

FRAME_TYPE = T.StructType([
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("components", T.IntegerType()),
])

HEADER_TYPE = T.StructType([
    T.StructField("format", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("mode", T.StringType()),
])


def _bytes_at(content: Column, pos: int, length: int) -> Column:
    return F.hex(F.substring(content, pos, length))


def _uint(content: Column, pos: int, length: int) -> Column:
    return F.conv(_bytes_at(content, pos, length), 16, 10).cast("long")


def _frame_segment(read: Callable[[int, int], bytes]) -> bytes | None:
    """The first ten bytes of a JPEG's first start-of-frame segment, found by walking its segments.

    ``read(at, length)`` gives the file's bytes there, fewer at its end.
    """
    if read(0, 2) != b"\xff\xd8":
        return None
    p = 2
    while True:
        start = read(p, 10)
        if len(start) < 4 or start[0] != 0xFF or start[1] == _START_OF_SCAN:
            return None
        if 0xC0 <= start[1] <= 0xCF and start[1] not in _NOT_FRAME:
            return start if len(start) == 10 else None
        p += 2 + ((start[2] << 8) | start[3])


def jpeg_frame_of(data: bytes | None) -> tuple[int, int, int] | None:
    """``(width, height, components)`` of a JPEG's first start-of-frame, or None."""
    start = _frame_segment(lambda at, length: data[at:at + length]) if data else None
    if start is None:
        return None
    height, width = (start[5] << 8) | start[6], (start[7] << 8) | start[8]
    return (width, height, start[9]) if width > 0 and height > 0 else None


def header_excerpt(file: BinaryIO) -> bytes:
    """A few bytes with the same header facts as the whole of a seekable file.

    Those of a JPEG are its start and its frame segment; the segments before that are skipped, not
    read.  Reads that follow closely on each other take twice as much each time, so that a file of
    very many small segments needs few requests.
    """
    start, held, ahead = 0, b"", 512

    def read(at: int, length: int) -> bytes:
        nonlocal start, held, ahead
        if at + length > start + len(held):
            close = 0 < at <= start + len(held) + ahead
            ahead = min(2 * ahead, 1 << 20) if close else 512
            file.seek(at)
            start, held = at, file.read(ahead)
        return held[at - start:at - start + length]

    leading = read(0, 26)  # all that a PNG header needs
    if not leading.startswith(b"\xff\xd8"):
        return leading
    return leading[:2] + (_frame_segment(read) or b"")


def _frames(found: list[tuple[int, int, int] | None]) -> pd.DataFrame:
    return pd.DataFrame({name: pd.array([f[k] if f else None for f in found], dtype="Int32")
                         for k, name in enumerate(("width", "height", "components"))})


def _jpeg_frames(leading: pd.Series) -> pd.DataFrame:
    return _frames([jpeg_frame_of(b) for b in leading])


def _late_jpeg_frames(files: pd.DataFrame) -> pd.DataFrame:
    """Frames found before, and those of the files whose whole ``content`` is given."""
    before = files[["width", "height", "components"]].astype("Int32")
    late = _frames([jpeg_frame_of(b) for b in files["content"]])
    return before.where(before["width"].notna(), late)


# Marked non-deterministic only so that the optimizer never copies the call
# into a pushed-down filter: each file's bytes then go to Python once.
_jpeg_frame = F.pandas_udf(_jpeg_frames, FRAME_TYPE).asNondeterministic()
_late_jpeg_frame = F.pandas_udf(_late_jpeg_frames, FRAME_TYPE).asNondeterministic()


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _mode_from(code: Column, modes: dict[int, str]) -> Column:
    expr = None
    for key, name in modes.items():
        expr = F.when(code == key, F.lit(name)) if expr is None else expr.when(code == key, F.lit(name))
    return expr


def png_header(content: Column) -> Column:
    """Struct of PNG header facts, or NULL when the bytes are not a valid PNG header."""
    width = _uint(content, 17, 4)
    height = _uint(content, 21, 4)
    valid = ((F.length(content) >= 24)
             & (_bytes_at(content, 1, 8) == PNG_SIGNATURE)
             & (_bytes_at(content, 13, 4) == PNG_IHDR)
             & (width > 0) & (height > 0))
    depth = _uint(content, 25, 1)
    colour = _uint(content, 26, 1)
    mode = F.when((F.length(content) >= 26) & (depth == 8), _mode_from(colour, PNG_MODES))
    return F.when(valid, F.struct(
        F.lit("PNG").alias("format"),
        width.try_cast("int").alias("width"),
        height.try_cast("int").alias("height"),
        mode.alias("mode")))


def jpeg_header(content: Column) -> Column:
    """Struct of JPEG header facts, or NULL when no valid start-of-frame is found."""
    starts_like_jpeg = _bytes_at(content, 1, 2) == JPEG_SOI
    early = _jpeg_frame(F.when(starts_like_jpeg, F.substring(content, 1, LEADING_BYTES)))
    beyond = starts_like_jpeg & (F.length(content) > LEADING_BYTES)
    frame = _late_jpeg_frame(_once(early, lambda f: F.struct(
        f["width"].alias("width"), f["height"].alias("height"), f["components"].alias("components"),
        F.when(beyond & f["width"].isNull(), content).alias("content"))))
    return _once(frame, lambda f: F.when(f["width"].isNotNull(), F.struct(
        F.lit("JPEG").alias("format"),
        f["width"].alias("width"),
        f["height"].alias("height"),
        _mode_from(f["components"], JPEG_MODES).alias("mode"))))


def image_header(content: Column) -> Column:
    """Header facts of a PNG or JPEG file, judged by content rather than suffix; NULL if neither."""
    return F.coalesce(png_header(content), jpeg_header(content)).cast(HEADER_TYPE)
