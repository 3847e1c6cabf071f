"""Remove passages that already occur in a document with a smaller id.

Every 50-byte string has an anchor, the stretch of 16 bytes in it with the
smallest hash, so equal strings have equal anchors.  Anchors that several
documents share show where strings can repeat at all.  Only the text around those
is dealt out, by anchor, to shards.  Each shard sorts its text's suffixes by
Larsson and Sadakane's refinement: ranks by the first bytes are combined into
ranks by twice as many, and only groups that are still equal are sorted again.  A
shard that is too large is sorted in pieces, which are merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phylloscope.llm import tokens

LENGTH = 50
GRAM = 16
BUCKET_BYTES = 16 << 20  # of text whose anchors are compared together
SHARD_BYTES = 4 << 20  # of text for each shard; repeated text is usually a small part of it
PIECE_BYTES = 4 << 20  # of text whose suffixes are sorted together
_HASHED_BYTES = 32 << 10  # hashed at once, so that all steps find their values in the processor's cache

_LOW = np.uint64(0xFFFFFF)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_VALUE = np.random.default_rng(50).integers(0, 2 ** 63, 256, dtype=np.uint64)


def _doubled(values: np.ndarray, widths: tuple[int, ...], join: Callable) -> np.ndarray:
    """Combine each value with the one ``width`` places on, for each width in turn."""
    for width in widths:
        out = values.copy()
        if len(values) > width:
            out[:-width] = join(values[:-width], values[width:], width)
        values = out
    return values


def _anchored(data: np.ndarray, first: int) -> np.ndarray:
    """The smallest hash of 16 bytes (40 bits) in the 50 bytes from each place, and its place (24 bits)."""
    hashes = tokens.mix(_doubled(_VALUE[data], (1, 2, 4, 8), lambda a, b, w: a * _STEP ** np.uint64(w) + b))
    place = np.arange(first, first + len(data), dtype=np.uint64)
    return _doubled((hashes & ~_LOW) | (place & _LOW), (1, 2, 4, 8, 16, LENGTH - GRAM + 1 - 32),
                    lambda a, b, w: np.minimum(a, b))


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of 50-byte strings with one anchor: row, first start, number of starts, anchor (40 bits)."""
    least = np.empty(len(data), np.uint64)
    for first in range(0, len(data), _HASHED_BYTES):
        part = least[first:first + _HASHED_BYTES]
        part[:] = _anchored(data[first:first + _HASHED_BYTES + LENGTH - 1], first)[:len(part)]
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = least[1:] != least[:-1]
    # A run ends with its row's last string; what begins after that is no run.
    fresh[offsets] = True
    fresh[np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1])] = True
    start = np.flatnonzero(fresh)
    count, start = np.diff(start), start[:-1]
    row = np.searchsorted(offsets, start, "right") - 1
    whole = start + LENGTH <= offsets[row + 1]
    row, start, count = row[whole], start[whole], count[whole]
    return row, start, count, least[start] >> np.uint64(24)


def _packed(part: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The stretches of an array between cuts, compressed, since they are shuffled."""
    import zstandard
    packer = zstandard.ZstdCompressor(level=1)
    return pa.array([packer.compress(part[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:])],
                    pa.binary())


def _dealt(keys: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list]:
    """Keys in order, where each begins, and the columns in that order."""
    order = np.argsort(keys, kind="stable")
    found, first = np.unique(keys[order], return_index=True)
    return found, np.append(first, len(keys)), [order, *[c[order] for c in columns]]


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[list[bytes]]]]:
    """Rows (without the first column) of each run of equal values in the first column."""
    import zstandard
    unpack = zstandard.ZstdDecompressor().decompress
    rows = ([c.as_py() for c in row] for batch in batches for row in zip(*batch.columns))
    for key, group in groupby(rows, key=lambda r: r[0]):
        yield key, ([unpack(c) for c in r[1:]] for r in group)


def _anchors(rows: DataFrame, buckets: int) -> DataFrame:
    """Anchors of all texts, packed by bucket: documents, starts of their runs, and hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for top, data, offsets in tokens.text_blocks(batch.column(1)):
                row, start, _, anchor = runs(data, offsets)
                bucket, cuts, (_, *parts) = _dealt((anchor % np.uint64(buckets)).astype(np.int64), [
                    ids[row + top], start - offsets[row], (anchor >> np.uint64(8)).astype(np.uint32)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket), *[_packed(p, cuts) for p in parts]], ["bucket", "ids", "at", "hashes"])

    return rows.mapInArrow(run, "bucket long, ids binary, at binary, hashes binary")


def _shared(anchors: DataFrame) -> DataFrame:
    """``_id`` and ``at`` of the runs whose anchor occurs in several documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in _grouped(batches):
            ids, at, hashes = (np.frombuffer(b"".join(c), kind) for c, kind in zip(
                zip(*group), (np.int64, np.int64, np.uint32)))
            order = np.argsort(hashes)
            ids, at, hashes = ids[order], at[order], hashes[order]
            first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            several = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
            kept = np.repeat(several, np.diff(np.append(first, len(ids))))
            yield pa.RecordBatch.from_arrays([pa.array(ids[kept]), pa.array(at[kept])], ["_id", "at"])

    return (anchors.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, "_id long, at long"))


def _compressed(rows: DataFrame) -> DataFrame:
    """Texts as compressed bytes, since they are shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            packed = [packer.compress((t.as_py() or "").encode()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())],
                                             ["_id", "_packed"])

    return rows.mapInArrow(run, "_id long, _packed binary")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes], list]]:
    """Ids, texts and third column of successive rows, a bounded number of bytes at a time."""
    import zstandard
    unpacker = zstandard.ZstdDecompressor()
    ids, texts, more, size = [], [], [], 0
    for batch in batches:
        for one, packed, extra in zip(*batch.columns):
            ids.append(one.as_py())
            texts.append(unpacker.decompress(packed.as_py()))
            more.append(extra)
            size += len(texts[-1])
            if size >= tokens.BLOCK_BYTES:
                yield ids, texts, more
                ids, texts, more, size = [], [], [], 0
    if ids:
        yield ids, texts, more


def _around(texts: DataFrame, shards: int) -> DataFrame:
    """The text of each run in ``_at``, dealt to shards by anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bodies, wanted in _unpacked(batches):
            data = np.frombuffer(b"".join(bodies), np.uint8)
            offsets = np.cumsum([0, *map(len, bodies)])
            row, start, count, anchor = runs(data, offsets)
            chosen = np.concatenate([w.values.to_numpy() + o for w, o in zip(wanted, offsets)])
            kept = np.isin(start, chosen)
            row, start, count, anchor = (c[kept] for c in (row, start, count, anchor))
            size = count + LENGTH - 1
            shard, cuts, (order, own, at, long) = _dealt((anchor % np.uint64(shards)).astype(np.int64), [
                np.array(ids)[row], start - offsets[row], size])
            ends = np.append(0, np.cumsum(long))
            text = data[np.repeat(start[order] - ends[:-1], long) + np.arange(ends[-1])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard), *[_packed(c, cuts) for c in (own, at, long)], _packed(text, ends[cuts])],
                ["shard", "ids", "at", "sizes", "text"])

    return texts.mapInArrow(run, "shard long, ids binary, at binary, sizes binary, text binary")


def suffix_ranks(text: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Rank of each suffix by its first 50 bytes; equal ranks mean equal bytes.

    ``room`` is the number of bytes from each place to the end of its string;
    ranks of places with less than 50 have no meaning.
    """
    head = _doubled(text.astype(np.uint64), (1, 2, 4), lambda a, b, w: (a << np.uint64(8 * w)) | b)
    live = np.flatnonzero(room >= 8)
    room = room.astype(np.int32)
    rank = np.zeros(len(text), np.int32)
    keys, known = head[live], 8
    while True:
        order = np.argsort(keys)
        live, keys = live[order], keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        size = np.diff(np.append(first, len(keys)))
        # The rank of each group that is sorted again; the rest of ``keys`` tells its members apart.
        base = (keys[first] >> 32) if known > 8 else np.zeros(len(first), np.int64)
        group = np.append(True, base[1:] != base[:-1])[:len(base)]
        rank[live] = np.repeat(base + first - np.maximum.accumulate(np.where(group, first, 0)), size)
        if known == LENGTH:
            return rank
        longer = min(2 * known, LENGTH)
        live = live[np.repeat(size > 1, size)]
        live = live[room[live] >= longer]
        keys = (rank[live].astype(np.int64) << 32) | rank[live + (longer - known)]
        known = longer


class _Piece:
    """Sorted different 50-byte strings of some runs, with the smallest document of each.

    Runs with equal text, as copies have them, are sorted once.
    """

    def __init__(self, ids: np.ndarray, at: np.ndarray, sizes: np.ndarray, text: np.ndarray) -> None:
        heads = np.cumsum(sizes) - sizes
        powers = np.multiply.accumulate(np.full(int(sizes.max()), 0x9E3779B97F4A7C15, np.uint64))
        value = _VALUE[text] * powers[np.arange(len(text)) - np.repeat(heads, sizes)]
        _, one, self.same = np.unique(tokens.mix(np.add.reduceat(value, heads)),
                                      return_index=True, return_inverse=True)
        first_id = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(first_id, self.same, ids)
        long = sizes[one]
        ends = np.cumsum(long)
        self.text = text[np.repeat(heads[one] - ends + long, long) + np.arange(ends[-1])]
        room = np.repeat(ends, long) - np.arange(len(self.text))
        place = np.flatnonzero(room >= LENGTH)
        rank = suffix_ranks(self.text, room)[place]
        one_place = np.full(len(self.text), -1)
        one_place[rank] = place
        used = one_place >= 0
        self.string = (np.cumsum(used) - 1)[rank]
        self.first = one_place[used]
        self.least = np.full(len(self.first), np.iinfo(np.int64).max)
        np.minimum.at(self.least, self.string, np.repeat(first_id, long - LENGTH + 1))
        self.begin = np.cumsum(long - LENGTH + 1) - (long - LENGTH + 1)
        self.ids, self.at, self.count = ids, at, sizes - LENGTH + 1

    def strings(self) -> np.ndarray:
        rows = np.lib.stride_tricks.sliding_window_view(self.text, LENGTH)[self.first]
        return np.ascontiguousarray(rows).view(f"S{LENGTH}").ravel()

    def repeats(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, first and last byte (exclusive) of runs of strings with a smaller document."""
        step = np.arange(self.count.sum()) - np.repeat(np.cumsum(self.count) - self.count, self.count)
        ids = np.repeat(self.ids, self.count)
        string = self.string[np.repeat(self.begin[self.same], self.count) + step]
        late = np.flatnonzero(self.least[string] < ids)
        ids, at = ids[late], (np.repeat(self.at, self.count) + step)[late]
        fresh = np.append(True, (ids[1:] != ids[:-1]) | (at[1:] != at[:-1] + 1))[:len(late)]
        first = np.flatnonzero(fresh)
        return ids[first], at[first], at[np.append(first[1:], len(at))[:len(first)] - 1] + LENGTH


def merge(pieces: list[_Piece]) -> None:
    """Give equal strings of different pieces the same smallest document, by binary search."""
    strings = [p.strings() for p in pieces]
    for j, later in enumerate(pieces):
        for i, earlier in enumerate(pieces[:j]):
            place = np.minimum(np.searchsorted(strings[i], strings[j]), len(strings[i]) - 1)
            same = np.flatnonzero(strings[i][place] == strings[j])
            least = np.minimum(later.least[same], earlier.least[place[same]])
            later.least[same] = least
            earlier.least[place[same]] = least


def _repeats(shards: DataFrame) -> DataFrame:
    """Byte ranges ``start`` to ``end`` of each ``_id`` that a smaller document has too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in _grouped(batches):
            pieces, held, size = [], [], 0

            def sort() -> None:
                columns = [np.frombuffer(b"".join(c), kind) for c, kind in zip(
                    zip(*held), (np.int64, np.int64, np.int64, np.uint8))]
                pieces.append(_Piece(*columns))

            for row in group:
                held.append(row)
                size += len(row[3])
                if size >= PIECE_BYTES:
                    sort()
                    held, size = [], 0
            if held:
                sort()
            merge(pieces)
            for piece in pieces:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in piece.repeats()],
                                                 ["_id", "start", "end"])

    return (shards.repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(run, "_id long, start long, end long"))


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    texts: bool = True) -> DataFrame:
    """Each document's text without the bytes that a 50-byte string of a smaller document covers.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and,
    if ``texts``, the remaining bytes as ``kept``.  Strings are judged on the input,
    not on what is left.  NULL counts as empty; texts under 50 bytes stay whole.
    ``key`` must be a unique integer.
    """
    rows = documents.select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text"))
    total = rows.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    shared = _shared(_anchors(rows, 1 + total // BUCKET_BYTES)).groupBy("_id").agg(F.collect_list("at").alias("_at"))
    packed = _compressed(rows)
    spans = _repeats(_around(packed.join(shared, "_id").select("_id", "_packed", "_at"),
                             1 + total // SHARD_BYTES))
    spans = spans.groupBy("_id").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bodies, ranges in _unpacked(batches):
            out = []
            for body, found in zip(bodies, ranges):
                data = np.frombuffer(body, np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if found.is_valid:
                    np.add.at(change, found.values.field(0).to_numpy(), 1)
                    np.add.at(change, found.values.field(1).to_numpy(), -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = data[~gone].tobytes()
                begins = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                out.append((len(data), int(gone.sum()), begins, hashlib.sha256(kept).hexdigest(),
                            kept if texts else None))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *[pa.array(c, k) for c, k in zip(zip(*out), kinds)]],
                ["_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    result = packed.join(spans, "_id", "left").select("_id", "_packed", "_spans").mapInArrow(
        run, "_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return result.withColumnRenamed("_id", key) if texts else \
        result.withColumnRenamed("_id", key).drop("kept")
