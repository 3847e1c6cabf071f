"""Compress vectors to a few bytes each: product quantisation in exact integer arithmetic.

Components become integers, vectors are cut into equal parts, and each part is
replaced by the index of the nearest entry of its codebook.  Distances are taken
after an integer Walsh-Hadamard transform of zero-padded parts and entries, which
scales every squared distance by the padded length.  Its coefficients in order of
sequency hold most of a distance in the first few, so entries that are already
farther than a known one are dropped early, without changing the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 2048  # compared with all entries at a time
COEFFICIENTS_AT_ONCE = 4


def walsh_hadamard(values: np.ndarray) -> np.ndarray:
    """Transform rows of a power-of-two length; coefficients come in order of sign changes."""
    n, out, half = values.shape[1], values, 1
    while half < n:
        pairs = out.reshape(len(out), n // (2 * half), 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), n)
        half *= 2
    return out[:, _by_sequency(n)]


def _by_sequency(n: int) -> np.ndarray:
    """Places of the coefficients by the sign changes of their patterns."""
    i = np.arange(n)
    bits = i[:, None] & i[None, :]
    odd = np.zeros_like(bits)
    while bits.any():
        odd ^= bits & 1
        bits >>= 1
    return np.argsort((odd[:, 1:] != odd[:, :-1]).sum(axis=1), kind="stable")


def _padded(values: np.ndarray) -> np.ndarray:
    length = 1 << max(values.shape[1] - 1, 0).bit_length()
    return np.pad(values, ((0, 0), (0, length - values.shape[1])))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry of each part; the lower index wins ties."""
    entries = walsh_hadamard(_padded(entries))
    scale = entries.shape[1]
    codes, errors = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for low in range(0, len(parts), ROWS_AT_ONCE):
        rows = walsh_hadamard(_padded(parts[low:low + ROWS_AT_ONCE]))
        first = min(COEFFICIENTS_AT_ONCE, scale)
        far = np.zeros((len(rows), len(entries)), np.int64)
        for c in range(first):
            far += (rows[:, c, None] - entries[None, :, c]) ** 2
        known = ((rows - entries[far.argmin(axis=1)]) ** 2).sum(axis=1)
        row, entry = np.nonzero(far <= known[:, None])
        far = far[row, entry]
        for c in range(first, scale, COEFFICIENTS_AT_ONCE):
            some = slice(c, c + COEFFICIENTS_AT_ONCE)
            far = far + ((rows[row, some] - entries[entry, some]) ** 2).sum(axis=1)
            left = far <= known[row]
            row, entry, far = row[left], entry[left], far[left]
        # Every row still has an entry, and its entries are in ascending order.
        least = np.minimum.reduceat(far, np.searchsorted(row, np.arange(len(rows))))
        best = far == least[row]
        _, winners = np.unique(row[best], return_index=True)
        codes.append(entry[best][winners])
        errors.append(least // scale)
    return np.concatenate(codes), np.concatenate(errors)


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, entry and place within the part, as integers of ``scale`` to one."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal integers with commas between."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & ~odd, F.lit(False))


def _parts(column: pa.Array, parts: int, length: int, scale: int) -> np.ndarray:
    """Integer vectors by row, part and place; shorter vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).astype(np.int64)
    out = np.zeros((len(column), parts * length), np.int64)
    out[np.arange(out.shape[1])[None, :] < sizes[:, None]] = flat
    return out.reshape(len(column), parts, length)


def fit_codebooks(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 1024,
                  parts: int = 4, entries: int = 256, rounds: int = 4) -> Codebooks | None:
    """Codebooks for all usable vectors, or None if there are none.

    They start from the vectors with the ``entries`` smallest keys.  In each of
    ``rounds`` rounds every part joins its nearest entry, and each entry moves
    to the floored mean of its parts; an entry without parts stays.  Only sums
    by entry reach the driver: their number depends on the codebooks alone.
    """
    kept = rows.where(usable(vector))
    width, largest = kept.agg(F.max(F.size(vector)), F.max(F.array_max(F.transform(vector, F.abs)))).first()
    if width is None:
        return None
    length = -(-width // parts)
    padded = 1 << max(length - 1, 0).bit_length()
    if 4 * padded ** 3 * (int((largest or 0) * scale) + 1) ** 2 >= 1 << 63:
        raise ValueError(f"components up to {largest} at scale {scale} give distances beyond 64 bits")
    first = kept.select(key, vector).orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).toArrow()
    books = _parts(first.column(1).combine_chunks(), parts, length, scale).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _moved(kept.select(vector), books, scale)
    return Codebooks(books, scale)


def _moved(vectors: DataFrame, books: np.ndarray, scale: int) -> np.ndarray:
    """Codebooks with each entry at the mean of the parts that are nearest to it."""
    parts, entries, length = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, length + 1), np.int64)  # the last place counts
        for batch in batches:
            cut = _parts(batch.column(0), parts, length, scale)
            for p in range(parts):
                codes, _ = nearest(cut[:, p], books[p])
                order = np.argsort(codes, kind="stable")
                used, starts = np.unique(codes[order], return_index=True)
                if len(used):
                    sums[p, used, :length] += np.add.reduceat(cut[order, p], starts)
                    sums[p, used, length] += np.diff(np.append(starts, len(codes)))
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sums.ravel()[slots])], ["slot", "total"])

    totals = vectors.mapInArrow(add_up, "slot long, total long").groupBy("slot").agg(F.sum("total")).toArrow()
    sums = np.zeros(parts * entries * (length + 1), np.int64)
    sums[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    sums = sums.reshape(parts, entries, length + 1)
    counts = sums[:, :, length:]
    return np.where(counts > 0, sums[:, :, :length] // np.maximum(counts, 1), books)


def encode_vectors(rows: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """``rows`` with usable vectors, where ``code`` and ``error`` take the place of the vector.

    ``code`` has two hexadecimal digits for each part (more if a codebook has more
    than 256 entries); ``error`` is the squared distance in scaled integers.
    """
    others = [name for name in rows.columns if name not in (vector, "code", "error")]
    parts, entries, length = books.entries.shape
    digits = max(2, -(-(entries - 1).bit_length() // 4))
    table = np.array([f"{i:0{digits}x}" for i in range(entries)], object)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = _parts(batch.column(len(others)), parts, length, books.scale)
            code, error = np.full(len(batch), "", object), np.zeros(len(batch), np.int64)
            for p in range(parts):
                found, far = nearest(cut[:, p], books.entries[p])
                code, error = code + table[found], error + far
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(others)], pa.array(code, pa.string()), pa.array(error)],
                [*others, "code", "error"])

    kept = rows.where(usable(vector)).select(*others, vector)
    schema = kept.select(*others, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return kept.mapInArrow(encode, schema)


def decode_vector(code: str, books: Codebooks) -> np.ndarray:
    """The approximate vector that a code stands for."""
    parts = len(books.entries)
    digits = len(code) // parts
    chosen = [books.entries[p, int(code[p * digits:(p + 1) * digits], 16)] for p in range(parts)]
    return np.concatenate(chosen) / books.scale
