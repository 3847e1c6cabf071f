"""Fingerprints that tell how well one text would compress with the phrases of another.

A text is parsed as a Lempel-Ziv compressor does it: each phrase is the longest
phrase met before and one more byte.  The set of phrases is hashed and reduced to
a minimum-hash signature: hashes are dealt into bins, and each bin keeps its
smallest.  The share of equal bins estimates the share of common phrases.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phylloscope.llm.tokens import mix, text_blocks

BINS = 128
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)


def phrase_ends(data: bytes) -> list[int]:
    """Ends of the new phrases of a text; each begins where the one before it ends.

    A text may end within a phrase that is known already, which adds nothing.
    """
    known: dict[int, int] = {}
    find, ends, phrase, count = known.get, [], 0, 0
    for at, byte in enumerate(data, 1):
        longer = phrase << 8 | byte
        phrase = find(longer, 0)
        if not phrase:
            count += 1
            known[longer] = count
            ends.append(at)
    return ends


def _powers(base: int, count: int) -> np.ndarray:
    found = np.full(count, base, np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


def signatures(texts: pa.Array) -> np.ndarray:
    """For each text a row of ``BINS`` values from 1 to 65535, or 0 where a bin has no phrase."""
    least = np.full((len(texts), BINS), np.iinfo(np.uint64).max, np.uint64)
    for first, data, offsets in text_blocks(texts):
        ends = [np.asarray(phrase_ends(data[a:b].tobytes()), np.int64) + a for a, b in zip(offsets, offsets[1:])]
        rows = np.repeat(np.arange(len(ends)) + first, [len(e) for e in ends])
        starts = np.concatenate([np.append(a, e[:-1]) if len(e) else e for a, e in zip(offsets, ends)])
        ends = np.concatenate(ends)
        # The hash of a phrase is a polynomial in its bytes, from sums over the whole block.
        sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * _powers(_BASE, len(data)), dtype=np.uint64))
        hashes = mix(mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts]))
        np.minimum.at(least, (rows, (hashes % np.uint64(BINS)).astype(np.int64)), hashes // np.uint64(BINS))
    return np.where(least == np.iinfo(np.uint64).max, 0, least % np.uint64(65535) + np.uint64(1)).astype(np.int64)


def phrase_fingerprints(rows: DataFrame, texts: Mapping[str, str], keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and a fingerprint for each column of text: ``texts`` maps new names to columns.

    A fingerprint is ``BINS`` hexadecimal numbers with dashes between; a number is left out if
    the text has no phrase for it.  Equal texts have equal fingerprints, and NULL counts as empty.
    """
    fields = rows.select(*keep).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.cast(pa.large_string()).fill_null("") for c in batch.columns[len(keep):]]
            # Texts that occur more than once in a batch are parsed once.
            each = pa.concat_arrays(columns).dictionary_encode()
            printed = pa.array(["-".join(f"{v:04x}" if v else "" for v in row)
                                for row in signatures(each.dictionary).tolist()], pa.string())
            every = printed.take(each.indices)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], *[every.slice(k * len(batch), len(batch)) for k in range(len(texts))]],
                [*keep, *texts])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields),
                        *(f"`{name}` string" for name in texts)])
    return rows.select(*keep, *[F.col(column) for column in texts.values()]).mapInArrow(run, schema)


def likeness(one: str, other: str) -> Column:
    """Estimated share of phrases that two fingerprinted texts have in common, from 0 to 1.

    Two empty texts are alike.
    """
    used = F.filter(F.zip_with(F.split(one, "-"), F.split(other, "-"),
                               lambda a, b: F.when((a != "") | (b != ""), a == b)), lambda same: same.isNotNull())
    return F.when(F.size(used) == 0, 1.0).otherwise(F.size(F.filter(used, lambda same: same)) / F.size(used))
