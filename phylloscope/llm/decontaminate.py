"""Find benchmark passages in documents by winnowing.

Of every window of consecutive k-grams only the one with the smallest hash is
kept as a fingerprint.  Two texts that share a passage as long as a window
therefore share a fingerprint, though only about a quarter of all k-grams is
compared.  Documents and benchmark items are joined on fingerprints; each hit is
then extended to the full passages around it, which must be equal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phylloscope.llm import tokens

PASSAGE = 10  # words that must match in a row
GRAM = 4
SPAN = PASSAGE - GRAM + 1  # k-grams in one passage


def _winnow(found: tokens.Words, hashes: np.ndarray) -> np.ndarray:
    """Word positions of the smallest k-gram of each passage-long window, once each."""
    n = len(hashes) - SPAN + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    best, where = hashes[:n].copy(), np.arange(n)
    for k in range(1, SPAN):
        less = np.flatnonzero(hashes[k:n + k] < best)
        best[less] = hashes[less + k]
        where[less] = less + k
    return np.unique(where[tokens.fits(found, PASSAGE)[:n]])


def _emit(parts: list[tuple], ids: pa.Array, names: Sequence[str]) -> pa.RecordBatch:
    """Rows of (row number, other columns) with the row number replaced by that row's id."""
    rows = np.concatenate([p[0] for p in parts])
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(rows)), *[pa.array(np.concatenate(c)) for c in list(zip(*parts))[1:]]],
        list(names))


def fingerprints(texts: DataFrame, lengths: Sequence[int] = ()) -> DataFrame:
    """Winnowed fingerprints of the ``_id`` and ``_text`` columns: ``_id``, ``at``, ``size``, ``hash``.

    ``size`` is 0 for fingerprints.  For each of ``lengths`` all runs of so many
    words are added, with that ``size``: passages too short to be winnowed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in tokens.text_blocks(batch.column(1), tokens.WORDS_BLOCK_BYTES):
                found = tokens.words(data, offsets, tokens.ALPHANUMERIC)
                rows, parts = found.rows + row, []
                hashes = tokens.grams(found, GRAM)
                at = _winnow(found, hashes)
                parts.append((rows[at], at - found.first[rows[at] - row],
                              np.zeros(len(at), np.int32), hashes[at].view(np.int64)))
                for size in lengths:
                    hashes, at = tokens.grams(found, size), np.flatnonzero(tokens.fits(found, size))
                    parts.append((rows[at], at - found.first[rows[at] - row],
                                  np.full(len(at), size, np.int32), hashes[at].view(np.int64)))
                yield _emit(parts, batch.column(0), ("_id", "at", "size", "hash"))

    kind = texts.schema["_id"].dataType.simpleString()
    return texts.select("_id", "_text").mapInArrow(run, f"_id {kind}, at long, size int, hash long")


def item_passages(items: DataFrame) -> DataFrame:
    """``item``, ``size`` and ``hash`` of the passages to look for: all runs of 10 words, or a whole shorter item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in tokens.text_blocks(batch.column(1), tokens.WORDS_BLOCK_BYTES):
                found = tokens.words(data, offsets, tokens.ALPHANUMERIC)
                count = np.diff(found.first)
                rows, parts = found.rows, []
                for size in range(1, PASSAGE + 1):
                    hashes, whole = tokens.grams(found, size), tokens.fits(found, size)
                    at = np.flatnonzero(whole & ((count[rows] == size) | (size == PASSAGE)))
                    parts.append((rows[at] + row, np.full(len(at), size, np.int32),
                                  hashes[at].view(np.int64)))
                yield _emit(parts, batch.column(0), ("item", "size", "hash"))

    kind = items.schema["_id"].dataType.simpleString()
    return items.select("_id", "_text").mapInArrow(run, f"item {kind}, size int, hash long").distinct()


def _extended(documents: DataFrame) -> DataFrame:
    """Passages around each document's hits, with the document's number of words.

    A document without hits gives one row whose ``hash`` is NULL.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in tokens.text_blocks(batch.column(1), tokens.WORDS_BLOCK_BYTES):
                found = tokens.words(data, offsets, tokens.ALPHANUMERIC)
                n_rows = len(offsets) - 1
                hits = batch.column(2).slice(row, n_rows)
                owner = np.repeat(np.arange(n_rows), [len(h) if h.is_valid else 0 for h in hits])
                flat = hits.flatten()
                at = flat.field(0).to_numpy(zero_copy_only=False).astype(np.int64) + found.first[owner]
                size = flat.field(1).to_numpy(zero_copy_only=False)
                count = np.diff(found.first)
                none = np.arange(n_rows)
                out = [(none + row, count, np.full(n_rows, -1), np.zeros(n_rows, np.int32),
                        np.zeros(n_rows, np.int64))]
                for width in np.unique(size):
                    own, start = owner[size == width], at[size == width]
                    length = int(width) or PASSAGE
                    if not width:  # the fingerprint may be any k-gram of the passage
                        start = (start[:, None] - np.arange(SPAN)).ravel()
                        own = np.repeat(own, SPAN)
                    hashes, whole = tokens.grams(found, length), tokens.fits(found, length)
                    good = start >= found.first[own]
                    own, start = own[good], start[good]
                    start = np.unique(start[whole[start]])
                    own = found.rows[start]
                    out.append((own + row, count[own], start - found.first[own],
                                np.full(len(start), length, np.int32), hashes[start].view(np.int64)))
                yield _emit(out, batch.column(0), ("_id", "n_words", "at", "size", "hash"))

    kind = documents.schema["_id"].dataType.simpleString()
    return documents.mapInArrow(run, f"_id {kind}, n_words long, at long, size int, hash long")


def contamination(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Words of each document that lie in a benchmark passage, and the items they come from.

    Returns ``key``, ``n_words``, ``n_hit`` and ``items`` (sorted as strings),
    one row per document.  Letters A-Z are lowered and punctuation is skipped.
    NULL and empty texts have no words and match nothing; equal items all count;
    items with a NULL id are reported as no item but still mark words.  ``key``
    must be unique.
    """
    docs = documents.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    tests = items.select(F.col(item_key).alias("_id"), F.col(item_text).alias("_text"))
    passages = item_passages(tests)
    short = [r.size for r in passages.where(F.col("size") < PASSAGE).select("size").distinct().collect()]
    wanted = (fingerprints(tests).select("size", "hash")
              .union(passages.where(F.col("size") < PASSAGE).select("size", "hash")).distinct())
    hits = (fingerprints(docs, short).join(wanted, ["size", "hash"], "left_semi")
            .groupBy("_id").agg(F.collect_list(F.struct("at", "size")).alias("_hits")))
    near = _extended(docs.join(hits, "_id", "left").select("_id", "_text", "_hits"))
    passages = passages.select("size", "hash", F.col("item").cast("string").alias("_item"),
                               F.lit(True).alias("_known"))
    matched = near.join(passages, ["size", "hash"], "left").where(
        (F.col("at") < 0) | F.col("_known"))
    found = matched.groupBy("_id").agg(
        F.max("n_words").alias("n_words"),
        F.collect_set(F.when(F.col("at") >= 0, F.struct("at", "size"))).alias("_spans"),
        F.array_sort(F.collect_set("_item")).alias("items"))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(F.array_sort("_spans"), start, lambda acc, s: F.struct(
        F.greatest(acc["end"], s["at"] + s["size"]).alias("end"),
        (acc["n"] + F.greatest(F.lit(0), s["at"] + s["size"] - F.greatest(acc["end"], s["at"])))
        .alias("n")), lambda acc: acc["n"])
    return found.select(F.col("_id").alias(key), "n_words", covered.alias("n_hit"), "items")
