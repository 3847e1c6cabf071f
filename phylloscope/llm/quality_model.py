"""Score documents for quality with random Fourier features and ridge regression.

Statistics of each text are mapped to random cosines, whose inner products
approximate a Gaussian kernel.  A ridge regression on them needs only sums over
rows: each task adds up its part of the normal equations and the driver solves a
system of fixed size.  Isotonic regression then turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phylloscope.llm import tokens
from phylloscope.llm.labels import fold, learning_rows
from phylloscope.llm.quality_rules import STOP_WORDS

LEARNING_ROWS = 200_000  # most labelled rows to learn from
COSINES = 192
WIDTH = 4.0  # of the kernel, in standard deviations of the statistics
RIDGE = 1e-3
LEARNING_TASKS = 16

# Classes of bytes that are counted: other, letters a-z, A-Z, digits, blanks,
# line ends, sentence marks, code and markup signs, exclamation marks, non-ASCII.
_CLASS = np.zeros(256, np.int64)
for _number, _members in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r",
                                    b".,;:?'\"()-", b"#*$%&|<>{}[]=_/\\@~^`+", b"!",
                                    range(128, 256)), 1):
    _CLASS[list(_members)] = _number
CLASSES = 10
STATISTICS = CLASSES + 9


def _distinct(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> np.ndarray:
    """Number of different hashes in each row."""
    keys = np.sort(tokens.mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                   & ~np.uint64(0xFFFF) | (rows % 65536).astype(np.uint64))
    fresh = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    return np.bincount((keys[fresh] & np.uint64(0xFFFF)).astype(np.int64), minlength=n_rows)[:n_rows]


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text of a block; an empty text has zeros."""
    n_rows = len(offsets) - 1
    size = np.diff(offsets)
    owner = np.repeat(np.arange(n_rows), size)
    counts = np.bincount(owner * CLASSES + _CLASS[data], minlength=n_rows * CLASSES)
    share = counts.reshape(n_rows, CLASSES) / np.maximum(size, 1)[:, None]
    found = tokens.words(data, offsets)
    rows, n_words = found.rows, np.diff(found.first)
    at_least = np.maximum(n_words, 1)
    mean = np.bincount(rows, found.lengths, n_rows) / at_least
    square = np.bincount(rows, found.lengths.astype(float) ** 2, n_rows) / at_least
    stop = np.bincount(rows, np.isin(found.hashes, _stop_hashes()), n_rows) / at_least
    fresh_words = _distinct(rows, found.hashes, n_rows) / at_least
    whole = tokens.fits(found, 5)
    fresh_runs = _distinct(rows[whole], tokens.grams(found, 5)[whole], n_rows)
    runs = np.maximum(np.bincount(rows[whole], minlength=n_rows), 1)
    return np.column_stack([
        share, np.log1p(size), np.log1p(n_words), np.minimum(n_words, 30) / 30, np.log1p(mean),
        np.log1p(np.sqrt(np.maximum(square - mean ** 2, 0))), stop, fresh_words,
        fresh_runs / runs, np.log1p(counts.reshape(n_rows, CLASSES)[:, 5])])


def _stop_hashes() -> np.ndarray:
    raw = [w.encode() for w in STOP_WORDS]
    return tokens.words(np.frombuffer(b"".join(raw), np.uint8),
                        np.cumsum([0, *map(len, raw)])).hashes


def statistics_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """First row and statistics of successive blocks of a string column; NULL counts as empty."""
    for row, data, offsets in tokens.text_blocks(column, tokens.WORDS_BLOCK_BYTES):
        yield row, statistics(data, offsets)


def text_statistics(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``_id`` and ``_x``, the statistics of each whole text; NULL counts as empty."""
    rows = documents.select(F.col(key).alias("_id"), F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found in statistics_blocks(batch.column(1)):
                values = pa.FixedSizeListArray.from_arrays(found.ravel(), STATISTICS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(found)), values.cast(pa.list_(pa.float64()))],
                    ["_id", "_x"])

    return rows.mapInArrow(run, f"_id {rows.schema[0].dataType.simpleString()}, _x array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), STATISTICS)


@dataclass
class QualityModel:
    """Centre and scale of the statistics, weights of the cosines, and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    levels: np.ndarray | None = None
    chances: np.ndarray | None = None

    def cosines(self, x: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(7)
        slopes = random.normal(0, 1 / WIDTH, (STATISTICS, COSINES))
        shifts = random.uniform(0, 2 * np.pi, COSINES)
        scaled = np.clip((x - self.centre) / self.scale, -8, 8)
        return np.column_stack([np.cos(scaled @ slopes + shifts), np.ones(len(x))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.cosines(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.levels, self.chances)


def isotonic(levels: np.ndarray, hits: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing curve closest to the hit rates at ascending levels: its corner points."""
    pools: list[list[float]] = []
    for level, hit, count in zip(levels, hits, counts):
        pools.append([level * count, hit, count])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            top = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], top)]
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def _sums(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """Normal equations of the labelled rows, added up from one matrix per task."""
    side = COSINES + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((side, side))
        for batch in batches:
            if batch.num_rows:
                z = np.column_stack([model.cosines(_matrix(batch.column(0))),
                                     batch.column(1).to_numpy()])
                total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    parts = rows.select("_x", "_label").repartition(LEARNING_TASKS).mapInArrow(run, "sums binary")
    return sum(np.frombuffer(r.sums).reshape(side, side) for r in parts.collect())


def fit(statistics_rows: DataFrame, chosen: DataFrame) -> QualityModel:
    """Fit on rows of :func:`text_statistics` for the ``_id`` and ``_label`` rows ``chosen``.

    Without any labelled row every score is 0.5; with one class only, its label.
    """
    rows = statistics_rows.join(chosen, "_id").select("_x", "_label").persist()
    places = [F.col("_x")[i] for i in range(STATISTICS)]
    moments = rows.agg(F.count("*"), *[F.avg(c) for c in places], *[F.stddev_pop(c) for c in places]).first()
    if not moments[0]:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(COSINES + 1),
                            np.zeros(1), np.full(1, 0.5))
    spread = np.array(moments[1 + STATISTICS:])
    model = QualityModel(np.array(moments[1:1 + STATISTICS]), np.where(spread > 1e-9, spread, 1))
    sums = _sums(rows, model)
    model.weights = np.linalg.solve(
        sums[:-1, :-1] + RIDGE * moments[0] * np.eye(COSINES + 1), sums[:-1, -1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                level = np.round(np.clip(model.raw(_matrix(batch.column(0))), -1, 2), 3)
                yield pa.RecordBatch.from_arrays([pa.array(level), batch.column(1)], ["level", "label"])

    # Levels have three decimals, so at most 3,001 rows reach the driver.
    curve = (rows.mapInArrow(run, "level double, label double").groupBy("level")
             .agg(F.sum("label").alias("hits"), F.count("*").alias("n")).orderBy("level").collect())
    rows.unpersist()
    model.levels, model.chances = isotonic(*(np.array([r[i] for r in curve], float) for i in range(3)))
    return model


def score(statistics_rows: DataFrame, model: QualityModel) -> DataFrame:
    """``_id`` and ``score``, the chance that a text is of good quality."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(model.score(_matrix(batch.column(1))))], ["_id", "score"])

    kind = statistics_rows.schema["_id"].dataType.simpleString()
    return statistics_rows.select("_id", "_x").mapInArrow(run, f"_id {kind}, score double")


def keep_good(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
              label: str = "quality", folds: int = 4, held_out: int = 2, threshold: float = 0.7,
              most: int = LEARNING_ROWS) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose score reaches ``threshold``.

    Only labelled rows are read to learn, and rows are filtered where they are scored.  Without
    labelled rows nothing is known about quality, and all rows are kept.
    """
    chosen = learning_rows(labels, key, label, folds, held_out, most)
    # Ids and labels only, about ``most`` rows of them.
    learning = documents.join(F.broadcast(chosen), documents[key] == chosen["_id"], "left_semi")
    model = fit(text_statistics(learning, key, text), chosen)
    if not model.weights.any():
        return documents

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            for row, found in statistics_blocks(column):
                good = model.score(found) >= threshold
                yield batch.slice(row, len(good)).filter(pa.array(good))

    return documents.mapInArrow(run, documents.schema)


def score_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", folds: int = 4, held_out: int = 2,
                  threshold: float = 0.7, most: int = LEARNING_ROWS) -> DataFrame:
    """Learn from labelled rows outside the held-out fold and score every row.

    Returns ``key``, ``held_out``, ``score`` and ``predicted``.  Only statistics
    of the text are used.  Repeated rows are scored alike.
    """
    from phylloscope.session import materialize
    found = materialize(text_statistics(documents, key, text))
    model = fit(found, learning_rows(labels, key, label, folds, held_out, most))
    return score(found, model).select(
        F.col("_id").alias(key), (fold(F.col("_id"), folds) == held_out).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
