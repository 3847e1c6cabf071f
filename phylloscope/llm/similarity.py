"""Link documents whose word shingles are nearly the same: an exact, size-aware set-similarity join.

Two sets link when their Jaccard similarity reaches a threshold.  Small sets
list all their subsets of the size that a partner must share, so partners meet
at an equal subset.  That number explodes with size, so larger sets use inverted
lists instead: each is listed under its rarest shingles, one more than a partner
can lack.  Shingles that many texts quote come last in that order, so their lists
stay short.  The boundary between the two ways is the size up to which writing
all subsets costs less than scanning the lists.

Sets that meet are first compared by small bitmaps, which never underrate the
likeness of two sets; only groups that remain are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phylloscope.llm import tokens
from phylloscope.llm.components import components, filtered_joins, write_table


@dataclass(frozen=True)
class Signatures:
    """Keys at which two sets of Jaccard similarity at least ``num / den`` meet."""

    num: int = 9
    den: int = 10
    common: int = 32  # sets that may hold a shingle before it counts as common

    def overlap(self, a: int, b: int) -> int:
        """Least number of shared elements of two linked sets of these sizes."""
        return -(-self.num * (a + b) // (self.num + self.den))

    def partners(self, size: int) -> range:
        return range(-(-self.num * size // self.den), self.den * size // self.num + 1)

    def subset_sizes(self, size: int) -> list[int]:
        """Sizes of the subsets that a set must list to meet every partner."""
        return sorted({self.overlap(size, other) for other in self.partners(size)})

    def lists(self, size: int) -> int:
        """Number of inverted lists that hold a set: more than the elements that any partner lacks."""
        return size - -(-self.num * size // self.den) + 1

    def boundary(self) -> int:
        """Largest size up to which a set's subsets are fewer than the entries it would meet in its lists."""
        size = 1
        while sum(math.comb(size + 1, c) for c in self.subset_sizes(size + 1)) <= self.common * self.lists(size + 1):
            size += 1
        return size


def subset_keys(shingles: np.ndarray, rule: Signatures) -> np.ndarray:
    """One key for each subset that a small set lists: the sum of its elements, by subset size."""
    spread = tokens.mix(shingles)
    total, found = spread.sum(dtype=np.uint64, keepdims=True), []
    for size in rule.subset_sizes(len(shingles)):
        left_out = len(shingles) - size
        if left_out >= 0:
            out = np.array(list(combinations(range(len(shingles)), left_out)), int)
            found.append(tokens.mix(total - spread[out].sum(axis=1, dtype=np.uint64)
                                    + np.uint64(size << 32)))
    return np.concatenate(found)


def list_keys(shingles: np.ndarray, rule: Signatures, common: np.ndarray) -> np.ndarray:
    """Keys of the inverted lists that hold a larger set: its first shingles, ``common`` ones after all others.

    Any order that is the same for all sets gives right results.
    """
    short = shingles >> SHORT
    often = np.append(common, ~np.uint64(0))[np.searchsorted(common, short)] == short
    return tokens.mix(np.concatenate([shingles[~often], shingles[often]])[:rule.lists(len(shingles))])


SHORT = np.uint64(24)  # bits left out where shingles are only counted


def common_shingles(sets: DataFrame, width: int, rule: Signatures, most: int = 1 << 22) -> np.ndarray:
    """Shortened hashes of the shingles that over ``rule.common`` texts hold, in ascending order.

    All texts are counted.  If there are more than ``most`` such shingles, the others are only listed
    like rare ones, which costs time but changes no result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s for _, s in shingle_sets(batch.column(0), width)]
            short = np.concatenate([np.zeros(0, np.uint64), *found]) >> SHORT
            kinds, counts = np.unique(short, return_counts=True)
            part = (kinds % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            used, starts = np.unique(part[order], return_index=True)
            # Five bytes a shingle, as often as texts hold it up to the bar.
            for one, chosen in zip(used.tolist(), np.split(order, starts[1:])):
                times = np.minimum(counts[chosen], rule.common + 1)
                data = np.repeat(kinds[chosen], times).view(np.uint8).reshape(-1, 8)[:, :5]
                yield pa.RecordBatch.from_arrays([pa.array([one]), pa.array([data.tobytes()])], ["part", "shingles"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []

        def finish() -> pa.RecordBatch:
            data = np.frombuffer(b"".join(held), np.uint8).reshape(-1, 5)
            kinds, counts = np.unique(np.pad(data, ((0, 0), (0, 3))).view(np.uint64), return_counts=True)
            often = counts > rule.common
            return pa.RecordBatch.from_arrays(
                [pa.array(kinds[often].astype(np.int64)), pa.array(counts[often])], ["shingle", "texts"])

        for batch in batches:
            for one, data in zip(*(c.to_pylist() for c in batch.columns)):
                if one != now and held:
                    yield finish()
                    held = []
                now = one
                held.append(data)
        if held:
            yield finish()

    parts = 4 * int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = (sets.select("_text").mapInArrow(run, "part long, shingles binary")
               .repartition("part").sortWithinPartitions("part").mapInArrow(count, "shingle long, texts long"))
    found = counted.orderBy(F.desc("texts"), "shingle").limit(most).toArrow().column(0).to_numpy()
    return np.sort(found.astype(np.uint64))


def bitmap(shingles: np.ndarray) -> bytes:
    """The parity of a set's number of shingles in each of at least as many bins, as whole words of 64 bits.

    Two bitmaps differ in no more bits than their sets differ in shingles.
    """
    bins = 1 << max(len(shingles) - 1, 63).bit_length()
    odd = np.bincount((shingles & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, ascending shingle hashes) of each text; a shorter text is one shingle, an empty one none."""
    for row, data, offsets in tokens.text_blocks(column, tokens.WORDS_BLOCK_BYTES):
        found = tokens.words(data, offsets)
        hashes, whole = tokens.grams(found, width), tokens.fits(found, width)
        for r in range(len(offsets) - 1):
            a, b = found.first[r], found.first[r + 1]
            if 0 < b - a < width:
                alone = tokens.Words(found.hashes[a:b], found.starts[a:b], found.lengths[a:b],
                                     np.array([0, b - a]))
                yield row + r, tokens.grams(alone, int(b - a))[:1]
            else:
                yield row + r, np.unique(hashes[a:b][whole[a:b]])


def _set_id(shingles: np.ndarray) -> int:
    """A hash of the whole set, the same for all texts with equal sets."""
    return int(tokens.mix(tokens.mix(shingles).sum(dtype=np.uint64, keepdims=True)
                          + np.uint64(len(shingles)))[0].view(np.int64))


def signed_sets(documents: DataFrame, width: int, rule: Signatures, common: np.ndarray) -> DataFrame:
    """``_id``, ``n``, ``set``, ``bits`` and ``keys`` of the ``_id`` and ``_text`` columns."""
    small = rule.boundary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, bits, keys = [], [], [], []
            for _, shingles in shingle_sets(batch.column(1), width):
                n = len(shingles)
                own = [np.zeros(0, np.uint64)]
                if 0 < n <= small:
                    own.append(subset_keys(shingles, rule))
                if n and rule.partners(n)[-1] > small:
                    own.append(list_keys(shingles, rule, common))
                sizes.append(n)
                ids.append(_set_id(shingles))
                bits.append(bitmap(shingles))
                keys.append(np.concatenate(own).view(np.int64))
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            listed = pa.ListArray.from_arrays(pa.array(ends), pa.array(
                np.concatenate(keys) if keys else np.zeros(0, np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(bits, pa.binary()), listed], ["_id", "n", "set", "bits", "keys"])

    kind = documents.schema["_id"].dataType.simpleString()
    return documents.mapInArrow(run, f"_id {kind}, n long, set long, bits binary, keys array<long>")


def in_tiles(rows: DataFrame, group: str, size: str, run: int) -> DataFrame:
    """``rows`` once for each tile of its ``group`` that needs them, with the tile's runs ``a`` and ``b``.

    The rows of a group are dealt into runs of about ``run`` by their ``set``, and every two
    runs meet in a tile.  ``size`` is the number of rows in the group.
    """
    last = F.ceil(F.col(size) / run).cast("int") - 1
    own = F.pmod(F.xxhash64("set", F.lit(run)), last + 1).cast("int")
    # A tile of one run is part of the tiles it forms with others.
    return (rows.withColumn("own", own).withColumn("last", last)
            .withColumn("other", F.explode(F.sequence(F.lit(0), "last"))).where("own != other OR last = 0")
            .withColumns({"a": F.least("own", "other"), "b": F.greatest("own", "other")})
            .drop("own", "last", "other").repartition(group, "a", "b").sortWithinPartitions(group, "a", "b"))


def _near(bits: np.ndarray, sizes: np.ndarray, rule: Signatures) -> np.ndarray:
    """For each set the first one that it is tied to by bitmaps of linked sets."""
    first, left = np.arange(len(sizes)), np.arange(len(sizes))
    while len(left) > 1:
        seed, reached, left = left[0], [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            apart = np.bitwise_count(bits[left] ^ bits[one]).sum(axis=1, dtype=np.int64)
            near = (rule.den + rule.num) * apart <= (rule.den - rule.num) * (sizes[left] + sizes[one])
            first[left[near]] = seed
            reached += left[near].tolist()
            left = left[~near]
    return first


def candidate_edges(listed: DataFrame, rule: Signatures, run: int = 4096) -> DataFrame:
    """Edges ``u``, ``v`` that connect the sets of each list whose bitmaps allow a link.

    ``listed`` has ``key``, ``often`` (the sets under that key), ``set``, ``n`` and ``bits``.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held = None, []

        def finish() -> pa.RecordBatch:
            found = []
            words = np.array([len(bits) // 8 for _, _, bits in held])
            for width in np.unique(words):
                # Linked sets have bitmaps of equal or double length; the longer are folded.
                chosen = np.flatnonzero((words == width) | (words == 2 * width))
                bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(held[i][2], np.uint64).reshape(-1, width))
                                 for i in chosen])
                ids, sizes = (np.array([held[i][k] for i in chosen]) for k in (0, 1))
                first = _near(bits, sizes, rule)
                tied = first != np.arange(len(first))
                found.append(np.stack([ids[tied], ids[first[tied]]], axis=1))
            found = np.concatenate(found)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["u", "v"])

        for batch in batches:
            for *key, one, n, bits in zip(*(c.to_pylist() for c in batch.columns)):
                if key != tile:
                    if len(held) > 1:
                        yield finish()
                    tile, held = key, []
                held.append((one, n, bits))
        if len(held) > 1:
            yield finish()

    return in_tiles(listed, "key", "often", run).select("key", "a", "b", "set", "n", "bits").mapInArrow(
        compare, "u long, v long")


def candidate_groups(sets: DataFrame, rule: Signatures) -> DataFrame:
    """``node`` and ``component``: groups of sets between which there may be links."""
    alone = sets.groupBy("set").agg(F.first("keys").alias("keys"), F.first("n").alias("n"),
                                    F.first("bits").alias("bits"))
    keyed = write_table(alone.select("set", F.explode("keys").alias("key")), "keys")
    shared = write_table(keyed.groupBy("key").agg(F.count("*").alias("often")).where("often > 1"), "shared-keys")
    # Few keys are shared, so most rows of ``keyed`` need not be shuffled again.
    with filtered_joins(sets.sparkSession):
        listed = write_table(keyed.join(shared.where("often > 1"), "key"), "lists", keyed, shared)
        edges = write_table(candidate_edges(listed.where("often > 1").join(
            alone.select("set", "n", "bits"), "set"), rule).distinct(), "candidates", listed)
    return components(edges, spent=True)


def _linked(members: list[np.ndarray], rule: Signatures) -> np.ndarray:
    """For each set the first set of its component, by exact overlaps of all sets at hand."""
    n = len(members)
    sizes = np.array([len(m) for m in members])
    owner = np.repeat(np.arange(n), sizes)
    _, column, often = np.unique(np.concatenate(members), return_inverse=True, return_counts=True)
    kept = often[column] > 1
    owner, column = owner[kept], column[kept]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((n, n), np.float32)
    step = 4096  # shingles compared at a time
    if len(column):
        for low in range(0, int(column[-1]) + 1, step):
            a, b = np.searchsorted(column, [low, low + step])
            if a < b:
                block = np.zeros((n, step), np.float32)
                block[owner[a:b], column[a:b] - low] = 1
                shared += block @ block.T
    union = sizes[:, None] + sizes[None, :] - shared
    linked = rule.den * shared.astype(np.int64) >= rule.num * union.astype(np.int64)
    np.fill_diagonal(linked, True)  # shingles of one set alone are not counted above
    first = np.arange(n)
    while True:
        lower = np.where(linked, first[None, :], n).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == first).all():
            return first
        first = lower


def exact_links(members: DataFrame, width: int, rule: Signatures, group: int) -> DataFrame:
    """Edges ``u``, ``v`` that connect exactly the linked sets of each candidate group.

    ``members`` has ``set``, ``component``, ``size`` (of the group) and ``_text``.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [s.tobytes() for _, s in shingle_sets(batch.column(3), width)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(packed, pa.binary())],
                                             ["set", "component", "size", "shingles"])

    packed = members.select("set", "component", "size", "_text").mapInArrow(
        pack, "set long, component long, size long, shingles binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, ids, held = None, [], []

        def finish() -> pa.RecordBatch:
            first = _linked(held, rule) if len(held) > 1 else np.zeros(len(held), int)
            pairs = [(ids[i], ids[f]) for i, f in enumerate(first) if i != f]
            return pa.RecordBatch.from_arrays(
                [pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["u", "v"])

        for batch in batches:
            for key, one, shingles in zip(zip(*(batch.column(k).to_pylist() for k in (0, 1, 2))),
                                          batch.column(3).to_pylist(), batch.column(4)):
                if key != tile:
                    if len(held) > 1:
                        yield finish()
                    tile, ids, held = key, [], []
                ids.append(one)
                held.append(np.frombuffer(shingles.as_py(), np.uint64))
        if len(held) > 1:
            yield finish()

    return in_tiles(packed, "component", "size", group).select(
        "component", "a", "b", "set", "shingles").mapInArrow(compare, "u long, v long")


def similar_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3,
                      rule: Signatures = Signatures(), group: int = 256) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key reachable over links.

    Words are runs of characters other than ASCII white space, with A-Z lowered;
    a set holds a text's distinct ``width``-word shingles, or all its words as one
    shingle if there are fewer.  NULL and empty texts have empty sets, which link
    with nothing.  Equal texts link.  ``key`` must be an integer.
    """
    rows = documents.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    signed = write_table(signed_sets(rows, width, rule, common_shingles(rows, width, rule)), "sets")
    sets = (signed.where("n > 0").groupBy("set").agg(F.min("_id").alias("_id")))
    groups = candidate_groups(signed.where("n > 0").select("set", "n", "bits", "keys"), rule)
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    members = write_table(groups.join(sizes, "component").join(sets, groups["node"] == sets["set"]).select(
        "set", "component", "size", "_id"), "members")
    # Only texts of members are shuffled; the comparison holds for all of them.
    with filtered_joins(documents.sparkSession):
        links = write_table(exact_links(members.where("size > 1").join(rows, "_id"), width, rule, group),
                            "links", members)
    joined = components(links, spent=True).select(F.col("node").alias("set"), "component")
    # Components of sets, named by their smallest document.
    named = sets.join(joined, "set", "left").withColumn("component", F.coalesce("component", "set"))
    names = named.groupBy("component").agg(F.min("_id").alias("component_id"))
    named = write_table(named.join(names, "component").select("set", "component_id"), "names")
    return signed.select("_id", "n", F.when(F.col("n") > 0, F.col("set")).alias("set")).join(
        named, "set", "left").select(F.col("_id").alias(key), F.col("n").alias("n_shingles"),
                                     F.coalesce("component_id", "_id").alias("component_id"))
