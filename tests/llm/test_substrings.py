"""Repeated passages against a dictionary of all 50-byte strings."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from phylloscope.llm import substrings


def scan(docs):
    first, out = {}, {}
    for i, text in sorted(docs, key=lambda d: d[0]):
        raw = (text or "").encode()
        windows = [raw[k:k + 50] for k in range(len(raw) - 49)]
        gone = set()
        for k, w in enumerate(windows):
            if first.get(w, i) < i:
                gone.update(range(k, k + 50))
        for w in windows:
            first.setdefault(w, i)
        spans = sum(k - 1 not in gone for k in gone)
        out[i] = len(raw), len(gone), spans, bytes(b for k, b in enumerate(raw) if k not in gone)
    return out


def test_equals_a_scan(spark):
    rng = random.Random(8)
    say = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    passages = [say(n) for n in (49, 50, 51, 70, 400, 3000)] + ["a" * 300, "ab" * 90]
    docs = [(i, "".join(rng.choice([say(rng.randint(0, 90)), rng.choice(passages)])
                        for _ in range(rng.randint(0, 9)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, passages[5]), (203, passages[5]), (-4, passages[4])]
    rng.shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS start")
    want = scan(docs)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in substrings.without_repeats(frame).collect()}
    assert got == want
    assert substrings.without_repeats(frame.limit(0)).count() == 0


def test_pieces_are_merged_by_search():
    rng = np.random.default_rng(4)
    lines = [rng.integers(97, 99, 60).astype(np.uint8) for _ in range(6)]
    lines += [lines[0], lines[1], lines[2]]
    build = lambda which, ids: substrings._Piece(
        np.array(ids), np.zeros(len(which), int), np.full(len(which), 60),
        np.concatenate([lines[k] for k in which]))
    pieces = [build([0, 3], [5, 6]), build([1, 6], [2, 7]), build([7, 6, 8], [9, 1, 3])]
    substrings.merge(pieces)
    found = sorted(tuple(map(int, r)) for p in pieces for r in zip(*p.repeats()))
    assert found == [(5, 0, 60), (7, 0, 60), (9, 0, 60)]


def test_runs_cover_every_string_and_equal_strings_have_equal_anchors():
    rng = np.random.default_rng(5)
    passage = rng.integers(97, 123, 9000).astype(np.uint8)
    sizes = [0, 49, 50, 40_000, 9000, 3, 60_000, 0]
    offsets = np.cumsum([0, *sizes])
    data = rng.integers(97, 100, offsets[-1]).astype(np.uint8)
    copies = [30_000, offsets[4], offsets[6] + 100, offsets[6] + 50_001]  # three of them lie across parts hashed at once
    for at in copies:
        data[at:at + len(passage)] = passage
    row, start, count, anchor = substrings.runs(data, offsets)
    strings = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
    assert strings.tolist() == [s for a, b in zip(offsets, offsets[1:]) for s in range(a, b - 49)]
    assert (offsets[row] <= start).all() and (start + count + 49 <= offsets[row + 1]).all()
    of = dict(zip(strings.tolist(), np.repeat(anchor, count).tolist()))
    for at in copies[1:]:
        assert all(of[at + k] == of[copies[0] + k] for k in range(len(passage) - 49))


def test_anchors_take_little_memory_beside_the_text():
    data = np.random.default_rng(6).integers(97, 123, 4 << 20).astype(np.uint8)
    tracemalloc.start()
    substrings.runs(data, np.array([0, len(data)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * len(data)
