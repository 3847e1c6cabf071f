"""Vector compression against plain Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from phylloscope.llm import vector_codes


def plain(rows, entries, rounds=4, parts=4, scale=1024):
    """Codes, errors and all entries by the rules, one distance at a time."""
    kept = sorted((k, [math.floor(scale * x) for x in v]) for k, v in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    length = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * length:(p + 1) * length]
    books = [[cut(v, p) for _, v in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for _, v in kept:
                members.setdefault(nearest(cut(v, p), books[p])[1], []).append(cut(v, p))
            books[p] = [[sum(c) // len(members[i]) for c in zip(*members[i])] if i in members else e
                        for i, e in enumerate(books[p])]
    found = {k: [nearest(cut(v, p), books[p]) for p in range(parts)] for k, v in kept}
    text = ",".join(str(c) for book in books for e in book for c in e)
    return ({k: ("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for k, f in found.items()},
            hashlib.sha256(text.encode()).hexdigest())


def test_equals_plain_integers(spark):
    rng = random.Random(8)
    rows = [(k, [round(rng.gauss(0, 1), 1) for _ in range(12)]) for k in range(300)]
    rows += [(300 + k, rows[k][1]) for k in range(40)]  # ties
    rows += [(400, None), (401, [None] * 12), (402, [math.nan] * 12), (403, [math.inf] + [0.0] * 11)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS code", "7 AS tag")
    rows = [(k, v and [x if x is None else float(np.float32(x)) for x in v]) for k, v in rows]
    books = vector_codes.fit_codebooks(frame, entries=20)
    coded = vector_codes.encode_vectors(frame, books)
    assert coded.columns == ["vec_id", "tag", "code", "error"]
    want, digest = plain(rows, 20)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == want
    assert books.digest() == digest
    code, error = want[0]
    near = np.floor(np.array(dict(rows)[0]) * 1024) / 1024 - vector_codes.decode_vector(code, books)
    assert round(float((near ** 2).sum()) * 1024 ** 2) == error
    assert vector_codes.fit_codebooks(frame.limit(0)) is None


def test_early_elimination_keeps_the_nearest():
    rng = np.random.default_rng(3)
    for length in (1, 3, 16, 20):
        parts, entries = rng.integers(-40, 40, (500, length)), rng.integers(-40, 40, (90, length))
        far = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        codes, errors = vector_codes.nearest(parts, entries)
        assert (codes == far.argmin(axis=1)).all() and (errors == far.min(axis=1)).all()


def test_coefficients_come_in_order_of_sign_changes():
    patterns = vector_codes.walsh_hadamard(np.eye(8, dtype=np.int64)).T
    assert (patterns @ patterns.T == 8 * np.eye(8)).all()
    assert [(row[1:] != row[:-1]).sum() for row in patterns] == list(range(8))
