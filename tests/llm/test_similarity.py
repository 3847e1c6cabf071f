"""The set-similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from phylloscope.llm.similarity import (SHORT, Signatures, bitmap, common_shingles, list_keys, similar_documents,
                                        subset_keys)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) > 2 else \
        {tuple(words)} - {()}


def expected(docs):
    sets = {i: shingles(t) for i, t in docs}
    name = {i: i for i in sets}
    for _ in range(len(docs)):
        before = dict(name)
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
        if name == before:
            break
    return {i: (len(sets[i]), name[i]) for i in sets}


def test_equals_all_pairs(spark):
    rng = random.Random(11)
    word = lambda: rng.choice(["Ab", "cd", "é", "x1", "--"]) + str(rng.randint(0, 400))
    docs = [None, "", " ", "a b", "A b", "a b c", "a", "a b c"]
    for size in [5, 12, 14, 20, 21, 23, 24, 30, 45, 80, 200, 700]:
        base = [word() for _ in range(size)]
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 45))):
                copy[rng.randrange(len(copy))] = word()
            docs.append(" ".join(copy[rng.randint(0, 1):]))
    rng.shuffle(docs)
    docs = list(enumerate(docs))
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS component")
    want = expected(docs)
    assert len({name for _, name in want.values()}) < len(docs) - 20
    for group in (256, 4):  # also with groups cut into tiles
        got = {r.doc_id: (r.n_shingles, r.component_id)
               for r in similar_documents(frame, group=group).collect()}
        assert got == want
    assert similar_documents(frame.limit(0)).count() == 0


@pytest.mark.parametrize("rule", [Signatures(), Signatures(num=4, den=5)])
def test_linked_sets_share_a_key(rule):
    rng = np.random.default_rng(2)
    small = rule.boundary()
    for _ in range(3000):
        size = int(rng.integers(1, 120))
        other = int(rng.choice(rule.partners(size)))
        shared = rule.overlap(size, other)
        if shared > min(size, other) or not other:
            continue
        base = np.unique(rng.integers(0, 2 ** 64, size + other + 1, dtype=np.uint64))
        rng.shuffle(base)
        a, b = np.sort(base[:size]), np.sort(base[size - shared:size - shared + other])
        common = np.sort(rng.choice(base, len(base) // 2) >> SHORT)
        keys = subset_keys if max(size, other) <= small else lambda s, rule: list_keys(s, rule, common)
        assert np.intersect1d(keys(a, rule), keys(b, rule)).size, (size, other)
        # A longer bitmap is folded to the length of the shorter one.
        short, long = sorted((np.frombuffer(bitmap(s), np.uint64) for s in (a, b)), key=len)
        apart = np.bitwise_count(np.bitwise_xor.reduce(long.reshape(-1, len(short))) ^ short).sum()
        assert apart <= size + other - 2 * shared and len(long) <= 2 * len(short)


def test_common_shingles_are_those_of_many_texts(spark):
    texts = [f"all of them say this {i} and go on {i} {i}" for i in range(40)] + ["said once or twice"] * 2
    frame = spark.createDataFrame([(t,) for t in texts], "_text string")
    # "all of them", "of them say", "them say this" and "and go on".
    assert len(common_shingles(frame, 3, Signatures())) == 4
    assert len(common_shingles(frame, 3, Signatures(common=40))) == 0
    assert len(common_shingles(frame, 3, Signatures(), most=2)) == 2
