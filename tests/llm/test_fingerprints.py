"""Phrase fingerprints against a plain parse and the true share of common phrases."""

from __future__ import annotations

import random

import pyarrow as pa

from phylloscope.llm import fingerprints


def phrases(data):
    """The phrases of a text, each looked up whole."""
    found, start = set(), 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in found:
            found.add(data[start:end])
            start = end
    return found


def prose(rng, words):
    return " ".join(rng.choice(["the", "sea", "Übung", "of", "naïve", "leaf", "rust", "mildew", "spots"])
                    + rng.choice(["", "", "s", "."]) for _ in range(words))


def test_parse_equals_a_plain_one():
    rng = random.Random(5)
    for text in ["", "a", "aaaaaaaaaaaa", "ab" * 50, prose(rng, 300), "\x00\x00\x00\x01" * 9]:
        data = text.encode()
        ends = fingerprints.phrase_ends(data)
        assert {data[a:b] for a, b in zip([0, *ends], ends)} == phrases(data)


def test_likeness_is_the_share_of_common_phrases(spark):
    rng = random.Random(6)
    rows = [("", None), ("", "x"), ("same", "same")]
    for kept in (0, 100, 300, 400):
        start = prose(rng, kept)
        rows.append((start + prose(rng, 400 - kept), start + str(rng.random()) * (400 - kept)))
    frame = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "doc_id long, text string, other string")
    printed = fingerprints.phrase_fingerprints(frame, {"a": "text", "b": "other"})
    got = {r.doc_id: r for r in printed.withColumn("near", fingerprints.likeness("a", "b")).collect()}
    for k, (one, other) in enumerate(rows):
        one, other = phrases(one.encode()), phrases((other or "").encode())
        share = len(one & other) / len(one | other) if one | other else 1.0
        assert abs(got[k].near - share) < 0.15, k
    assert (got[0].near, got[1].near, got[2].near) == (1.0, 0.0, 1.0)
    assert got[2].a == got[2].b
    assert fingerprints.phrase_fingerprints(frame.limit(0), {"a": "text"}).count() == 0


def test_a_fingerprint_does_not_depend_on_its_neighbours():
    texts = [prose(random.Random(k), 50) for k in range(20)]
    together = fingerprints.signatures(pa.array(texts))
    for k, text in enumerate(texts):
        assert (fingerprints.signatures(pa.array([text]))[0] == together[k]).all()
