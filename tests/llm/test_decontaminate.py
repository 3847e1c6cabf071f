"""Benchmark passages in documents, against a scan of all windows."""

from __future__ import annotations

import random
import re

from phylloscope.llm.decontaminate import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scan(text, items):
    words, hit, found = split(text), set(), set()
    for item, body in items:
        own = split(body)
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_equals_a_scan_of_all_windows(spark):
    rng = random.Random(3)
    vocabulary = ["Ab", "b", "ñu", "d1", "É", "zz", "q", "W"]
    say = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", "!"]) for _ in range(n))
    # Invented items: ordinary, repeated, shorter than a passage, empty and NULL.
    items = [(i, say(rng.choice([10, 14, 40]))) for i in range(12)]
    items += [(20, items[0][1]), (21, say(4)), (22, say(9)), (23, ""), (24, None), (25, "...")]
    docs = [(i, " ".join([say(rng.randint(0, 60)), rng.choice(items)[1] or "", say(rng.randint(0, 9))]))
            for i in range(60)]
    docs += [(100, None), (101, ""), (102, "?!"), (103, items[1][1]), (104, items[1][1]),
             (105, say(5000) + items[2][1])]
    documents = spark.createDataFrame(docs, "doc_id long, text string").selectExpr(
        "*", "1 AS item_id", "'x' AS hash", "2 AS size")
    found = contamination(documents, spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r.items) for r in found.collect()}
    assert got == {i: scan(t, items) for i, t in docs}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in contamination(docs, none).collect()] == [(1, 3, 0, [])]
    assert contamination(docs.limit(0), none).count() == 0
