"""Quality metrics and shard placement against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from phylloscope.llm.quality_rules import quality_rules
from phylloscope.llm.sharding import shard_records

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def metrics(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    n = len(words)
    return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeated), n < 20 or 100 * len(repeated) > 30 * n)


def test_metrics(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a b \x0bc", "one two three four five six seven eight " * 2, "x " * 4000]
    texts += ["".join(rng.choice(["the ", "é# ", "b\n", "| ", "of\n\n"]) for _ in range(n)) for n in range(0, 200, 7)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS n_words")
    found = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert {i: tuple(found[i][1:7])[:5] + (found[i].base_failed,) for i in found} == \
        {i: metrics(t) for i, t in enumerate(texts)}
    assert not any(r.kept and r.base_failed for r in found.values())
    assert quality_rules(docs.limit(0)).count() == 0


def test_shards(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit(1).alias("shard")).union(
        spark.createDataFrame([(None, 1), (5, 1), (5, 1)], "doc_id long, shard int"))
    weights = [1.0, 1.0, 2.0, 0.0]
    placed = shard_records(rows, "doc_id", weights).collect()
    assert len(placed) == 6003
    for shard in range(4):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) / 6003 - weights[shard] / 4) < 0.03
    grown = {r.doc_id: r.shard for r in shard_records(rows, "doc_id", [*weights, 1.0]).collect()}
    assert all(grown[r.doc_id] == r.grown_shard and r.grown_shard in (r.shard, 4) for r in placed)
    assert shard_records(rows.limit(0), "doc_id", weights).count() == 0
