"""Learned scores on held-out rows, and the parts that can be stated exactly."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from phylloscope.llm import jobs, quality_model, toxicity


def area(rows) -> float:
    """Chance that a row with label 1 scores above one with label 0."""
    good, bad = ([r.score for r in rows if r.label == k] for k in (1, 0))
    return np.mean([(a > b) + (a == b) / 2 for a in good for b in bad])


@pytest.mark.parametrize("job,label,least", [
    (jobs.score_quality, "quality", 0.95), (jobs.score_toxicity, "toxic", 0.85)])
def test_held_out_rows_are_ranked(spark, job, label, least):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = job(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet").withColumnRenamed(label, "label")
    assert area(found.where("held_out").join(labels, "doc_id").select("score", "label").collect()) > least


@pytest.mark.parametrize("score", [quality_model.score_quality, toxicity.score_toxicity])
def test_odd_rows(spark, score):
    texts = [None, "", "   ", "one two", "one two", "word " * 3000, "ß\n\n| | |"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr(
        "*", "0 AS quality", "1 AS _id", "2 AS score")
    labels = spark.createDataFrame([(0, 1, 1), (3, None, None), (5, 0, 0), (None, 1, 1), (99, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        rows = score(docs, known).collect()
        assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
        assert {r.score for r in rows if r.doc_id == 3} == {r.score for r in rows if r.doc_id == 4}
    assert score(docs.limit(0), labels).count() == 0


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = list(itertools.accumulate(
            range(1, len(b) + 1), lambda left, j: min(left + 1, row[j] + 1, row[j - 1] + (x != b[j - 1])),
            initial=i))
    return row[-1]


def test_near_terms_equal_edit_distance():
    terms = ["abbab", "aab", "babba"]
    near = toxicity.NearTerms(terms)
    for size in range(7):
        for letters in itertools.product("abc", repeat=size):
            word = "".join(letters)
            least = min(distance(word, t) for t in terms)
            fuzzy = min(distance(word, t) for t in terms if len(t) >= toxicity.FUZZY_LENGTH)
            assert near.match(word) == (2 if least == 0 else int(fuzzy == 1)), word


def test_isotonic_is_the_closest_rising_curve():
    levels, chances = quality_model.isotonic(
        np.array([0., 1, 2, 3]), np.array([0., 3, 1, 4]), np.array([2., 4, 4, 4]))
    assert list(levels) == [0, 1.5, 3] and list(chances) == [0, 0.5, 1]


def test_quotation_is_told_from_abuse():
    counter = toxicity.Counter(["blorfed"])  # an invented insult
    quoted, abuse, misspelled = map(counter.features, (
        'the word "blorfed" is old', "you are so blorfed", "you are so blorfd"))
    assert quoted[5] == 1 and abuse[5] == 0 and abuse[6] == 1 and misspelled[3] > 0 == misspelled[1]


def test_rare_terms_are_learned_and_copies_change_nothing(spark):
    # Invented insults: one in every toxic text, one in 4 of 100.
    words = ["".join(w) for w in itertools.product("abcdefghij", repeat=3)]
    toxic = [f"{w} blorfed" + f" {w} snarkle" * (i < 4) for i, w in enumerate(words[:100])]
    texts = [(t, 1.0) for t in toxic] + [(f"{w} garden", 0.0) for w in words[100:]]
    for rows in (texts, texts + [(toxic[50], 1.0)] * 3000):
        frame = spark.createDataFrame(rows, "_text string, _label double")
        assert toxicity.learn_terms(frame) == (["blorfed"], ["snarkle"])
    seen = toxicity.Counter(["blorfed"], ["snarkle"]).features("snarkle, snarkle and snarkel snarkl")
    assert seen[1] == seen[7] == 0 and seen[8] == np.log1p(2) and seen[9] == seen[10] == np.log1p(1)
