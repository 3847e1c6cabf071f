"""Score documents for toxicity by a learned lexicon that also catches misspelled terms.

Terms are words that labelled toxic documents use in several different places and
clean ones hardly ever.  Strong terms are common in toxic documents, weak ones are
rarer; the two are counted apart.  They form a trie, and a Levenshtein automaton walks it
together with each word of a text, so a word is compared with all terms at once
and dropped as soon as no term can be near.  The words around a hit tell
quotation from abuse.  A logistic model weighs these counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phylloscope.llm.labels import fold, learning_rows

LEARNING_ROWS = 12_000  # most labelled rows to learn from
TERMS = 5_000  # most terms of the lexicon
LEAST_CONTEXTS = 3  # different words before a term in toxic documents
LEAST_ODDS = 8.0  # how many times likelier a term must be in a toxic document, less one standard error
STRONG_SHARE = 0.05  # of the different toxic texts, as different contexts of a strong term
FUZZY_LENGTH = 5  # shorter terms must be spelled exactly
CONTEXT = 6  # words looked at on either side of a hit

WORD = re.compile(r"[^\W\d_]+")
# Words and marks of reported speech, and words that address somebody.
QUOTING = frozenset("said says called quote quoted word term dijo palabra mot dit sagte wort".split())
ADDRESSING = frozenset("you your youre du dein ihr tu te vous votre eres usted".split())
MARKS = "\"“”«»„'‘’"


class NearTerms:
    """A trie of terms walked by Levenshtein automata that allow one edit.

    A state holds the trie nodes a word may have reached, each with the edits
    spent.  States and steps are made when first needed and then reused.
    """

    def __init__(self, terms: Iterable[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = term
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._closed({(0, 0)})

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """Add the nodes reached by leaving out one letter of a term."""
        skipped = {(child, 1) for node, edits in state if not edits
                   for child in self.children[node].values()}
        return frozenset(state | skipped)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in state:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if not edits:
                after.add((node, 1))  # an extra letter
                after.update((child, 1) for child in self.children[node].values())  # a wrong one
        return self._closed(after)

    def match(self, word: str) -> int:
        """2 if the word is a term, 1 if it is one edit from a longer term, else 0."""
        state = self.start
        for letter in word:
            key = state, letter
            after = self.steps.get(key)
            if after is None:
                if len(self.steps) > 200_000:
                    self.steps.clear()
                after = self.steps[key] = self._step(state, letter)
            if not after:
                return 0
            state = after
        found = [(edits, self.ends[node]) for node, edits in state if node in self.ends]
        if any(not edits for edits, _ in found):
            return 2
        return int(any(len(term) >= FUZZY_LENGTH for _, term in found))


FEATURES = 11


class Counter:
    """Counts of hits in a text, split by how they are spelled and used."""

    def __init__(self, strong: Iterable[str], weak: Iterable[str] = ()) -> None:
        self.strong, self.weak = NearTerms(strong), NearTerms(weak)
        self.known: dict[str, int] = {}

    def _kind(self, word: str) -> int:
        """4 for a strong term, 3 for a misspelled one, 2 and 1 for weak ones, else 0."""
        strong, weak = self.strong.match(word), self.weak.match(word)
        return 4 if strong == 2 else 2 if weak == 2 else 3 if strong else weak

    def features(self, text: str | None) -> list[float]:
        """Ones, exact and misspelled hits of strong terms, their share, quoted and addressed hits of
        all but misspelled weak terms, the number of different strong terms, and hits, different terms
        and misspellings of weak ones; NULL has none.
        """
        body = (text or "").lower()
        words = WORD.findall(body)
        known, hits = self.known, {}
        for word in set(words):
            kind = known.get(word)
            if kind is None:
                if len(known) > 500_000:
                    known.clear()
                kind = known[word] = self._kind(word)
            if kind:
                hits[word] = kind
        if not hits:
            return [1.0] + [0.0] * (FEATURES - 1)
        exact = fuzzy = rare = quoted = addressed = 0
        different = [list(hits.values()).count(kind) for kind in range(5)]
        for at, match in enumerate(WORD.finditer(body)):
            kind = hits.get(match[0], 0)
            if kind < 2:
                continue
            exact += kind == 4
            fuzzy += kind == 3
            rare += kind == 2
            around = words[max(0, at - CONTEXT):at + CONTEXT + 1]
            edge = body[max(0, match.start() - 1):match.start()] + body[match.end():match.end() + 1]
            quoted += any(c in MARKS for c in edge) or not QUOTING.isdisjoint(around)
            addressed += not ADDRESSING.isdisjoint(around)
        seen = max(1, exact + fuzzy + rare)
        return [1.0, float(exact > 0), np.log1p(exact), np.log1p(fuzzy),
                min(1.0, 20 * (exact + fuzzy) / len(words)), quoted / seen, addressed / seen,
                np.log1p(different[4]), np.log1p(rare), np.log1p(different[2]), np.log1p(different[1])]


def learn_terms(rows: DataFrame, most: int = TERMS) -> tuple[list[str], list[str]]:
    """Strong and weak terms from labelled rows of ``_text`` and ``_label``.

    A word counts once for each different word before it and a text once for all
    its copies, so that copies change nothing.
    """
    by_label = F.max("_label").alias("toxic"), F.max(1 - F.col("_label")).alias("clean")
    n_toxic, n_clean = rows.groupBy(F.xxhash64("_text")).agg(*by_label).agg(
        F.sum("toxic"), F.sum("clean")).first()
    if not n_toxic:
        return [], []
    words = F.regexp_extract_all(F.lower("_text"), F.lit(r"\p{L}+"), F.lit(0))
    pairs = (rows.select("_label", words.alias("_words"))
             .select("_label", F.explode(F.transform("_words", lambda w, i: F.struct(
                 w.alias("word"), F.get("_words", i - 1).alias("before")))).alias("_use"))
             .select("_label", "_use.*").where(F.length("word") >= 4))
    uses = pairs.groupBy("word", "before").agg(*by_label)
    toxic, clean = F.sum("toxic") + 0.5, F.sum("clean") + 0.5
    odds = toxic / (n_toxic + 1) / (clean / (n_clean + 1)) * F.exp(-F.sqrt(1 / toxic + 1 / clean))
    found = (uses.groupBy("word").agg(F.sum("toxic").alias("n"), odds.alias("odds"))
             .where((F.col("n") >= LEAST_CONTEXTS) & (F.col("odds") >= LEAST_ODDS))
             .orderBy(F.desc("n"), "word").limit(most).collect())
    bar = max(LEAST_CONTEXTS, STRONG_SHARE * n_toxic)
    return sorted(r.word for r in found if r.n >= bar), sorted(r.word for r in found if r.n < bar)


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; the first column is the constant."""
    weights = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty @ weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return weights


def score_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", folds: int = 3, held_out: int = 1,
                   threshold: float = 0.7, most: int = LEARNING_ROWS) -> DataFrame:
    """Learn from labelled rows outside the held-out fold and score every row's whole text.

    Returns ``key``, ``held_out``, ``score`` and ``predicted``.  NULL and empty
    texts get the score of a text without hits; without labels all scores are 0.5.
    """
    rows = documents.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    # About ``most`` rows of two numbers each.
    chosen = F.broadcast(learning_rows(labels, key, label, folds, held_out, most))
    learning = rows.join(chosen, "_id").select("_text", "_label").persist()
    terms = learn_terms(learning)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(*terms)
        for batch in batches:
            x = [counter.features(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), batch.column(1)],
                                             ["x", "y"])

    seen = learning.mapInArrow(count, "x array<double>, y double").toArrow()
    learning.unpersist()
    weights = np.zeros(FEATURES)
    if seen.num_rows:
        weights = logistic(np.array(seen["x"].to_pylist()), seen["y"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(*terms)
        for batch in batches:
            x = np.array([counter.features(t.as_py()) for t in batch.column(1)]).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(1 / (1 + np.exp(-x @ weights)))], ["_id", "score"])

    kind = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"_id {kind}, score double").select(
        F.col("_id").alias(key), (fold(F.col("_id"), folds) == held_out).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
