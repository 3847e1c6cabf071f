"""Keep or drop documents by a table of thresholds, compiled into column expressions.

The metrics are length, symbol, stop-word and line figures of the whole text.
They are computed by built-in functions in one pass over a document's words and
lines; no document is compared with another, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "on", "with", "was", "as", "by", "this",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "en", "dans", "est", "que", "qui", "pour",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht", "auf", "ein", "eine", "im",
    "el", "los", "las", "y", "se", "del", "por", "con", "para", "una", "no", "al", "lo", "su", "es",
)


@dataclass(frozen=True)
class Rule:
    """A document fails when ``metric / per`` lies outside [``low``, ``high``]; bounds may be absent."""

    metric: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def failed(self) -> Column:
        """Compared by cross-multiplication, so a zero denominator needs no special case."""
        scale = F.col(self.per) if self.per else F.lit(1)
        sides = [F.col(self.metric) < F.lit(self.low) * scale] if self.low is not None else []
        sides += [F.col(self.metric) > F.lit(self.high) * scale] if self.high is not None else []
        return reduce(Column.__or__, sides, F.lit(False))


# Texts that are too short, or say the same thing again and again.
BASE_RULES = (
    Rule("n_words", low=20),
    Rule("n_repeat_words", per="n_words", high=0.3),
)

# Texts that are not running prose: odd word lengths, symbols in place of words,
# hardly any function words, or mostly repeated lines.
PROSE_RULES = (
    Rule("word_chars", per="n_words", low=2, high=20),
    Rule("n_symbols", per="n_words", high=0.15),
    Rule("n_stop_words", per="n_words", low=0.02),
    Rule("n_dup_lines", per="n_lines", high=0.5),
)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, even where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def _window_hashes(words: Column) -> Column:
    """A hash of each run of 8 words."""
    return _bound(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.transform(
        F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)),
        lambda i: F.xxhash64(F.slice(hashes, i, WINDOW))))


def _repeated(windows: Column) -> Column:
    """Number of words covered by windows whose hash occurs more than once in the text."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(at: Column) -> Column:
        step = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(at, step, lambda acc, i: F.struct(
            i.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n")),
            lambda acc: acc["n"])

    return _bound(placed, lambda s: covered(F.sort_array(F.transform(
        F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"])
                 .__or__(x["h"] == F.get(s, k + 1)["h"])),
        lambda x: x["i"]))))


def text_metrics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the metrics the rules use; a NULL text counts as an empty one.

    Equal 8-word windows are recognised by 64-bit hashes of their words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD))
    split = documents.withColumns({
        "_words": F.array_remove(F.split(body, SPACE), ""), "_lines": lines})
    n_words = F.size("_words")
    windows = F.when(n_words >= WINDOW, _window_hashes(F.col("_words")))
    windowed = split.withColumn("_windows", windows)
    return windowed.withColumns({
        "n_words": n_words.cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOL)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(*STOP_WORDS))).cast("long"),
        "n_repeat_words": F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            _repeated(F.col("_windows"))).otherwise(0).cast("long"),
    }).drop("_words", "_lines", "_windows")


def apply_rules(metrics: DataFrame, base: Sequence[Rule] = BASE_RULES,
                more: Sequence[Rule] = PROSE_RULES) -> DataFrame:
    """Add ``base_failed`` and ``kept``: a document stays if it fails no rule of either table."""
    failed = [reduce(Column.__or__, [r.failed() for r in rules], F.lit(False))
              for rules in (base, more)]
    return metrics.withColumns({"base_failed": failed[0], "kept": ~failed[0] & ~failed[1]})


def quality_rules(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Metrics and verdict per document; repeated rows are judged one by one."""
    rows = documents.select(F.col(key), F.col(text).alias("_text"))
    return apply_rules(text_metrics(rows, "_text")).select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_lines", "n_stop_words")
