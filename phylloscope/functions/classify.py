"""The deterministic stub classifier as column expressions: keyword rules, then a name hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword rules in priority order: (keyword in the lower-cased file name, class, confidence).
KEYWORD_RULES = (
    ("healthy", "healthy", 0.97),
    ("blight", "blight", 0.88),
    ("rust", "rust", 0.88),
    ("spot", "leaf_spot", 0.88),
    ("mildew", "powdery_mildew", 0.88),
    ("rot", "root_rot", 0.88),
    ("scab", "scab", 0.88),
)

# Classes indexed by the name hash, in index order 0-6.
HASH_CLASSES = ("blight", "leaf_spot", "powdery_mildew", "rust", "root_rot", "scab", "healthy")

# Notes written with each kind of stub prediction.
HEALTHY_NOTE = "Matched healthy keyword in filename."
DISEASE_NOTE = "Matched disease keyword '{keyword}' in filename."
HASH_NOTE = "No keyword matched; used deterministic hash fallback."

RULE_SOURCE = "stub_rule"
HASH_SOURCE = "stub_hash"

RESULT_FIELDS = ("predicted_class", "confidence", "source_type", "notes")


def _result(cls: Column, confidence: Column, source: str, notes: Column) -> Column:
    return F.struct(cls.alias("predicted_class"), confidence.cast("double").alias("confidence"),
                    F.lit(source).alias("source_type"), notes.alias("notes"))


def keyword_match(filename: Column, rules=KEYWORD_RULES) -> Column:
    """Struct of the first matching keyword rule on the lower-cased name, NULL when none matches."""
    name = F.lower(filename)
    expr = None
    for keyword, cls, confidence in rules:
        note = HEALTHY_NOTE if cls == "healthy" else DISEASE_NOTE.format(keyword=keyword)
        value = _result(F.lit(cls), F.lit(confidence), RULE_SOURCE, F.lit(note))
        cond = F.contains(name, F.lit(keyword))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def hash_fallback(filename: Column, classes=HASH_CLASSES) -> Column:
    """Struct of the hash-based class and confidence of a name.

    SHA-256 of the UTF-8 lower-cased name: hex digits 1-8 modulo 7 pick the
    class, digits 9-12 modulo 35 give a confidence of 0.55-0.89.
    """
    digest = F.sha2(F.lower(filename), 256)
    index = F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(len(classes)))
    spread = F.pmod(F.conv(F.substring(digest, 9, 4), 16, 10).cast("long"), F.lit(35))
    cls = F.element_at(F.array(*[F.lit(c) for c in classes]), (index + 1).cast("int"))
    confidence = (spread + 55).cast("double") / F.lit(100.0)
    return _result(cls, confidence, HASH_SOURCE, F.lit(HASH_NOTE))


def stub_predict(filename: Column) -> Column:
    """Keyword rules first, else the hash fallback; a struct of the four prediction fields."""
    return F.coalesce(keyword_match(filename), hash_fallback(filename))
