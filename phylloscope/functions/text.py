"""Text helpers with exactly defined white space and case rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, as a regex character class.
UNICODE_SPACE = (r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
                 r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def unicode_strip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(col, f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def is_blank(col: Column) -> Column:
    """True when the value is NULL or holds only Unicode white space."""
    return col.isNull() | ~col.rlike(f"[^{UNICODE_SPACE[1:-1]}]")


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters A-Z only, leaving every other character as it is."""
    return F.translate(col, _ASCII_UPPER, _ASCII_LOWER)


def normalized_label(col: Column) -> Column:
    """A label compared loosely: surrounding Unicode white space removed, Unicode lower-cased."""
    return F.lower(unicode_strip(col))
