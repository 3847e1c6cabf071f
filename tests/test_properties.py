"""Property-based checks of the exact rounding and the confidence parser against Python."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from phylloscope.functions import numeric
from tests.test_functions import _python_parse

settings.register_profile("spark", deadline=None, max_examples=25)
settings.load_profile("spark")

doubles = st.floats(min_value=0.0, max_value=1.0, allow_nan=False, allow_infinity=False)
ties = st.integers(min_value=0, max_value=19999).map(lambda k: (2 * k + 1) / 20000)
texts = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{0,3}(\.[0-9]{0,7})?([eE][+-]?[0-9]{1,2})?[ \t]?\Z"),
    st.sampled_from(["nan", "-NaN", "INF", "-inf", "Infinity", "0,5", "1.2.3", "", " ", "x"]),
    # U+001C-U+001F: Python's strip() removes them, Unicode White_Space does not.
    st.text(alphabet=st.characters(blacklist_characters="\x1c\x1d\x1e\x1f"), max_size=6),
)


@given(st.lists(st.one_of(doubles, ties), min_size=1, max_size=200))
def test_round_half_even_equals_python_round(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(numeric.round_half_even(F.col("x"), 4).alias("r")).collect()]
    assert got == [round(v, 4) for v in values]


@given(st.lists(texts, min_size=1, max_size=100))
def test_parse_confidence_equals_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.c for r in df.select(numeric.parse_confidence(F.col("t")).alias("c")).collect()]
    assert got == [_python_parse(v) for v in values]
