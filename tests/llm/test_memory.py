"""Tasks work on a part of their texts at a time, so their memory does not follow the size of a batch."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest

from phylloscope.llm import quality_model, similarity


@pytest.mark.parametrize("work", [quality_model.statistics_blocks, lambda texts: similarity.shingle_sets(texts, 5)],
                         ids=["statistics", "shingles"])
def test_many_texts_are_split_into_words_in_parts(work):
    texts = pa.array(["one two three four five six seven eight nine ten " * 40] * 4000)
    tracemalloc.start()
    try:
        for _ in work(texts):
            pass
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 60 << 20
