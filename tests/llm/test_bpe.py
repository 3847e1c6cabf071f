"""Byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest

from phylloscope.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def reference():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def coder():
    return bpe.codec(bpe.read_vocabulary(PATH))


# Invented texts with odd spacing, scripts, control characters and special tokens.
ODD = ["", " ", "\n\n  x", "a" * 5000, "ab" * 3000, "   " * 700 + "b", "I'll don't 'S '", "x<|endoftext|>y <|endoftext|>",
       "日本語テキスト 🎉👩‍👩‍👧", "a\x1cb\x85c᠎d​e　f", "1234567 ½ ² ٣٤", "\r\n\t mixed \t\n", "ÀÉÎ ñandú", "\x00\x01"]


def test_ids_and_text_equal_the_library(coder, reference):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("aabbcdeé '.,\n 1_#") for _ in range(rng.randint(1, 300)))
                   for _ in range(300)]
    for text in texts:
        ids = reference.encode(text, add_special_tokens=False).ids
        assert coder.encode(text) == ids, text[:80]
        assert coder.decode(ids) == reference.decode(ids, skip_special_tokens=False) == text


def test_every_character_is_split_like_the_library(coder, reference):
    for start in range(0, 0x30000, 64):
        text = "".join(f"a{chr(c)}b {chr(c)} " for c in range(start, start + 64)
                       if not 0xD800 <= c < 0xE000)
        assert coder.encode(text) == reference.encode(text, add_special_tokens=False).ids, hex(start)


def test_rows_round_trip(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([None, *ODD, *ODD])],
                                 "doc_id long, text string")
    vocabulary = bpe.read_vocabulary(PATH)
    encoded = bpe.encode(rows, vocabulary)
    decoded = {r.doc_id: r.text for r in bpe.decode(encoded, vocabulary).collect()}
    assert decoded == {r.doc_id: r.text or "" for r in rows.collect()}
    digests = bpe.round_trip_digests(rows, vocabulary).collect()
    assert all(r.exact for r in digests) and len(digests) == rows.count()
    assert bpe.round_trip_digests(rows.limit(0), vocabulary).count() == 0
