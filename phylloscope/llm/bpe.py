"""Byte-level BPE encoding by dynamic programming over prefixes, and exact decoding.

Merging pairs in rank order gives each text one encoding, and every prefix of a
text an encoding of its own.  An encoding is right exactly if each token in it,
and each pair of neighbours, is what merging would leave.  So the last token of
a prefix can be chosen from the tokens that end there: it is the only one that
is compatible with the last token of the prefix before it.  An automaton over
the vocabulary, whose suffix links list all tokens ending at a position,
proposes the candidates; back-pointers from the end then give the ids.  The work
grows linearly with the text, however long a run without spaces is.

The vocabulary is the ``tokenizers`` JSON format with byte-level BPE, no
normalizer and the usual split into words, numbers, punctuation and spaces.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
         r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# Encodings of frequent pieces are kept per Python worker, up to this many.
CACHED_PIECES = 150_000
CACHED_LENGTH = 64


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder of one vocabulary; texts are handled as Latin-1 views of their bytes."""

    def __init__(self, vocabulary: str) -> None:
        import ahocorasick
        spec = json.loads(vocabulary)
        if spec.get("normalizer") or spec["model"]["type"] != "BPE":
            raise ValueError("expected a byte-level BPE vocabulary without a normalizer")
        symbols = _byte_symbols()
        ids: dict[str, int] = spec["model"]["vocab"]
        self.bytes_of = {i: bytes(symbols[c] for c in token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.bytes_of.update({i: text.encode() for text, i in self.special.items()})
        self.rank: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            self.rank[pair] = rank
            parts.setdefault(ids[left + right], pair)
        self._edges(parts)
        self.compatible: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if self._stands(i, parts):
                raw = self.bytes_of[i].decode("latin-1")
                self.automaton.add_word(raw, (i, len(raw)))
        self.automaton.make_automaton()
        self.pieces = regex.compile(PIECE)
        self.marks = regex.compile("(" + "|".join(
            map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") \
            if self.special else None
        self.cache: dict[str, tuple[int, ...]] = {}

    def _edges(self, parts: dict[int, tuple[int, int]]) -> None:
        """Subtokens at a token's left and right edge, each with the rank of the merge that ends it."""
        never = len(self.rank)
        self.edges = []
        for side in (0, 1):
            table = {}
            for token in self.bytes_of:
                part, ends, edge = token, never, []
                while True:
                    edge.append((part, ends))
                    if part not in parts:
                        break
                    ends = self.rank[parts[part]]
                    part = parts[part][side]
                table[token] = edge
            self.edges.append(table)

    def _clash(self, left: int, right: int, before: int) -> bool:
        """Whether a merge ranked under ``before`` joins the two tokens across their border.

        It does if both its sides are still unmerged by then; of equal merges
        the leftmost comes first.
        """
        for a, a_ends in self.edges[1][left]:
            for b, b_ends in self.edges[0][right]:
                rank = self.rank.get((a, b))
                if rank is not None and rank < before and rank < a_ends and rank <= b_ends:
                    return True
        return False

    def _stands(self, token: int, parts: dict[int, tuple[int, int]]) -> bool:
        """Whether merging the token's own bytes gives that token."""
        if token not in parts:
            return True
        left, right = parts[token]
        return (self._stands(left, parts) and self._stands(right, parts)
                and not self._clash(left, right, self.rank[left, right]))

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Token ids of one piece of the split text."""
        raw = piece.encode().decode("latin-1")
        last: list[tuple[int, int]] = [(-1, 0)] * (len(raw) + 1)  # token and where it starts
        compatible, never = self.compatible, len(self.rank)
        for end, (token, length) in self.automaton.iter(raw):
            end += 1
            start = end - length
            if last[end][0] >= 0:
                continue
            if start:
                pair = last[start][0], token
                fits = compatible.get(pair)
                if fits is None:
                    if len(compatible) > 1_000_000:
                        compatible.clear()
                    fits = compatible[pair] = not self._clash(*pair, never)
                if not fits:
                    continue
            last[end] = token, start
        ids, at = [], len(raw)
        while at:
            token, at = last[at]
            ids.append(token)
        return tuple(reversed(ids))

    def _encode_plain(self, text: str) -> list[int]:
        cache, found = self.cache, []
        for piece in self.pieces.findall(text):
            ids = cache.get(piece)
            if ids is None:
                ids = self.encode_piece(piece)
                if len(piece) <= CACHED_LENGTH:
                    if len(cache) >= CACHED_PIECES:
                        cache.clear()
                    cache[piece] = ids
            found.append(ids)
        return list(chain.from_iterable(found))

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text; special tokens written out in it get their own id.  NULL counts as empty."""
        if not text:
            return []
        if self.marks is None or not self.marks.search(text):
            return self._encode_plain(text)
        return list(chain.from_iterable(
            [self.special[part]] if part in self.special else self._encode_plain(part)
            for part in self.marks.split(text) if part))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a list of ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> BytePairCodec:
    """The codec of a vocabulary, built once per Python worker."""
    return BytePairCodec(vocabulary)


def read_vocabulary(path: str) -> str:
    """A vocabulary file's content; it is sent to the executors, which need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _texts(batch: pa.RecordBatch, column: int, rows: int = 256) -> Iterator[list]:
    for start in range(0, batch.num_rows, rows):
        yield batch.column(column).slice(start, rows).to_pylist()


def encode(documents: DataFrame, vocabulary: str, key: str = "doc_id",
           text: str = "text") -> DataFrame:
    """``key`` and ``ids`` of each row's whole text; NULL and empty texts have no ids."""
    rows = documents.select(F.col(key), F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(vocabulary)
        for batch in batches:
            at = 0
            for texts in _texts(batch, 1):
                ids = pa.array([coder.encode(t) for t in texts], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), ids],
                                                 [key, "ids"])
                at += len(texts)

    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key`` and the ``text`` that each row's ids stand for; NULL ids give an empty text."""
    rows = encoded.select(F.col(key), F.col(ids).alias("_ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(vocabulary)
        for batch in batches:
            texts = [coder.decode(x or ()) for part in _texts(batch, 1) for x in part]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             [key, "text"])

    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, text string")


def round_trip_digests(documents: DataFrame, vocabulary: str, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Encode and decode each text in one pass and return digests of both results.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256``
    over the decoded text, and ``exact`` says whether that is the input.
    """
    rows = documents.select(F.col(key), F.col(text).alias("_text"))
    names = [key, "n_tokens", "ids_sha256", "decoded_sha256", "exact"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(vocabulary)
        decimal = {i: str(i) for i in coder.bytes_of}
        for batch in batches:
            out = []
            for texts in _texts(batch, 1):
                for original in texts:
                    ids = coder.encode(original)
                    decoded = coder.decode(ids)
                    out.append((len(ids),
                                hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                                hashlib.sha256(decoded.encode()).hexdigest(),
                                decoded == (original or "")))
            columns = [pa.array(c) for c in zip(*out)] if out else \
                [pa.array([], t) for t in (pa.int64(), pa.string(), pa.string(), pa.bool_())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, "
                                "decoded_sha256 string, exact boolean")
