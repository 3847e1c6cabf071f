"""Find secrets in texts: known formats, and strings too novel for where they stand.

Passwords and keys in ``name = value`` form, access keys and long hexadecimal
strings are found by pattern.  Other strings near a word like *secret* or
*credential* are judged by compression: a zstandard compressor is primed with
common identifiers and the text around the string, and the bytes that the string
adds to the output are its novelty.  Names, paths and words repeat what is
already known and add little; random keys add almost their full length.  Such a compressor
codes unknown words and random letters alike, so strings without digits must also be
long in a code made for the pairs of letters that words have.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                    r"([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # a run of so many starts where the run starts
KINDS = ("assign", "access", "hex", "novel")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# A name and its "=" before a value that is long enough to be a candidate itself.
NAMED = re.compile(r"[A-Za-z0-9+/_-]*=+(?=[A-Za-z0-9+/_=-]{16})")
SENSITIVE = re.compile(r"(?ai:secret|passw|credential|token|api.?key|private.?key|access.?key"
                       r"|signing.?key|bearer|authorization)")
AROUND = 200  # characters of the surrounding text the compressor is primed with
NEAR = 60  # a sensitive word must stand within so many characters before the string
NOVELTY = 0.75  # least compressed bytes per character of a secret
LETTERS_NOVELTY = 0.5  # the same for strings without digits, of which fewer bits are needed
PAIR_BITS = 4.8  # least bits per letter of random letters, in a code for pairs of letters in words

# Frequent words of program identifiers, with which the compressor is primed.
IDENTIFIERS = (
    "account address application argument array authorization buffer button callback catalog channel "
    "character client collection column command component config configuration connection constant "
    "container content context controller counter credential database default definition description "
    "destination directory document element encoding endpoint environment exception extension factory "
    "filename function generator handler header identifier implementation import index information "
    "initialize input instance interface internal iterator library listener location manager message "
    "metadata method middleware module namespace network notification number object observer operation "
    "option organization output package parameter parent password pattern permission position private "
    "process product project property protocol provider public query reference register repository "
    "request resource response result schema secret security sequence server service session setting "
    "source statement status storage string structure subscription system template temporary timestamp "
    "token transaction transport undefined update username validation value variable version window"
)

# Short names and words of several languages, which with the identifiers show the pairs of letters in words.
WORDS = (
    "the and with which would there their about through between because people without another should "
    "und nicht werden durch schaft keit ung zwischen gesellschaft sicherheit geschwindigkeit verfahren "
    "pour dans cette leurs avec entreprise gouvernement toujours maintenant responsabilite "
    "para como pero tiene desde cuando tambien gobierno desarrollo informacion siempre trabajo "
    "check make file get set is has list test name type size max min time date line mode flag keep show "
    "hide block thread queue lock retry wait byte word char int float bool null true false call load save "
    "open close read write send recv host port link path user group key hash sign"
)


class Novelty:
    """How much a string adds to what is already known."""

    def __init__(self) -> None:
        import zstandard
        primed = zstandard.ZstdCompressionDict(
            IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.packer = zstandard.ZstdCompressor(level=3, dict_data=primed, write_checksum=False,
                                               write_content_size=False)
        words = re.findall("[a-z]+", f"{IDENTIFIERS} {WORDS}")
        self.pairs = Counter(a + b for word in words for a, b in zip(word, word[1:]))
        self.firsts = Counter(letter for word in words for letter in word[:-1])

    def pair_bits(self, string: str) -> float:
        """Mean bits of a letter after the one before it, as words have them; 0 without such letters."""
        found = [a + b for run in re.findall("[a-z]+", string.lower()) for a, b in zip(run, run[1:])]
        return sum(math.log2((self.firsts[p[0]] + 26 * 0.3) / (self.pairs[p] + 0.3))
                   for p in found) / max(1, len(found))

    def is_key(self, before: str, string: str, after: str) -> bool:
        """Whether the string is too novel to be a name, path or word."""
        least = NOVELTY
        if not any(c.isdigit() for c in string):
            if self.pair_bits(string) < PAIR_BITS:
                return False
            least = LETTERS_NOVELTY
        return self.added(before, string, after) >= least * len(string)

    def added(self, before: str, string: str, after: str) -> int:
        """Compressed bytes that the string adds to the text around it."""
        around = (before + after).encode("utf-8", "replace")
        return len(self.packer.compress(around + string.encode())) - len(self.packer.compress(around))


def surroundings(text: str, start: int, end: int) -> tuple[str, str, str]:
    """The text before a string, the string, and the text after it, with its other copies blanked out."""
    string, blank = text[start:end], " " * (end - start)
    reach = AROUND + end - start  # so that copies across the border are whole
    before = text[max(0, start - reach):start].replace(string, blank)[-AROUND:]
    return before, string, text[end:end + reach].replace(string, blank)[:AROUND]


def find_spans(text: str | None, novelty: Novelty) -> list[tuple[int, int, int]]:
    """(start, end, index into ``KINDS``) of every secret in order; NULL has none.

    Novel strings are reported where they touch none of the other spans.  Of
    ``name=value`` only the value is measured and reported; the name is context.
    """
    if not text:
        return []
    spans = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    # Stretches of text that spans cover, in order; candidates come in order too, so each is passed once.
    covered: list[list[int]] = []
    for start, end, _ in sorted(spans):
        if covered and start <= covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], end)
        else:
            covered.append([start, end])
    at = 0
    if SENSITIVE.search(text):
        for match in CANDIDATE.finditer(text):
            start, end = match.span()
            while name := NAMED.match(text, start, end):
                if len(name[0]) > 16 and novelty.pair_bits(name[0]) >= PAIR_BITS:
                    break  # a key with "=" in it
                start = name.end()
            while at < len(covered) and covered[at][1] <= start:
                at += 1
            if (at < len(covered) and covered[at][0] < end
                    or not SENSITIVE.search(text, max(0, match.start() - NEAR), start)):
                continue
            if novelty.is_key(*surroundings(text, start, end)):
                spans.append((start, end, 3))
    return sorted(spans)


def find_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans``: kind, start and end (in characters, end exclusive) of each secret.

    One row per input row; the whole text is searched, and NULL or empty texts
    have no spans.
    """
    rows = documents.select(F.col(key), F.col(text).alias("_text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty()
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in
                      find_spans(t.as_py(), novelty)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], [key, "spans"])

    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, "
                                "spans array<struct<kind: string, start: long, end: long>>")


def redact(documents: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``mark``.

    Spans that overlap are replaced together; NULL stays NULL.
    """
    def cleaned(body: str | None, novelty: Novelty) -> str | None:
        parts, done = [], 0
        for start, end, _ in find_spans(body, novelty):
            if start >= done:
                parts += [body[done:start], mark]
            done = max(done, end)
        return "".join(parts) + body[done:] if parts else body

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty()
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts = pa.array([cleaned(t.as_py(), novelty) for t in batch.column(at)], pa.string())
            yield batch.set_column(at, text, pc.cast(texts, batch.schema.field(at).type))

    return documents.mapInArrow(run, documents.schema)
