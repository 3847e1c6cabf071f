"""Secret spans; every credential here is made up for the tests."""

from __future__ import annotations

import random
import re
import time

from phylloscope.llm import secrets

KEY = "q8Zr4VtK2mXw9LpB7sYd3Nf"


def spans(text):
    return [(secrets.KINDS[k], text[a:b]) for a, b, k in secrets.find_spans(text, secrets.Novelty())]


def test_known_formats():
    assert spans('ñ PassWord = "abc123" x') == [("assign", 'PassWord = "abc123')]
    assert spans("token: short api_key:abc.de+") == [("assign", "api_key:abc.de+")]
    assert spans("AKIA" + "B" * 15 + " AKIA" + "B" * 16) == [("access", "AKIA" + "B" * 16)]
    assert spans("0f" * 11 + " x" + "0f" * 12 + "G") == [("hex", "0f" * 12)]
    assert spans("token=" + "0f" * 12) == [("assign", "token=" + "0f" * 12), ("hex", "0f" * 12)]
    assert spans("ſecret=abcdef toKen=abcdef") == []  # only ASCII letters in either case


def test_novel_strings_near_sensitive_words():
    assert spans(f"the credential is {KEY} today") == [("novel", KEY)]
    assert spans(f"the catalogue number is {KEY} today") == []
    assert spans("bearer configuration_parameter_1 is set") == []


def test_copies_do_not_hide_a_key():
    assert spans(f"{KEY} {KEY} authorization {KEY}") == [("novel", KEY)]  # the one near the word
    assert spans(f"credential {KEY}, bearer {KEY}") == [("novel", KEY)] * 2
    assert spans(KEY + " " * 185 + f"bearer {KEY}") == [("novel", KEY)]  # a copy across the border


def test_names_are_context_of_their_values():
    for name in ("AWS_SECRET_ACCESS_KEY", "PRIVATE_KEY", "db_credential", "--env=ACCESS_KEY", "GET /?access_key"):
        assert spans(f"{name}={KEY}") == [("novel", KEY)]
    assert spans(f"CATALOGUE_NUMBER={KEY} PRIVATE_KEY=") == []
    assert spans(f"credential {KEY}={KEY[::-1]}") == [("novel", f"{KEY}={KEY[::-1]}")]  # not a name


def test_keys_of_letters_or_digits_alone():
    for key in ("xqvhjzkwpbtmfgdr", "QwZkVbXjTpLmHgRd", "KVQXZJHWPTBFGMDC", "8305172946618053"):
        assert spans(f"the credential is {key} today") == [("novel", key)]
        assert spans(f"the catalogue number is {key} today") == []
    for name in ("maximum_retry_interval", "MAXIMUM_RETRY_INTERVAL", "SessionCookieRenewalPolicy",
                 "Geschwindigkeitsbegrenzung", "anticonstitutionnellement", "internationalization",
                 "/usr/share/certificates/", "AWS_SECRET_ACCESS_KEY=", "x" * 40, "-" * 40, "0" * 20):
        assert spans(f"the credential is {name} today") == [], name


def test_rows(spark):
    texts = [None, "", "x" * 100_000 + " secret=abcdefg", "secret=abcdefg", "secret=abcdefg"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr(
        "*", "'a' AS spans")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert found == {0: [], 1: [], 2: [("assign", 100_001, 100_015)], 3: [("assign", 0, 14)],
                     4: [("assign", 0, 14)]}
    cleaned = secrets.redact(docs)
    assert cleaned.columns == docs.columns
    assert [r.text for r in cleaned.orderBy("doc_id").collect()] == [
        None, "", "x" * 100_000 + " [secret]", "[secret]", "[secret]"]
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def plain_spans(text):
    """Spans of the three known formats, by a scan of their own."""
    found = [(m.start(), m.end(), "assign") for m in re.finditer(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        text, re.IGNORECASE | re.ASCII) if len(m[1]) > 5]
    found += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) > 19]
    found += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 23]
    return sorted(found)


def test_known_formats_equal_a_plain_scan():
    rng = random.Random(1)
    parts = ["token", "Secret", "api_key", "passwd", "=", ":", " ", '"', "AKIA", "ABCDEFGH12345678", "0123456789abcdef",
             "ß", "x.y", "bearer", KEY]
    for _ in range(400):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 40)))
        found = [(a, b, secrets.KINDS[k]) for a, b, k in secrets.find_spans(text, secrets.Novelty())]
        assert sorted(s for s in found if s[2] != "novel") == plain_spans(text)
        # Novel spans touch no others.
        assert all(b <= c for (_, b, k), (c, _, m) in zip(found, found[1:]) if "novel" in (k, m))


def test_time_grows_with_the_length():
    novelty = secrets.Novelty()

    def seconds(count):
        text = "token=abcdefgh1 " * count
        started = time.process_time()
        assert len(secrets.find_spans(text, novelty)) == count
        return time.process_time() - started

    seconds(2_000)
    assert seconds(32_000) < 10 * seconds(8_000)
