"""Archives that are written, damaged on purpose, and read back."""

from __future__ import annotations

import base64
import glob
import hashlib
import io
import os

from phylloscope.llm import warc


def members(texts):
    return [warc.record_bytes(f"urn:page:{i}", "http://a.example/ü\r\nx", t.encode(), None, "2024-01-01T00:00:00Z")
            for i, t in enumerate(texts)]


def read(data):
    return list(warc.salvage(io.BytesIO(data), len(data)))


def test_damage_is_skipped_and_reported():
    parts = members(["one", "two " * 500, "", "WARC/1.1 \x1f", "five"])
    bad = bytearray(parts[1])
    bad[len(bad) // 2] ^= 255
    junk = b"\x1f\x8b\x08 junk WARC/1. "
    data = junk + parts[0] + bytes(bad) + parts[2] + parts[3] + parts[4][:-5]
    found = read(data)
    assert [f["warc-record-id"][-2] if f else "gap" for _, _, f, _ in found] == \
        ["gap", "0", "gap", "2", "3", "gap"]
    assert [b - a for a, b, f, _ in found if not f] == [len(junk), len(bad), len(parts[4]) - 5]
    assert found[0][0] == 0 and all(x[1] == y[0] for x, y in zip(found, found[1:]))
    assert found[-1][1] == len(data)


def test_plain_records_are_read():
    import gzip
    texts = ["a", "b" * 200_000, "c"]
    plain = b"".join(gzip.decompress(m) for m in members(texts))
    assert [f["warc-type"] for _, _, f, _ in read(plain)] == ["response"] * 3
    assert [b.partition(b"\r\n\r\n")[2].decode() for *_, b in read(b"xx" + plain)[1:]] == texts
    assert read(b"") == []


def test_digests_of_other_archives_are_not_damage():
    import gzip
    import re
    (member,) = members(["payload"])
    plain = gzip.decompress(member)
    kinds = lambda record: [f["warc-type"] if f else "gap" for _, _, f, _ in read(record)]
    stated = re.search(rb"sha1:\w{32}", plain)[0]
    for other in (b"sha256:" + b"0" * 64, stated.lower(), b"SHA1:" + stated[5:]):
        assert kinds(plain.replace(stated, other)) == ["response"]
    assert "response" not in kinds(plain.replace(stated, b"sha1:" + b"A" * 32))


def shared_member(texts, change=lambda i, record: record):
    """Many records in one gzip member, as some crawlers write them."""
    import gzip
    return gzip.compress(b"".join(change(i, gzip.decompress(m)) for i, m in enumerate(members(texts))))


def outcome(data):
    return [f["warc-record-id"][-2] if f else "gap" for _, _, f, _ in read(data)]


def test_a_damaged_record_costs_only_itself_in_a_shared_member():
    texts = ["one", "two " * 50_000, "three", "", "five"]
    whole = shared_member(texts)
    assert outcome(whole) == list("01234")
    assert [b.partition(b"\r\n\r\n")[2].decode() for *_, b in read(whole)] == texts
    # Damage made up for the test: a changed payload, and a length that is far too large.
    changed = shared_member(texts, lambda i, r: r.replace(b"two two", b"two twO", 1) if i == 1 else r)
    assert outcome(changed + whole) == ["0", "gap", "2", "3", "4", *"01234"]
    longer = shared_member(texts, lambda i, r: r.replace(b"\r\nContent-Length: ", b"\r\nContent-Length: 99") if i == 2 else r)
    assert outcome(longer) == ["0", "1", "gap", "3", "4"]
    first = shared_member(texts, lambda i, r: r[3:] if i == 0 else r)
    assert outcome(first) == ["gap", "1", "2", "3", "4"]


def test_records_before_damaged_packed_bytes_are_kept():
    import random
    noise = random.Random(4)
    texts = ["".join(noise.choices("abcdefgh ", k=30_000)) for _ in range(5)]
    whole, after = shared_member(texts), members(["later"])[0]
    cut = outcome(whole[:len(whole) // 2])
    assert cut == ["0", "1", "gap"]
    assert outcome(whole[:len(whole) // 2] + after)[:3] == ["0", "1", "gap"]
    assert read(whole[:len(whole) // 2] + after)[-1][3].endswith(b"later")
    for place in (len(whole) // 2, len(whole) * 4 // 5, len(whole) - 6):
        bad = bytearray(whole)
        bad[place] ^= 255
        found = read(bytes(bad) + after)
        kept = [b.partition(b"\r\n\r\n")[2].decode() for _, _, f, b in found if f]
        assert kept[-1] == "later" and set(kept[:-1]) <= set(texts) and texts[:2] == kept[:2]
        assert any(f is None for _, _, f, _ in found)


def test_rows_round_trip(spark, scratch):
    pages = [(1, "u", "same"), (2, None, "same"), (9, "u", "same"), (3, "u", None), (4, "u", ""),
             (5, "u", "ñ" * 300_000), (6, "\r\n", "\r\n\r\n")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 AS path")
    archives = warc.write_archives(rows, f"{scratch}/archives")
    found = {int(r.record_id[9:]): r for r in warc.read_archives(archives).collect()}
    assert len(found) == len(pages)
    last = {t or "": max(i for i, _, x in pages if (x or "") == (t or "")) for _, _, t in pages}
    for i, _, text in pages:
        raw, r = (text or "").encode(), found[i]
        assert r.payload_bytes == len(raw)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        first = last[text or ""] == i
        assert (r.kind, r.refers_to) == (("response", None) if first else
                                         ("revisit", f"urn:page:{last[text or '']}"))
        assert (bytes(r.payload) == raw) if first else r.payload is None
    assert len(glob.glob(os.path.join(scratch, "archives", "*.warc.gz"))) == archives.count()
    assert warc.read_archives(warc.write_archives(rows.limit(0), f"{scratch}/none")).count() == 0
