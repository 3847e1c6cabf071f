"""Inbox discovery, validation and header facts against a plain-Python reading of the same listing."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from phylloscope.plans import inbox as jobs

SUPPORTED = (".jpg", ".jpeg", ".png")


def _suffix(name: str) -> str:
    i = name.rfind(".")
    return name[i:] if i > 0 else ""


def _png(b: bytes):
    if len(b) < 24 or b[:8] != b"\x89PNG\r\n\x1a\n" or b[12:16] != b"IHDR":
        return None
    w, h = int.from_bytes(b[16:20], "big"), int.from_bytes(b[20:24], "big")
    if w <= 0 or h <= 0:
        return None
    mode = None
    if len(b) >= 26 and b[24] == 8:
        mode = {0: "L", 2: "RGB", 3: "P", 4: "LA", 6: "RGBA"}.get(b[25])
    return ("PNG", w, h, mode)


def _jpeg(b: bytes):
    if len(b) < 2 or b[0] != 0xFF or b[1] != 0xD8:
        return None
    i = 2
    while i + 4 <= len(b):
        if b[i] != 0xFF:
            return None
        m = b[i + 1]
        if m == 0xDA:
            return None
        if 0xC0 <= m <= 0xCF and m not in (0xC4, 0xC8, 0xCC):
            if i + 10 > len(b):
                return None
            h, w = int.from_bytes(b[i + 5:i + 7], "big"), int.from_bytes(b[i + 7:i + 9], "big")
            if w <= 0 or h <= 0:
                return None
            return ("JPEG", w, h, {1: "L", 3: "RGB", 4: "CMYK"}.get(b[i + 9]))
        i += 2 + int.from_bytes(b[i + 2:i + 4], "big")
    return None


@pytest.fixture(scope="module")
def listing(sf001):
    return pd.read_parquet(os.path.join(sf001, "inbox_files.parquet"))


def _direct(listing):
    rows = {}
    for r in listing.itertuples(index=False):
        prefix = r.inbox_dir + "/"
        if r.is_dir or not r.path.startswith(prefix) or "/" in r.path[len(prefix):]:
            continue
        rows[r.path] = r
    return rows


def test_discover_and_validate(spark, sf001, listing):
    direct = _direct(listing)
    expected_valid = {}
    for path, r in direct.items():
        name = path[len(r.inbox_dir) + 1:]
        sfx = _suffix(name).lower()
        if r.content is None:
            expected_valid[path] = (False, f"Image file not found: {path}")
        elif sfx not in SUPPORTED:
            expected_valid[path] = (False, f"Unsupported image extension: {sfx}")
        elif (_png(r.content) or _jpeg(r.content)) is None:
            expected_valid[path] = (False, f"Invalid image file: {path}")
        else:
            expected_valid[path] = (True, None)
    got = {r.path: (r.is_valid, r.error_message)
           for r in jobs.validate_images(spark, sf001).collect()}
    assert got == expected_valid
    found = {r.path for r in jobs.discover_files(spark, sf001).collect()}
    assert found == {p for p, r in direct.items()
                     if _suffix(p[len(r.inbox_dir) + 1:]).lower() in SUPPORTED}


def test_image_metadata(spark, sf001, listing):
    direct = _direct(listing)
    expected = {}
    for path, r in direct.items():
        name = path[len(r.inbox_dir) + 1:]
        if _suffix(name).lower() not in SUPPORTED or r.content is None:
            continue
        header = _png(r.content) or _jpeg(r.content)
        if header:
            expected[path] = (name, _suffix(name).lower(), r.size_bytes, header[1], header[2],
                              header[0], header[3])
    got = {r.path: (r.filename, r.suffix, r.size_bytes, r.width, r.height, r.format, r.mode)
           for r in jobs.image_metadata(spark, sf001).collect()}
    assert got == expected


def test_predict_images_uses_stub_and_threshold(spark, sf001):
    rows = jobs.predict_images(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.model_version == "stub-v1"
        assert r.is_low_confidence == (r.confidence < 0.6)
        assert r.source_type in ("stub_rule", "stub_hash")
