"""Column functions: exact rounding, confidence parsing, paths, image headers, the stub classifier."""

from __future__ import annotations

import hashlib
import math
import random

from pyspark.sql import functions as F

from phylloscope.functions import classify, images, numeric, paths
from tests.images import jpeg, png


def test_round_half_even_matches_python_round(spark):
    rng = random.Random(7)
    values = [k / 100000 for k in range(0, 100001, 5)]          # every 5th-decimal tie
    values += [rng.random() for _ in range(5000)]
    values += [0.00005, 0.00015, 0.03125, 0.09375, 0.99995, 1.0, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", numeric.round_half_even(F.col("x"), 4).alias("r")).collect()
    bad = [(r.x, r.r, round(r.x, 4)) for r in got if r.r != round(r.x, 4)]
    assert not bad, bad[:5]


def _python_parse(text):
    if text is None:
        return 0.0
    t = text.strip()
    low = t.lower()
    if low in ("inf", "+inf", "infinity", "+infinity"):
        v = math.inf
    elif low in ("-inf", "-infinity", "nan", "+nan", "-nan"):
        v = 0.0
    else:
        import re
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
            return 0.0
        v = float(t)
    if math.isnan(v):
        v = 0.0
    return round(min(max(v, 0.0), 1.0), 4)


def test_parse_confidence_against_python(spark):
    texts = [None, "", " ", "n/a", "0,87", "0.6.1", "NaN", "-nan", "inf", "-Infinity", "+INF",
             " 0.57 ", " 0.5 ", ".5", "5.", "1e-1", "2E-3", "-0.2", "1.7", "0.00015",
             "0.6", "0.59995", "1d", "0x10", "1e400", "abc", "+0.25", "0.33492460460908896"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", numeric.parse_confidence(F.col("t")).alias("c")).collect()
    bad = [(r.t, r.c, _python_parse(r.t)) for r in got if r.c != _python_parse(r.t)]
    assert not bad, bad


def test_suffix_and_stem(spark):
    names = ["a.jpg", ".jpg", ".x.jpg", "b.PNG", "noext", "a.", "a..jpeg", "dir.d/x"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    rows = {r.n: (r.s, r.t) for r in df.select(
        "n", paths.suffix(F.col("n")).alias("s"), paths.stem(F.col("n")).alias("t")).collect()}
    assert rows["a.jpg"] == (".jpg", "a")
    assert rows[".jpg"] == ("", ".jpg")
    assert rows[".x.jpg"] == (".jpg", ".x")
    assert rows["b.PNG"] == (".PNG", "b")
    assert rows["noext"] == ("", "noext")
    assert rows["a."] == (".", "a")
    assert rows["a..jpeg"] == (".jpeg", "a.")


def test_image_headers(spark):
    cases = [
        ("rgb.png", png(12, 10, 2), ("PNG", 12, 10, "RGB")),
        ("grey.png", png(3, 4, 0), ("PNG", 3, 4, "L")),
        ("rgba.png", png(5, 6, 6), ("PNG", 5, 6, "RGBA")),
        ("deep.png", png(5, 6, 2, depth=16), ("PNG", 5, 6, None)),
        ("base.jpg", jpeg(12, 10), ("JPEG", 12, 10, "RGB")),
        ("grey.jpg", jpeg(7, 9, 1), ("JPEG", 7, 9, "L")),
        ("cmyk.jpg", jpeg(7, 9, 4), ("JPEG", 7, 9, "CMYK")),
        ("prog.jpg", jpeg(30, 20, 3, marker=0xC2), ("JPEG", 30, 20, "RGB")),
        ("exif.jpg", jpeg(8, 8, 3, exif=b"Exif\x00\x00" + b"\xff\xc0" * 50), ("JPEG", 8, 8, "RGB")),
        ("two.jpg", jpeg(2, 2, 2), ("JPEG", 2, 2, None)),
        ("junk.jpg", b"not an image at all", None),
        ("trunc.png", png(4, 4)[:20], None),
        ("trunc.jpg", jpeg(4, 4)[:30], None),
        ("zero.png", png(0, 4), None),
        ("empty.jpg", b"", None),
        ("soi_only.jpg", b"\xff\xd8", None),
        ("large.jpg", jpeg(9, 6) + bytes(200_000), ("JPEG", 9, 6, "RGB")),
        # The frame stands behind more metadata than the leading bytes hold.
        ("long_metadata.jpg", jpeg(9, 6)[:2] + (b"\xff\xe1\xff\xff" + bytes(65533)) * 3
         + jpeg(9, 6)[2:], ("JPEG", 9, 6, "RGB")),
    ]
    df = spark.createDataFrame([(n, c) for n, c, _ in cases], "name string, content binary")
    got = {r.name: r.h for r in df.select("name", images.image_header(F.col("content")).alias("h"))
           .collect()}
    for name, _content, expected in cases:
        actual = None if got[name] is None else tuple(got[name])
        assert actual == expected, name


def test_stub_classifier_vectors(spark):
    # Names and expected values worked out from the rules and the SHA-256 fallback.
    vectors = {
        "tomato_healthy_leaf.jpg": ("healthy", 0.97, "stub_rule"),
        "unhealthy_rust.jpg": ("healthy", 0.97, "stub_rule"),
        "pepper_blight_001.jpg": ("blight", 0.88, "stub_rule"),
        "scab_blight.png": ("blight", 0.88, "stub_rule"),
        "Carrot.JPG": ("root_rot", 0.88, "stub_rule"),
        "trust.png": ("rust", 0.88, "stub_rule"),
        "first.jpg": ("scab", 0.88, "stub_hash"),
        "second.jpg": ("root_rot", 0.65, "stub_hash"),
        "leaf_1.jpg": ("healthy", 0.74, "stub_hash"),
        "leaf_6.jpg": ("rust", 0.57, "stub_hash"),
    }
    df = spark.createDataFrame([(n,) for n in vectors], "filename string")
    got = {r.filename: (r.p.predicted_class, r.p.confidence, r.p.source_type) for r in
           df.select("filename", classify.stub_predict(F.col("filename")).alias("p")).collect()}
    assert got == vectors


def test_hash_fallback_matches_python_sha256(spark):
    names = ["mystery_leaf_123.jpg", "İZMİR_leaf_1.jpg", "ΣΟΦΙΑ.png", "DSC0001.JPG", "a b.jpeg"]
    df = spark.createDataFrame([(n,) for n in names], "filename string")
    got = {r.filename: (r.p.predicted_class, r.p.confidence) for r in
           df.select("filename", classify.hash_fallback(F.col("filename")).alias("p")).collect()}
    for name in names:
        h = hashlib.sha256(name.lower().encode("utf-8")).hexdigest()
        cls = classify.HASH_CLASSES[int(h[:8], 16) % 7]
        conf = (55 + int(h[8:12], 16) % 35) / 100
        assert got[name] == (cls, conf), name
