"""Directory listing on the executors, explicit path lists and pluggable models."""

from __future__ import annotations

import io
import os

import pandas as pd
from pyspark.sql import functions as F

from phylloscope.functions.images import header_excerpt
from phylloscope.operators import inference as I
from phylloscope.sources import inbox as X
from tests.images import jpeg, png


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(data)


def test_list_directories_and_discover(spark, scratch):
    d = f"{scratch}/inbox"
    _write(f"{d}/a.jpg", jpeg(3, 3))
    _write(f"{d}/b.PNG", png(2, 2))
    _write(f"{d}/c.txt", b"text")
    _write(f"{d}/.hidden.jpg", jpeg(1, 1))
    _write(f"{d}/empty.jpeg", b"")
    _write(f"{d}/sub/nested.jpg", jpeg(1, 1))
    _write(f"{d}/date=2026-01-01/part.png", png(1, 1))
    listing = X.list_directories(spark, [d, f"{scratch}/missing"], with_content=True)
    found = {r.filename: r for r in X.discover_files(listing).collect()}
    assert set(found) == {"a.jpg", "b.PNG", ".hidden.jpg", "empty.jpeg"}
    assert found["b.PNG"].suffix == ".png"
    checked = {r.path.rsplit("/", 1)[-1]: r for r in I.validate_images(listing).collect()}
    assert checked["empty.jpeg"].error_message.startswith("Invalid image file: ")
    assert checked["c.txt"].error_message == "Unsupported image extension: .txt"
    assert checked["a.jpg"].is_valid


class CountedFile(io.BytesIO):
    """A file that counts the bytes read from it."""

    taken = 0

    def read(self, size: int = -1) -> bytes:
        data = super().read(size)
        self.taken += len(data)
        return data


def stored_images() -> dict[str, bytes]:
    """Made-up image files, sound and broken ones, with metadata and pixels of several megabytes."""
    late = jpeg(640, 480, exif=bytes(65_000))
    many = late[:2] + (b"\xff\xe1" + (65_000).to_bytes(2, "big") + bytes(64_998)) * 40 + late[2:]
    return {"late.jpg": late + bytes(3_000_000), "many.jpg": many + bytes(3_000_000),
            "gray.jpeg": jpeg(7, 9, components=1, marker=0xC2), "flat.jpg": jpeg(0, 5),
            "big.png": png(500, 400) + bytes(3_000_000), "odd.png": png(4, 4, depth=16),
            "cut.png": png(4, 4)[:25], "short.png": png(4, 4)[:20], "cut.jpg": late[:-25], "start.jpg": b"\xff\xd8",
            "text.png": b"not an image", "empty.jpg": b"", "swapped.png": jpeg(2, 3),
            "tiny-segments.jpg": b"\xff\xd8" + b"\xff\xe0\x00\x02" * 200_000 + jpeg(5, 6)[2:]}


def test_header_excerpts_read_little_and_say_the_same(spark, scratch):
    files = stored_images()
    for name, data in files.items():
        _write(f"{scratch}/in/{name}", data)
        file = CountedFile(data)
        assert len(header_excerpt(file)) <= 26
        if len(data) > 3_000_000:
            assert file.taken < 100_000, name
    os.makedirs(f"{scratch}/in/folder.jpg")
    whole = X.list_directories(spark, [f"{scratch}/in"], with_content=True)
    headers = X.list_directories(spark, [f"{scratch}/in"], headers_only=True)
    assert headers.schema == whole.schema and headers.count() == len(files) + 1
    for facts in (I.validate_images, I.image_metadata):
        expected = sorted(facts(whole).collect())
        assert sorted(facts(headers).collect()) == expected
        assert sorted(facts(X.list_paths(headers.where("NOT is_dir"), headers_only=True)).collect()) == expected
    assert {r.filename: r.width for r in I.image_metadata(headers).collect()} == {
        "late.jpg": 640, "many.jpg": 640, "gray.jpeg": 7, "big.png": 500, "odd.png": 4, "cut.png": 4,
        "swapped.png": 2, "tiny-segments.jpg": 5}


def test_select_paths_keeps_first_position(spark):
    candidates = spark.createDataFrame([("/i/a.jpg",), ("/i/b.jpg",), ("/i/c.jpg",)], "path string")
    requested = spark.createDataFrame(
        [("/i/b.jpg", 1, 10), ("/i/x.jpg", 2, 11), ("/i/a.jpg", 3, 12), ("/i/b.jpg", 4, 13),
         ("/i/A.jpg", 5, 14), ("/i/c.jpg", 6, 15)], "path string, t long, id long")
    got = sorted((r.position, r.path) for r in
                 X.select_paths(requested, candidates, order=["t"], key="id").collect())
    assert got == [(1, "/i/b.jpg"), (2, "/i/a.jpg"), (3, "/i/c.jpg")]


def test_pluggable_pandas_model_stamps_version_and_keeps_failures(spark):
    @F.pandas_udf("predicted_class string, confidence string, source_type string, notes string")
    def toy_model(names: pd.Series) -> pd.DataFrame:
        # A made-up model for the test: scores by name length, fails on names with 'x'.
        rows = [(None, None, None, None) if "x" in n else ("rust", f"{len(n) / 20:.3f}", "model", "")
                for n in names]
        return pd.DataFrame(rows, columns=["predicted_class", "confidence", "source_type", "notes"])

    model = I.Model("toy-1.0", lambda df: toy_model(F.col("filename")))
    images = spark.createDataFrame([("/i/ab.jpg", "ab.jpg"), ("/i/x.jpg", "x.jpg")],
                                   "path string, filename string")
    out = {r.filename: r for r in I.score_with_model(images, model).collect()}
    assert out["ab.jpg"].model_version == "toy-1.0" and out["ab.jpg"].error is None
    assert out["x.jpg"].error is not None and out["x.jpg"].predicted_class is None
    assert I.load_model(enabled=False).version == "stub-fallback-v1"


def test_binary_file_source_as_inbox(spark, scratch):
    d = f"{scratch}/bin"
    _write(f"{d}/a.jpg", jpeg(3, 3))
    _write(f"{d}/b.png", png(2, 2))
    _write(f"{d}/_skipped.jpg", jpeg(1, 1))
    listing = X.read_binary_inbox(spark, d)
    names = sorted(r.filename for r in X.discover_files(listing).collect())
    assert names == ["a.jpg", "b.png"]
    meta = {r.filename: (r.width, r.format) for r in I.image_metadata(listing).collect()}
    assert meta == {"a.jpg": (3, "JPEG"), "b.png": (2, "PNG")}


def test_move_errors_continue_error_ids(spark):
    from phylloscope.operators import lineage as L
    batch = spark.createDataFrame([(1, "/i/a.jpg", "r", "a.jpg"), (2, "/i/b.jpg", "r", "b.jpg")],
                                  "file_id long, path string, run_id string, filename string")
    routed = spark.createDataFrame(
        [("/i/a.jpg", 1, "move", "processed/a.jpg", "x", False, "OSError: disk full"),
         ("/i/b.jpg", 2, "move", "processed/b.jpg", "y", True, None),
         ("/i/a.jpg", 1, "review_copy", "review/r/a.jpg", "z", False, "OSError: denied")],
        "path string, file_id long, step string, destination string, target string, "
        "success boolean, error string")
    rows = sorted((r.error_id, r.filename, r.stage, r.error_message)
                  for r in L.move_error_records(batch, routed, 41).collect())
    assert rows == [(41, "a.jpg", "move", "OSError: disk full"),
                    (42, "a.jpg", "move", "OSError: denied")]


def test_pandas_model_loads_once_per_task_and_isolates_bad_rows(spark):
    def loader():
        # A made-up model for the test: the class is the file's first byte, empty files fail.
        def predict(batch: pd.Series) -> pd.DataFrame:
            if any(len(b) == 0 for b in batch):
                raise ValueError("empty image")
            return pd.DataFrame({"predicted_class": [f"c{b[0]}" for b in batch],
                                 "confidence": [0.75] * len(batch),
                                 "source_type": ["model"] * len(batch),
                                 "notes": [""] * len(batch)})
        return predict

    model = I.pandas_model("toy-2", loader)
    images = spark.createDataFrame([("a", bytearray(b"\x01")), ("b", bytearray(b"")),
                                    ("c", bytearray(b"\x07"))], "filename string, content binary")
    out = {r.filename: r for r in I.score_with_model(images.coalesce(1), model).collect()}
    assert (out["a"].predicted_class, out["a"].confidence, out["a"].error) == ("c1", "0.75", None)
    assert out["b"].predicted_class is None and "empty image" in out["b"].error
    assert out["c"].predicted_class == "c7" and out["c"].model_version == "toy-2"


def test_content_model_scores_every_valid_inbox_image(spark, sf0001):
    from phylloscope.sources.tables import read_table

    def loader():
        # A made-up model for the test: the class names the file's first byte.
        def predict(batch: pd.Series) -> pd.DataFrame:
            return pd.DataFrame({"predicted_class": [f"byte_{b[0]}" for b in batch],
                                 "confidence": ["0.42"] * len(batch),
                                 "source_type": ["model"] * len(batch),
                                 "notes": [""] * len(batch)})
        return predict

    listing = read_table(spark, sf0001, "inbox_files")
    model = I.pandas_model("bytes-1", loader)
    predicted = {r.path: r for r in I.predict_images(listing, model=model).collect()}
    meta = {r.path: r.format for r in I.image_metadata(listing).collect()}
    assert set(predicted) == set(meta)
    for path, fmt in meta.items():
        r = predicted[path]
        assert r.predicted_class == ("byte_137" if fmt == "PNG" else "byte_255")
        assert r.confidence == 0.42 and r.is_low_confidence and r.model_version == "bytes-1"
