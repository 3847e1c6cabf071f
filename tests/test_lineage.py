"""Run records: ids in processing order, routing without overwrites, exact totals, replayable writes."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import functions as F

from phylloscope import schemas
from phylloscope.operators import lineage as L
from tests.images import jpeg, png

CLOCK = dt.datetime(2026, 3, 1, 10, 0, tzinfo=dt.timezone.utc)


def _listing(spark, entries):
    rows = [(p, d, False, len(c or b""), CLOCK, c) for p, d, c in entries]
    return spark.createDataFrame(rows, schemas.INBOX_FILES)


def _inbox(spark):
    d = "/in"
    return _listing(spark, [
        (f"{d}/healthy_leaf.jpg", d, jpeg(4, 4)),
        (f"{d}/broken.jpg", d, b"junk bytes"),          # deliberately corrupted for the test
        (f"{d}/gone.png", d, None),
        (f"{d}/leaf_6.jpg", d, png(3, 3)),               # PNG bytes under a JPEG name
        (f"{d}/ignore.txt", d, b"text"),
        (f"{d}/sub/nested.jpg", d, jpeg(2, 2)),
        (f"{d}/Ämpfer_rust.PNG", d, png(2, 2)),
        (f"{d}/.hidden.jpg", d, jpeg(1, 1)),
        (f"{d}/.hidden.jpg", d, jpeg(1, 1)),             # repeated listing row
    ])


def test_assign_ids_follow_path_order(spark):
    outcomes = L.run_outcomes(_inbox(spark)).checkpoint()
    stored = {"files": spark.createDataFrame([(10, "r")], "file_id long, run_id string"),
              "predictions": spark.createDataFrame([(20, "r")], "prediction_id long, run_id string")}
    ids = {r.path: r for r in L.assign_ids(outcomes, stored).collect()}
    status = {r.path: r for r in outcomes.collect()}
    ordered = sorted(ids, key=lambda p: [ord(c) for c in p])
    assert [ids[p].file_id for p in ordered] == list(range(11, 11 + len(ordered)))
    processed = [p for p in ordered if status[p].file_status == "processed"]
    failed = [p for p in ordered if status[p].file_status != "processed"]
    flagged = [p for p in processed if status[p].is_low_confidence]
    assert [ids[p].prediction_id for p in processed] == list(range(21, 21 + len(processed)))
    assert [ids[p].error_id for p in failed] == list(range(1, 1 + len(failed)))
    assert [ids[p].review_id for p in flagged] == list(range(1, 1 + len(flagged)))
    assert all(ids[p].prediction_id is None for p in failed)


def test_sequence_numbers_over_many_partitions(spark):
    from phylloscope.functions.ordering import sequence_numbers
    df = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000)
                                     .alias("key"), (F.col("id") % 3 == 0).alias("third"))
    got = {r.key: r for r in sequence_numbers(df, "key", {"n": F.lit(True), "t": F.col("third")},
                                              num_partitions=13).collect()}
    keys = sorted(got)
    assert [got[k].n for k in keys] == list(range(1, 5001))
    thirds = [k for k in keys if got[k].t is not None]
    assert [got[k].t for k in thirds] == list(range(1, len(thirds) + 1))


def _simulate_routing(rows, stored_names):
    taken = set(stored_names)
    out = {}
    for path, file_id, name in sorted(rows, key=lambda r: r[1]):
        if name in taken:
            i = name.rfind(".")
            sfx = name[i:] if i > 0 else ""
            chosen = f"{name[:len(name) - len(sfx)]}_{file_id}{sfx}"
        else:
            chosen = name
        taken.add(chosen)
        out[path] = "processed/" + chosen
    return out


def test_plan_file_routing_matches_sequential_rule(spark):
    rows = [("/a/x.jpg", 5, "x.jpg"), ("/b/x.jpg", 6, "x.jpg"), ("/c/x_5.jpg", 7, "x_5.jpg"),
            ("/d/y.png", 8, "y.png"), ("/e/x_5_7.jpg", 9, "x_5_7.jpg"), ("/f/z.JPG", 10, "z.JPG"),
            ("/g/z.JPG", 11, "z.JPG"), ("/h/w.jpeg", 12, "w.jpeg")]
    stored_names = ["y.png", "w.jpeg"]
    batch_df = spark.createDataFrame(
        [(p, i, n, i % 2 == 0) for p, i, n in rows],
        "path string, file_id long, filename string, review_flagged boolean")
    stored = spark.createDataFrame([(n,) for n in stored_names], "filename string")
    plan = L.plan_file_routing(batch_df, stored, "run-1").collect()
    moves = {r.path: r.destination for r in plan if r.step == "move"}
    assert moves == _simulate_routing(rows, stored_names)
    copies = {r.path: r.destination for r in plan if r.step == "review_copy"}
    assert copies == {p: f"review/run-1/{n}" for p, i, n in rows if i % 2 == 0}


def test_run_rollup_exact_mean(spark):
    confs = [0.97, 0.88, 0.55, 0.61, 0.6, 0.65, 0.74]
    rows = [("processed", c) for c in confs] + [("failed", None)] * 2
    df = spark.createDataFrame(rows, "status string, confidence double")
    r = L.run_rollup(df, "run-x", CLOCK).first()
    exact = sum(Fraction(str(c)) for c in confs) / len(confs)
    assert (r.total_files, r.successful_files, r.failed_files) == (9, 7, 2)
    assert r.avg_confidence == round(float(exact), 4)
    empty = L.run_rollup(df.where("false"), "run-y", CLOCK).first()
    assert (empty.total_files, empty.successful_files, empty.failed_files,
            empty.avg_confidence) == (0, 0, 0, 0.0)
