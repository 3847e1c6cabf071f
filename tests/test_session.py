"""Session helpers: the shared work folder and one-time materialization."""

from __future__ import annotations

import os

import pandas as pd

from phylloscope.session import fresh_dir, materialize, work_dir


def test_work_dir_and_fresh_dirs(spark):
    root = work_dir(spark)
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert os.path.isdir(a.removeprefix("file:"))


def test_materialize_computes_a_frame_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for pdf in batches:
            seen.add(len(pdf))
            yield pdf

    df = spark.range(0, 1000, numPartitions=4).mapInPandas(count_rows, "id long")
    out = materialize(df)
    assert out.count() == 1000 and sorted(r.id for r in out.collect())[:3] == [0, 1, 2]
    assert seen.value == 1000


def test_materialized_frame_has_no_lineage_back_to_its_source(spark):
    df = spark.createDataFrame(pd.DataFrame({"x": [1, 2, 3]}))
    out = materialize(df.selectExpr("x * 2 AS y"))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" in plan and "x * 2" not in plan.replace("(x#", "")
