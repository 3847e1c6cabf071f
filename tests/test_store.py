"""The lineage store: integrity checks, conformed writes, replays, purges and SQL over the tables."""

from __future__ import annotations

import os

import pandas as pd
from phylloscope.operators.integrity import purge_runs
from phylloscope.plans import store as jobs
from phylloscope.plans.review import apply_review_decisions
from phylloscope.sources.tables import read_lineage

KEYS = {"runs": "run_id", "files": "file_id", "predictions": "prediction_id",
        "errors": "error_id", "review_flags": "review_id"}


def test_lineage_sql_binds_parameters(spark, sf001):
    tables = read_lineage(spark, sf001)
    df = jobs.run_lineage_sql(spark, tables,
                              "SELECT COUNT(*) AS n FROM predictions WHERE run_id = :run",
                              {"run": "no-such-run"})
    assert df.first().n == 0
    assert jobs.lineage_sql(spark, sf001).count() == tables["runs"].count()
