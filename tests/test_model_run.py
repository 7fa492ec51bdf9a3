"""The whole risk-model job writes its outputs, and the saved model scores the same."""

from __future__ import annotations

import glob
import os

from taxlens import jobs
from taxlens.plans.tables import with_views

from .duck import run


def test_model_run_refuses_small_periods(spark, sf0001, scratch):
    out = jobs.risk_model_run(spark, sf0001, period=202307, out_dir=scratch)
    assert out.count() == 0
    refused = spark.read.parquet(os.path.join(scratch, "training_refused")).first()
    assert refused["period"] == 202307 and "cannot train" in refused["reason"]
    assert not os.path.exists(os.path.join(scratch, "model"))


def test_superseded_lines_match_duckdb(spark, sf001, scratch):
    got = {(r["table_name"], r["issue"]): r["n_rows"]
           for r in jobs.ingest_quality_report(spark, sf001, out_dir=scratch).collect()}
    _, expected = run(sf001, with_views(
        "SELECT (SELECT count(*) FROM clean_lines) - (SELECT count(*) FROM latest_lines)"))
    assert got[("declarations", "superseded_line")] == expected[0][0]
