"""The early warning sees nothing of the target month and still ranks risky companies first."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from taxlens import jobs


def test_target_month_changes_no_probability(spark, sf001, scratch):
    period = 202506
    found = {r["company_id"]: r for r in jobs.early_warning_model(spark, sf001, period, f"{scratch}/out").collect()}
    risky = [r["probability"] for r in found.values() if r["label"] == 1]
    safe = [r["probability"] for r in found.values() if r["label"] == 0]
    won = sum((a > b) + (a == b) / 2 for a in risky for b in safe)
    assert len(risky) >= 5 and len(safe) >= 5 and won / (len(risky) * len(safe)) >= 0.7
    assert spark.read.parquet(f"{scratch}/out/classification_metrics").count() == 1

    for name in ("sectors", "taxpayers", "declarations", "payments"):
        df = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        if name == "declarations":
            df = df.where(F.col("period") != period)
        df.write.parquet(f"{scratch}/raw/{name}.parquet")
    ahead = {r["company_id"]: r for r in jobs.early_warning_model(spark, f"{scratch}/raw", period).collect()}
    assert ahead.keys() == found.keys() and all(r["label"] is None for r in ahead.values())
    assert all(abs(r["probability"] - found[c]["probability"]) < 1e-6 for c, r in ahead.items())


def test_too_little_data_is_refused(spark, sf0001, scratch):
    assert jobs.early_warning_model(spark, sf0001, 202308, scratch).count() == 0
    assert "needed" in spark.read.parquet(f"{scratch}/training_refused").first()["reason"]
