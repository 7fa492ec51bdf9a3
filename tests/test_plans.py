"""Physical plans: no Python in the hot path, filters reach the scan, top-k per
group is limited before its shuffle."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame

from taxlens import jobs
from taxlens.config import DEFAULT
from taxlens.operators import alerts, companies
from taxlens.plans.tables import Tables
from taxlens.sources import legacy
from taxlens.sources.store import Change
from taxlens.sources.warehouse import WarehouseScans


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_builders_run_without_python_udfs(spark, sf001):
    tb = Tables(spark, sf001)
    for df in (tb.company_month, tb.sector_benchmark, tb.company_vs_sector, tb.company_alerts,
               tb.company_evolution(202506), tb.taxpayers):
        p = plan_of(df)
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_scans_prune_partitions_and_push_filters(spark, sf001, scratch):
    tb = Tables(spark, sf001)
    root = os.path.join(scratch, "wh")
    change = Change(spark, root)
    change.write("company_vs_sector", tb.company_vs_sector, "period")
    change.publish()
    scans = WarehouseScans(spark, root)
    p = plan_of(scans.company_vs_sector(202506))
    assert "PartitionFilters: [isnotnull(period" in p and "(period#" in p
    looked_up = companies.lookup_company(scans.company_vs_sector(), "12.345.678/0001-95")
    p = plan_of(looked_up)
    assert "PushedFilters: [IsNotNull(company_id), EqualTo(company_id,12345678000195)]" in p
    narrow = scans.company_vs_sector(202506).select("company_id", "rate")
    p = plan_of(narrow)
    assert "ReadSchema: struct<company_id:string,rate:double>" in p


def test_per_sector_top_k_limits_before_shuffle(spark, sf001):
    tb = Tables(spark, sf001)
    p = plan_of(alerts.sector_audit_targets(tb.company_alerts))
    assert "WindowGroupLimit" in p


def test_alerts_and_import_build_company_months_once(spark, sf0001, scratch):
    targets = jobs.sector_audit_targets(spark, sf0001, out_dir=scratch)
    assert "declarations" not in plan_of(targets) and targets.count() > 0
    # Above the limit, the benchmark and the alerts both read the stored company months.
    tb = Tables(spark, sf0001, replace(DEFAULT, quantile_hash_limit=1))
    assert "declarations" not in plan_of(tb.company_alerts)


def test_large_tables_are_imported_without_a_shuffle(spark, scratch, monkeypatch):
    hints = []
    monkeypatch.setattr(DataFrame, "hint", lambda df, *a: hints.append(a) or df)
    months = spark.createDataFrame([("202505", "0012"), ("202506", "0013")], "PERIOD string, COMPANY_ID string")
    columns = (legacy.Column("period", "period", "int"), legacy.Column("company_id", "company_id"))
    store = legacy.import_tables(spark, scratch, {"company_month": (months, columns, "period")})
    assert not hints and store.partitions("company_month") == [202505, 202506]
