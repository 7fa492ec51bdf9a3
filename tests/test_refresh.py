"""The monthly refresh writes each derived table's partition of one period only."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from taxlens import jobs
from taxlens.operators import reports
from taxlens.plans import refresh
from taxlens.plans.refresh import monthly_refresh
from taxlens.plans.tables import Tables
from taxlens.sources.store import TableStore

from .duck import rows_of


def _rows(df, cols):
    return sorted(rows_of(df.select(*cols)), key=repr)


def test_refresh_partition_equals_builders_and_rerun_is_stable(spark, sf001, scratch):
    root = os.path.join(scratch, "warehouse")
    tb = Tables(spark, sf001)
    p, earlier = 202506, 202505
    monthly_refresh(spark, sf001, root, earlier)
    before = sorted(rows_of(TableStore(spark, root).read("company_alerts")
                    .where(F.col("period") == earlier)), key=repr)
    out = monthly_refresh(spark, sf001, root, p)
    first_run = _rows(out, out.columns)
    out_again = monthly_refresh(spark, sf001, root, p)
    assert first_run == _rows(tb.company_vs_sector.where(F.col("period") == p), out.columns)
    assert _rows(out_again, out.columns) == first_run
    built = {
        "company_month": tb.company_month, "sector_benchmark": tb.sector_benchmark,
        "size_benchmark": tb.size_benchmark, "payments_month": tb.payments_month,
        "company_vs_sector": tb.company_vs_sector, "sector_anomalies": tb.sector_anomalies,
        "company_alerts": tb.company_alerts,
    }
    for name, df in built.items():
        written = TableStore(spark, root).read(name).where(F.col("period") == p)
        assert _rows(written, df.columns) == _rows(df.where(F.col("period") == p), df.columns), name
    se = TableStore(spark, root).read("sector_evolution").where(F.col("as_of") == p)
    assert _rows(se, tb.sector_evolution(p).columns) == _rows(tb.sector_evolution(p), tb.sector_evolution(p).columns)
    ce = TableStore(spark, root).read("company_evolution").where(F.col("as_of") == p)
    cols = tb.company_evolution(p).columns
    assert _rows(ce, cols) == _rows(tb.company_evolution(p), cols)
    after = sorted(rows_of(TableStore(spark, root).read("company_alerts")
                   .where(F.col("period") == earlier)), key=repr)
    assert after == before
    periods = [r[0] for r in TableStore(spark, root).read("company_month")
               .select("period").distinct().collect()]
    assert sorted(periods) == [earlier, p]


DERIVED = ("company_month", "sector_benchmark", "size_benchmark", "payments_month", "company_vs_sector",
           "sector_anomalies", "company_alerts")


def _copy(spark, source_dir, target, **changed):
    """The raw tables with some rows taken out."""
    for name in ("sectors", "taxpayers", "declarations", "payments"):
        df = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
        changed.get(name, lambda x: x)(df).write.parquet(os.path.join(target, f"{name}.parquet"))
    return target


def _assert_equal_to_builders(spark, source, store, periods=None):
    tb = Tables(spark, source)
    for name in DERIVED:
        written, built = store.read(name), getattr(tb, name)
        if periods is not None:
            written, built = (x.where(F.col("period").isin(periods)) for x in (written, built))
        assert _rows(written, built.columns) == _rows(built, built.columns), name


def test_refresh_follows_a_source_that_lost_rows(spark, sf0001, scratch):
    root = os.path.join(scratch, "warehouse")
    assert monthly_refresh(spark, sf0001, root).first()["period"] == 202506
    source = _copy(spark, sf0001, os.path.join(scratch, "raw"), declarations=lambda df: df.where("period < 202506"),
                   payments=lambda df: df.where("period <> 202504"))
    assert monthly_refresh(spark, source, root).first()["period"] == 202505
    _assert_equal_to_builders(spark, source, TableStore(spark, root), [202505])


def test_a_stop_before_publishing_changes_nothing(spark, sf0001, scratch, monkeypatch):
    root = os.path.join(scratch, "warehouse")
    before = _rows(monthly_refresh(spark, sf0001, root, 202505), ["company_id", "paid"])

    def stopped(self, loaded=None):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(refresh.Change, "publish", stopped)
        with pytest.raises(KeyboardInterrupt):
            monthly_refresh(spark, sf0001, root, 202506)
    store = TableStore(spark, root)
    assert store.partitions("company_vs_sector") == [202505]
    assert _rows(store.read("company_vs_sector"), ["company_id", "paid"]) == before
    monthly_refresh(spark, sf0001, root, 202506)
    assert TableStore(spark, root).partitions("company_vs_sector") == [202505, 202506]


def test_late_data_updates_only_what_it_affects(spark, sf0001, scratch):
    root = os.path.join(scratch, "warehouse")
    cutoff = datetime(2025, 8, 1, tzinfo=timezone.utc)
    # Late data of two months only, so that some partitions must stay.
    source = _copy(spark, sf0001, os.path.join(scratch, "raw"),
                   declarations=lambda df: df.where("filed_at < '2025-08-01' OR period = 202412"),
                   payments=lambda df: df.where("paid_at < '2025-08-01' OR period = 202503"))
    before = refresh.load_tables(spark, source, root, cutoff)
    log = refresh.absorb_late_data(spark, source, root, cutoff)
    after = TableStore(spark, root)
    _assert_equal_to_builders(spark, source, after)

    def rewritten(name):
        old, new = (s.tables[name]["parts"] for s in (before, after))
        return {int(p) for p in new if new[p] != old.get(p)}

    assert rewritten("company_month") == rewritten("sector_benchmark") == {202412}
    assert rewritten("company_vs_sector") == {202412, 202503}
    assert rewritten("company_alerts") == {202412, *range(202501, 202507)}
    assert all(p >= 202503 for p in rewritten("payments_month"))
    # Late lines are added; the files that hold the earlier ones stay in use.
    old, new = (s.tables["declaration_lines"]["parts"] for s in (before, after))
    assert new["202412"].startswith(f"{old['202412']},") and rewritten("declaration_lines") == {202412}
    report, lines = after.read("ingest_quality_report"), jobs.ingest_quality_report(spark, source)
    assert _rows(report, lines.columns) == _rows(lines, lines.columns)

    def months(store):
        paid = {(r["period"], r["company_id"]): r["paid"] for r in store.read("payments_month").collect()}
        return {(r["period"], r["company_id"]): (r["revenue"], r["tax_due"], r["tax_payable"],
                                                 paid.get((r["period"], r["company_id"]), 0))
                for r in store.read("company_month").collect()}

    old, new = months(before), months(after)
    expected = {(*k, "revised" if k in old else "new", *old.get(k, (None,) * 4), *v) for k, v in new.items() if old.get(k) != v}
    columns = ["period", "company_id", "change", *[f"old_{c}" for c in refresh.FIGURES], *refresh.FIGURES]
    found = [tuple(r) for r in log.select(*columns).collect()]
    assert expected and sorted(found, key=repr) == sorted(expected, key=repr)
    version = after.number
    assert refresh.absorb_late_data(spark, source, root, cutoff).count() == len(expected)
    assert TableStore(spark, root).number == version


def test_report_equals_its_sources_and_reads_stored_tables_only(spark, sf0001, scratch):
    root = os.path.join(scratch, "warehouse")
    report = {(r["section"], r["item"], r["measure"]): r["value"]
              for r in jobs.management_report(spark, sf0001, warehouse=root).collect()}
    summary = jobs.executive_summary(spark, sf0001).first().asDict()
    assert {m: report["summary", "all", m] for m in summary} == pytest.approx(summary)
    for r in jobs.revenue_series(spark, sf0001).collect():
        assert report["history", str(r["period"]), "revenue_billions"] == pytest.approx(r["revenue_billions"])
    for r in jobs.alerts_by_severity(spark, sf0001).collect():
        assert report["severity", r["severity"], "n_alerts"] == r["n_alerts"]
    assert {i for s, i, _ in report if s == "top_sectors"} == {r["sector"] for r in jobs.top_sectors(spark, sf0001).select(
        "sector").collect()}
    version = TableStore(spark, root).number
    plan = reports.management_report(refresh.load_tables(spark, sf0001, root), 202506)._jdf.queryExecution().toString()
    assert "declarations.parquet" not in plan and TableStore(spark, root).number == version
