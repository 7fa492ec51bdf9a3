"""Hand-worked cases for thresholds, null rules and the documented examples.

All inputs here are small frames built by the tests; ids and names are made up.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from taxlens.functions.bands import alert_severity, dispersion_band, status_band
from taxlens.functions.text import money_text, percent_text
from taxlens.operators import alerts, companies, payments, sectors, volatility
from taxlens.plans.alerts import build_company_alerts
from taxlens.plans.benchmarks import build_sector_benchmark
from taxlens.sources import ingest
from taxlens.sources.schemas import DECLARATIONS, SECTORS, TAXPAYERS

T0 = dt.datetime(2024, 1, 5, 12, 0, 0)


def test_reconciliation_examples(spark):
    cm = spark.createDataFrame(
        [(202501, c, f"Empresa {c}", "0000001", None if tp is None else D(tp))
         for c, tp in [("a", "2000"), ("b", "2000"), ("c", "1000"), ("d", "5000"),
                       ("e", "2000"), ("f", "0"), ("g", None)]],
        "period int, company_id string, company_name string, sector string, tax_payable decimal(18,2)")
    pm = spark.createDataFrame(
        [(202501, c, D(v)) for c, v in [("a", "1000"), ("b", "1400"), ("e", "4000"), ("f", "500"), ("g", "100")]],
        "period int, company_id string, paid decimal(18,2)")
    rec = payments.reconcile_payments(cm, pm, 202501)
    got = {r["company_id"]: (r["gap"], r["gap_pct"]) for r in rec.collect()}
    assert got["a"] == (D("1000.00"), 50.0)
    assert got["c"] == (D("1000.00"), 100.0)
    assert got["e"] == (D("-2000.00"), -100.0)
    assert got["f"] == (D("-500.00"), 0.0)
    assert got["g"] == (None, 0.0)
    sig = payments.significant_divergences(rec)
    assert sorted(r["company_id"] for r in sig.collect()) == ["a", "d", "e"]
    summary = payments.divergence_summary(sig).first()
    assert summary["n_divergences"] == 3 and summary["total_gap"] == D("4000.00")
    assert [r["company_id"] for r in payments.top_divergences(sig).collect()] == ["d", "a", "e"]


def test_status_and_severity_edges(spark):
    df = spark.createDataFrame([(x,) for x in [0.49, 0.5, 0.8, 1.2, 1.21, 1.51]] + [(None,)], "i double")
    assert [r[0] for r in df.select(status_band("i")).collect()] == [
        "MUITO_ABAIXO", "ABAIXO", "NORMAL", "NORMAL", "ACIMA", "MUITO_ACIMA", None]
    s = spark.createDataFrame([(x,) for x in [39.0, 40.0, 60.0, 80.0, 81.0]], "s double")
    assert [r[0] for r in s.select(alert_severity("s")).collect()] == [
        "BAIXO", "MEDIO", "ALTO", "ALTO", "CRITICO"]
    c = spark.createDataFrame([(x,) for x in [0.15, 0.16, 0.30, 0.31, None]], "c double")
    assert [r[0] for r in c.select(dispersion_band("c")).collect()] == [
        "Baixo", "Médio", "Médio", "Alto", "Baixo"]


def test_text_formats(spark):
    df = spark.createDataFrame([(D("1234567.89"), 0.1234), (None, None)], "m decimal(18,2), r double")
    assert [tuple(r) for r in df.select(money_text("m"), percent_text("r")).collect()] == [
        ("R$ 1.234.567,89", "12,34%"), ("R$ 0,00", "0,00%")]


def test_sector_benchmark_example(spark):
    rows = [(202501, f"c{i}", "0000001", D("100"), D("1"), r) for i, r in enumerate([0.01, 0.02, 0.03, 0.04, 0.10])]
    rows += [(202501, f"d{i}", "0000002", D("100"), D("1"), 0.05) for i in range(4)]
    cm = spark.createDataFrame(rows, "period int, company_id string, sector string, revenue decimal(18,2), "
                                     "tax_due decimal(18,2), rate double")
    sec = spark.createDataFrame([("0000001", "Setor um", "00", "A")], SECTORS)
    out = build_sector_benchmark(cm, sec).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["rate_p25"], r["rate_median"], r["rate_p75"]) == pytest.approx((0.02, 0.03, 0.04))
    assert r["rate_mean"] == pytest.approx(0.04) and r["rate_cv"] == pytest.approx(0.883883, abs=1e-6)
    assert r["sector_name"] == "Setor um"


def test_history_and_trend_examples(spark):
    sb = spark.createDataFrame([("s", 202401, m, 5, D("1")) for m in []] +
                               [("s", 202401 + i, m, 5, D("1")) for i, m in enumerate([0.04, 0.05, 0.06])] +
                               [("z", 202401, 0.0, 5, D("1")), ("z", 202402, 0.05, 5, D("1")),
                                ("one", 202401, 0.05, 5, D("1"))],
                               "sector string, period int, rate_median double, n_companies int, "
                               "total_revenue decimal(18,2)")
    h = {r["sector"]: r for r in sectors.sector_history_stats(sb).collect()}
    assert h["s"]["median_mean_pct"] == pytest.approx(5) and h["s"]["median_std_pct"] == pytest.approx(1)
    assert h["s"]["median_range_pct"] == pytest.approx(2)
    t = {r["sector"]: r for r in sectors.sector_trend(sb).collect()}
    assert t["s"]["change_pct"] == pytest.approx(50) and t["s"]["change_points"] == pytest.approx(2)
    assert t["z"]["change_pct"] == 0 and t["z"]["change_points"] == pytest.approx(5)
    assert "one" not in t


def test_overview_uses_plain_mean(spark):
    sb = spark.createDataFrame([(202501, "a", 0.02, D("9000000000")), (202501, "b", 0.10, D("1000000000"))],
                               "period int, sector string, rate_median double, total_revenue decimal(18,2)")
    cm = spark.createDataFrame([(202501, "x")], "period int, company_id string")
    r = sectors.overview_kpis(sb, cm, 202501).first()
    assert r["mean_median_pct"] == pytest.approx(6.0) and r["revenue_billions"] == pytest.approx(10.0)


def test_abnormality_examples(spark):
    se = spark.createDataFrame([("a", "A", 0.1, "BAIXA", 0.01), ("b", "B", 0.3, "MEDIA", 0.01),
                                ("c", "C", 0.6, "ALTA", 0.01), ("d", "D", 0.2, None, 0.01),
                                ("e", "E", None, "ALTA", 0.01)],
                               "sector string, sector_name string, temporal_cv double, volatility string, "
                               "rate_mean_8m double")
    got = {r["sector"]: r["score"] for r in sectors.sector_abnormality(se).collect()}
    assert got == {"a": pytest.approx(10), "b": pytest.approx(80), "c": pytest.approx(160),
                   "d": pytest.approx(70), "e": None}


def test_share_modal_dominant_kpis(spark):
    ce = spark.createDataFrame([("s", v) for v in ["ALTA", "BAIXA", None, "ALTA"]], "sector string, volatility string")
    assert volatility.high_volatility_share(ce).first()["pct_alta"] == pytest.approx(50)
    al = spark.createDataFrame([(202501, t) for t in "baba"], "period int, alert_type string")
    r = alerts.modal_alert_type(al, 202501).first()
    assert (r["alert_type"], r["n_alerts"]) == ("a", 2)
    cm = spark.createDataFrame([(202501, s) for s in ["MICRO", "MICRO", "GRANDE", None]], "period int, size string")
    r = companies.dominant_size(cm, 202501).first()
    assert (r["size"], r["share_pct"]) == ("MICRO", 50.0)
    pm = spark.createDataFrame([(202501, "a", D("100"), 1), (202501, "b", D("200"), 3), (202501, "c", D("0"), 0)],
                               "period int, company_id string, paid decimal(18,2), n_payments bigint")
    r = payments.payment_kpis(pm, 202501).first()
    assert (r["total_paid"], r["n_payments"], r["n_payers"], r["avg_payment"]) == (D("300.00"), 4, 2, 75.0)


def test_ingest_rules(spark):
    rows = [(1, 1, "01.234.567/0001-89", 202501), (1, 1, "01.234.567/0001-89", 202501),
            (2, 1, "1234567000189", 202501), (3, 1, None, 202501), (4, 1, "--", 202501),
            (5, 1, "01234567000189", 202513), (6, 1, "01234567000189", 190001), (7, 1, None, 202500)]
    raw = spark.createDataFrame([(d, n, c, p, 0, T0) + (None,) * 9 for d, n, c, p in rows], DECLARATIONS)
    clean = {r["decl_id"]: r["company_id"] for r in ingest.ingest_declarations(raw).collect()}
    assert clean == {1: "01234567000189", 2: "1234567000189"}
    bad = {r["decl_id"]: r["reason"] for r in ingest.quarantine_declarations(raw).collect()}
    assert bad == {3: "missing_company_id", 4: "missing_company_id", 5: "bad_period", 6: "bad_period",
                   7: "missing_company_id"}


def test_upsert_merge_law(spark):
    sec = spark.createDataFrame([("0123456", "Setor", "01", "A")], SECTORS)

    def rec(cid, name, sector, day):
        return (cid, name, None, sector, None, None, None, T0 + dt.timedelta(days=day))
    a = spark.createDataFrame([rec("12.345.678/0001-95", "  Alfa   Ltda ", "123456", 0),
                               rec("98765432000110", "Beta", None, 0)], TAXPAYERS)
    b = spark.createDataFrame([rec("12345678000195", "Alfa Nova", "1234-5/6", 2),
                               rec("98765432000110", "Beta", None, 0)], TAXPAYERS)
    both = ingest.upsert_taxpayers(a.unionByName(b), sec)
    merged = ingest.upsert_taxpayers(b, sec, ingest.upsert_taxpayers(a, sec))
    def key(df):
        return sorted(tuple(r) for r in df.collect())
    assert key(both) == key(merged)
    alfa = both.where(F.col("company_id") == "12345678000195").first()
    assert (alfa["company_name"], alfa["sector"], alfa["sector_name"]) == ("Alfa Nova", "0123456", "Setor")
    first = ingest.upsert_taxpayers(a, sec).where(F.col("company_id") == "12345678000195").first()
    assert first["company_name"] == "Alfa Ltda"


def test_company_evolution_mode_ties_and_window(spark):
    cm = spark.createDataFrame(
        [(202506, "1", "PEQUENO", 0.05, D("10"), 0), (202505, "1", "MICRO", 0.05, D("10"), None),
         (202504, "1", "GRANDE", None, None, 1), (202504, "1", None, 0.07, D("5"), 1),
         (202410, "1", "GRANDE", 0.50, D("999"), 0)],
        "period int, company_id string, size string, rate double, revenue decimal(18,2), non_filer int")
    tp = spark.createDataFrame([("1", "Empresa Um", "0000001")], "company_id string, company_name string, sector string")
    from taxlens.plans.evolution import build_company_evolution
    r = build_company_evolution(cm, tp, 202506).first()
    # 202410 lies outside the eight months ending at 202506 (202411-202506).
    assert r["main_size"] == "GRANDE"
    assert r["months_filed"] == 2 and r["months_missing"] == 6
    assert r["revenue_8m"] == D("25.00")
    tie = build_company_evolution(cm.where(F.col("size").isin("PEQUENO", "MICRO")), tp, 202506).first()
    assert tie["main_size"] == "MICRO"


def test_normalize_table_keeps_text_columns(spark):
    from taxlens.sources.raw import normalize_table
    df = spark.createDataFrame([("1", "1", "007"), ("2", "x", "010")], "A string, B string, Code string")
    out = normalize_table(df, keep_text=("code",))
    assert out.columns == ["a", "b", "code"]
    assert dict(out.dtypes) == {"a": "double", "b": "string", "code": "string"}
    assert [r["code"] for r in out.collect()] == ["007", "010"]


def test_format_report(spark):
    from taxlens.functions.text import format_report
    df = spark.createDataFrame([(D("1234567.891"), 0.1234, 2500000000.0, 202501, "Nome muito longo")],
                               "m decimal(18,3), r double, v double, p int, n string")
    r = format_report(df, {"m": "money", "r": "percent", "v": "billions", "p": "period",
                           "n": ("truncate", 4)}).first()
    assert tuple(r) == ("R$ 1.234.567,89", "12,34%", "2,50", "202501", "Nome")


def test_null_terms_add_nothing_to_the_alert_score(spark):
    cvs = spark.createDataFrame(
        [(202401, "1", None, None, 1), (202401, "2", "MUITO_ABAIXO", 0.2, 0), (202401, "3", "MUITO_ABAIXO", 0.8, 1)],
        "period int, company_id string, status string, rate_index double, divergence_flag int")
    for c in ("company_name", "sector", "sector_name", "size"):
        cvs = cvs.withColumn(c, F.lit("x"))
    for c in ("revenue", "rate", "sector_median"):
        cvs = cvs.withColumn(c, F.lit(1.0))
    found = build_company_alerts(cvs, spark.createDataFrame([(202401, "1", 0.1)], "period int, company_id string, rate double"))
    assert {r["company_id"]: (round(r["risk_score"], 6), r["severity"]) for r in found.collect()} == {
        "1": (30.0, "BAIXO"), "2": (50.0, "MEDIO"), "3": (50.0, "MEDIO")}
