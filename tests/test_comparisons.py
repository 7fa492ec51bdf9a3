"""Alert follow-up and the comparison with the economy, worked out by hand."""

from __future__ import annotations

import statistics
from decimal import Decimal

import pytest

from taxlens.operators.comparisons import alert_followup, sector_vs_economy


def test_followup_of_alerts_across_a_year_end(spark):
    months = {"new": [202410, 202501], "long": [202411, 202412, 202501], "cleared": [202412], "silent": [202411, 202412],
              "old": [202410]}
    al = spark.createDataFrame([(c, p, f"T{p}", "ALTO", float(p)) for c, ps in months.items() for p in [*ps, 202502]],
                               "company_id string, period int, alert_type string, severity string, risk_score double")
    cvs = spark.createDataFrame([(c, 202501) for c in ("new", "long", "cleared", "old")], "company_id string, period int")
    found = {r["company_id"]: (r["change"], r["alert_type"], r["previous_type"], r["months_alerted"])
             for r in alert_followup(al, cvs, 202501).collect()}
    assert found == {"new": ("new", "T202501", None, 1), "long": ("continuing", "T202501", "T202412", 3),
                     "cleared": ("cleared", None, "T202412", 0), "silent": ("no_return", None, "T202412", 0)}


def test_economy_holds_companies_without_a_sector(spark):
    rows = [(202411, "A", 100, 10), (202412, "A", 100, 20), (202501, "A", 200, 30), (202412, "B", 50, 5), (202501, None, 500, 100),
            (202401, "A", 999, 999)]
    cm = spark.createDataFrame([(p, s, Decimal(r), Decimal(t), t / r) for p, s, r, t in rows] + [(202501, "A", None, Decimal(7), None)],
                               "period int, sector string, revenue decimal(18,2), tax_due decimal(18,2), rate double")
    se = spark.createDataFrame([("A", "Alfa"), ("B", "Beta")], "sector string, sector_name string")
    found = {r["sector"]: tuple(r)[2:] for r in sector_vs_economy(cm, se, 202501).collect()}

    def cv(*rates):
        return statistics.stdev(rates) / statistics.mean(rates)

    economy, own = cv(10 / 100, 25 / 150, 130 / 700), cv(0.1, 0.2, 0.15)
    assert found["A"] == pytest.approx((60 / 400, 165 / 950, 60 / 400 / (165 / 950), own, economy, own / economy))
    assert found["B"] == pytest.approx((0.1, 165 / 950, 0.1 / (165 / 950), None, economy, None))
