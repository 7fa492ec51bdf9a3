"""Tax debts, registry history and imported tables on small hand-made rows."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pytest

from taxlens import jobs
from taxlens.operators import arrears
from taxlens.plans.taxpayer_history import build_taxpayer_history, registry_states
from taxlens.sources.legacy import COMPANY_VS_SECTOR, import_tables, typed

from .duck import assert_same


def test_arrears_runs_cross_years_and_stop_at_gaps(spark):
    months = {"a": {202410: 5, 202411: 5, 202412: 5, 202501: 5, 202503: 5}, "b": {202501: 7, 202502: None}, "c": {202501: 3}}
    cm = spark.createDataFrame([(p, c, Decimal(v) if v is not None else None) for c, m in months.items() for p, v in m.items()],
                               "period int, company_id string, tax_payable decimal(18,2)")
    pm = spark.createDataFrame([(202410, "a", Decimal(9)), (202412, "a", Decimal(2)), (202501, "c", Decimal(3))],
                               "period int, company_id string, paid decimal(18,2)")
    names = spark.createDataFrame([("a", "Alfa", "0111301")], "company_id string, company_name string, sector string")
    found = {r["company_id"]: tuple(r)[1:] for r in arrears.tax_arrears(cm, pm, names, 202503).collect()}
    assert found == {"a": ("Alfa", "0111301", Decimal("18.00"), 4, 202411, 3), "b": (None, None, Decimal("7.00"), 1, 202501, 1)}
    earlier = {r["company_id"]: r["months_open"] for r in arrears.tax_arrears(cm, pm, names, 202412).collect()}
    assert earlier == {"a": 2}


def test_arrears_match_the_duckdb_statement(spark, sf0001):
    assert_same(jobs.tax_arrears(spark, sf0001), sf0001, arrears.TAX_ARREARS_SQL)


def _record(company, day, name, sector):
    return company, name, sector, datetime(2024, 1, day)


def test_history_in_two_batches_equals_one(spark):
    columns = "company_id string, company_name string, sector string, updated_at timestamp"
    records = [_record("1-1", 1, "Old  Name", "111301"), _record("11", 3, "Old Name", "0111301"),
               _record("11", 9, "Old Name", "0111301"), _record("11", 5, "New Name", "0111301"),
               _record("11", 5, "Lesser", "9999999"), _record("11", 12, "Old Name", None),
               _record("22", 2, "Café", None), _record("22", 4, "Café", None), _record("x", 4, "No digits", None)]
    sectors = spark.createDataFrame([("0111301", "Rice")], "sector string, sector_name string")

    def rows(states):
        return sorted(((r["company_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["company_name"], r["sector"],
                        r["sector_name"]) for r in build_taxpayer_history(states, sectors).collect()))

    whole = rows(registry_states(spark.createDataFrame(records + records[:3], columns)))
    assert whole == [("11", 1, 5, "Old Name", "0111301", "Rice"), ("11", 5, 9, "New Name", "0111301", "Rice"),
                     ("11", 9, 12, "Old Name", "0111301", "Rice"), ("11", 12, None, "Old Name", None, None),
                     ("22", 2, None, "Café", None, None)]
    for cut in (2, 4, 7):
        first = registry_states(spark.createDataFrame(records[:cut], columns))
        assert rows(registry_states(spark.createDataFrame(records[cut:], columns), first)) == whole


def test_stored_history_ends_with_the_current_registry(spark, sf0001, scratch):
    for _ in range(2):
        found = jobs.taxpayer_history(spark, sf0001, scratch)
    current = {(r["company_id"], r["company_name"], r["sector"]) for r in jobs.upsert_taxpayers(spark, sf0001).collect()}
    rows = found.collect()
    assert {(r["company_id"], r["company_name"], r["sector"]) for r in rows if r["valid_to"] is None} == current
    assert len({(r["company_id"], r["valid_from"]) for r in rows}) == len(rows) > len(current)


def test_import_keeps_text_and_refuses_what_does_not_fit(spark, scratch):
    names = [c.source.title() for c in COMPANY_VS_SECTOR if c.source != "SN_OMISSO"]
    row = ["202506", "00012345000195", None, "0111301", "Arroz", "MICRO", "0.10", "12345678901234.56", "0.1", "1e-05", None,
           "NORMAL", None, "1"]
    text = ", ".join(f"`{n}` string" for n in ["Extra", *names])
    df = spark.createDataFrame([("x", *row)], text)
    store = import_tables(spark, os.path.join(scratch, "wh"), {"company_vs_sector": (df, COMPANY_VS_SECTOR, "period")})
    assert tuple(store.read("company_vs_sector").first()) == (
        202506, "00012345000195", None, "0111301", "Arroz", "MICRO", Decimal("0.10"), Decimal("12345678901234.56"), 0.1, 1e-05,
        None, "NORMAL", None, 1, None)
    with pytest.raises(ValueError, match="NU_CNPJ"):
        typed(df.drop("Nu_Cnpj"), COMPANY_VS_SECTOR)
    for column, value in (("Vl_Faturamento", "1.005"), ("Nu_Per_Ref", "2025-06")):
        bad = typed(spark.createDataFrame([("x", *[value if n == column else v for n, v in zip(names, row)])], text),
                    COMPANY_VS_SECTOR)
        with pytest.raises(Exception, match=column.upper()):
            bad.collect()
