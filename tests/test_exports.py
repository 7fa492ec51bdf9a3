"""CSV exports and the ingest quality report."""

from __future__ import annotations

import csv
import glob
import os

from taxlens import jobs

from .duck import run


def _single_csv(folder: str) -> str:
    parts = glob.glob(os.path.join(folder, "part-*.csv"))
    assert len(parts) == 1
    return parts[0]


def test_alert_export_is_one_ordered_bom_csv(spark, sf001, scratch):
    rows = jobs.export_alerts_csv(spark, sf001, out_dir=scratch).collect()
    files = glob.glob(os.path.join(scratch, "alerts_*.csv"))
    assert len(files) == 1
    path = _single_csv(files[0])
    raw = open(path, "rb").read()
    assert raw.startswith("﻿".encode("utf-8") + b"company_id,company_name,sector_label")
    with open(path, encoding="utf-8-sig", newline="") as f:
        read = list(csv.reader(f))
    assert read[0] == ["company_id", "company_name", "sector_label", "size", "alert_type", "severity",
                       "risk_score", "revenue", "rate"]
    body = read[1:]
    assert len(body) == len(rows)
    assert [r[0] for r in body] == [r["company_id"] for r in rows]
    assert all(r[7].startswith("R$ ") and r[8].endswith("%") for r in body)
    scores = [float(r[6].replace(".", "").replace(",", ".")) for r in body]
    assert scores == sorted(scores, reverse=True)


QUALITY_SQL = """
WITH d AS (SELECT DISTINCT ON (decl_id, line_no) * FROM declarations),
dr AS (SELECT *, CASE WHEN company_id IS NULL OR length(regexp_replace(company_id, '[^0-9]', '', 'g')) = 0
                       THEN 'missing_company_id'
                      WHEN NOT (period BETWEEN 200001 AND 209912 AND period % 100 BETWEEN 1 AND 12)
                       THEN 'bad_period' END AS reason FROM d),
p AS (SELECT DISTINCT ON (payment_id) * FROM payments),
pr AS (SELECT *, regexp_replace(company_id, '[^0-9]', '', 'g') AS cid,
              CASE WHEN length(regexp_replace(company_id, '[^0-9]', '', 'g')) = 0 THEN 'missing_company_id'
                   WHEN period IS NULL OR NOT (period BETWEEN 200001 AND 209912 AND period % 100 BETWEEN 1 AND 12)
                   THEN 'bad_period' END AS reason FROM p),
reg AS (SELECT DISTINCT regexp_replace(company_id, '[^0-9]', '', 'g') AS cid FROM taxpayers)
SELECT 'declarations' AS t, 'repeated_line' AS i, (SELECT count(*) FROM declarations) - (SELECT count(*) FROM d)
UNION ALL SELECT 'declarations', 'missing_company_id', count(*) FILTER (WHERE reason = 'missing_company_id') FROM dr
UNION ALL SELECT 'declarations', 'bad_period', count(*) FILTER (WHERE reason = 'bad_period') FROM dr
UNION ALL SELECT 'declarations', 'null_revenue', count(*) FILTER (WHERE reason IS NULL AND revenue IS NULL) FROM dr
UNION ALL SELECT 'payments', 'repeated_row', (SELECT count(*) FROM payments) - (SELECT count(*) FROM p)
UNION ALL SELECT 'payments', 'missing_company_id', count(*) FILTER (WHERE reason = 'missing_company_id') FROM pr
UNION ALL SELECT 'payments', 'bad_period', count(*) FILTER (WHERE reason = 'bad_period') FROM pr
UNION ALL SELECT 'payments', 'reversal', count(*) FILTER (WHERE reason IS NULL AND amount < 0) FROM pr
UNION ALL SELECT 'payments', 'unregistered_company',
  count(*) FILTER (WHERE reason IS NULL AND cid NOT IN (SELECT cid FROM reg)) FROM pr
UNION ALL SELECT 'taxpayers', 'repeated_record',
  (SELECT count(*) FROM taxpayers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM taxpayers))
"""


def test_quality_report_counts(spark, sf001, scratch):
    got = {(r["table_name"], r["issue"]): r["n_rows"]
           for r in jobs.ingest_quality_report(spark, sf001, out_dir=scratch).collect()}
    assert len(got) == 12
    _, expected = run(sf001, QUALITY_SQL)
    for t, i, n in expected:
        assert got[(t, i)] == n, (t, i)
    assert got[("declarations", "superseded_line")] > 0
    assert got[("taxpayers", "superseded_record")] > 0


def test_ingest_rerun_replaces_with_identical_content(spark, sf001, scratch):
    from .duck import rows_of
    first = sorted(rows_of(jobs.ingest_declarations(spark, sf001, out_dir=scratch)), key=repr)
    again = jobs.ingest_declarations(spark, sf001, out_dir=scratch)
    rows = sorted(rows_of(again), key=repr)
    assert rows == first
    assert again.count() == again.select("decl_id", "line_no").distinct().count()
    pays = jobs.ingest_payments(spark, sf001, out_dir=scratch)
    assert pays.count() == pays.select("payment_id").distinct().count()
    assert spark.read.parquet(os.path.join(scratch, "payment_quarantine")).count() > 0


def test_upsert_into_existing_table_is_stable(spark, sf001, scratch):
    from .duck import rows_of
    path = os.path.join(scratch, "taxpayers")
    first = sorted(rows_of(jobs.upsert_taxpayers(spark, sf001, path)), key=repr)
    second = sorted(rows_of(jobs.upsert_taxpayers(spark, sf001, path)), key=repr)
    assert first == second
    assert len(first) == len({r[0] for r in first})


def test_sector_audit_targets_are_exported(spark, sf001, scratch):
    out = jobs.sector_audit_targets(spark, sf001, out_dir=scratch)
    n = out.count()
    path = _single_csv(os.path.join(scratch, "sector_audit_targets.csv"))
    with open(path, encoding="utf-8-sig", newline="") as f:
        body = list(csv.reader(f))
    assert body[0] == out.columns and len(body) == n + 1
    assert max(int(r[1]) for r in body[1:]) <= 15
