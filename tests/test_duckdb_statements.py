"""Every job with a DuckDB statement gives the statement's rows at sf0.01."""

from __future__ import annotations

import pytest

from taxlens import jobs
from taxlens.operators import  payments, sectors
from taxlens.plans import refresh
from taxlens.plans.tables import BUILDER_SQL
from taxlens.streaming import upserts

from .duck import assert_same

# Jobs that write their result and return it read back.
WRITING_CASES = [
    (jobs.ingest_declarations, BUILDER_SQL["clean_lines"]),
    (jobs.quarantine_declarations, BUILDER_SQL["quarantine_lines"]),
    (jobs.ingest_payments, BUILDER_SQL["clean_payments"]),
    (jobs.upsert_taxpayers, BUILDER_SQL["current_taxpayers"]),
    (jobs.monthly_refresh, refresh.MONTHLY_REFRESH_SQL),
    (jobs.stream_company_month, upserts.STREAM_COMPANY_MONTH_SQL),
    (jobs.stream_payments_month, upserts.STREAM_PAYMENTS_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", WRITING_CASES, ids=[c[0].__name__ for c in WRITING_CASES])
def test_writing_job_matches_duckdb_statement(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
