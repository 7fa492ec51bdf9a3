"""Builders on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from taxlens.plans.tables import BUILDER_SQL, Tables

from .duck import assert_same, rows_of

BUILDERS = ["company_month", "sector_benchmark", "size_benchmark", "payments_month",
            "company_vs_sector", "sector_anomalies", "company_alerts"]


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


@pytest.mark.parametrize("name", BUILDERS)
def test_builders_match_duckdb_on_odd_rows(spark, odd, name):
    assert_same(getattr(Tables(spark, odd), name), odd, BUILDER_SQL[name])


def test_evolution_and_taxpayers_match_duckdb_on_odd_rows(spark, odd):
    tb = Tables(spark, odd)
    assert_same(tb.sector_evolution(), odd, BUILDER_SQL["sector_evolution"])
    assert_same(tb.company_evolution(), odd, BUILDER_SQL["company_evolution"])
    assert_same(tb.taxpayers, odd, BUILDER_SQL["current_taxpayers"])


def test_input_partitioning_changes_nothing(spark, odd):
    plain = Tables(spark, odd)
    shuffled = Tables(spark, odd)
    shuffled.__dict__["raw_declarations"] = plain.raw_declarations.repartition(11, F.rand(5))
    shuffled.__dict__["raw_payments"] = plain.raw_payments.repartition(7, F.rand(6))
    shuffled.__dict__["raw_taxpayers"] = plain.raw_taxpayers.repartition(5, F.rand(7))
    for name in ("company_month", "payments_month", "company_alerts"):
        a = sorted(rows_of(getattr(plain, name)), key=repr)
        b = sorted(rows_of(getattr(shuffled, name)), key=repr)
        assert a == b, name
