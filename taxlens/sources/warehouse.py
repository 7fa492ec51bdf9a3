"""Scans of the tables the monthly refresh writes, with optional filters.

Filters are plain column predicates: a period filter prunes the ``period``
partitions of the written table, and ids are stored as digits, so a company
lookup is an equality pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.companies import typed_id
from .store import TableStore


class WarehouseScans:
    """Readers of the derived tables written under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    def _by_period(self, name: str, period: int | None) -> DataFrame:
        df = self.table(name)
        return df if period is None else df.where(F.col("period") == period)

    def sector_benchmark(self, period: int | None = None) -> DataFrame:
        return self._by_period("sector_benchmark", period)

    def sector_history(self) -> DataFrame:
        return self.table("sector_benchmark").orderBy("period")

    def size_benchmark(self, period: int | None = None, sector: str | None = None) -> DataFrame:
        df = self._by_period("size_benchmark", period)
        return df if sector is None else df.where(F.col("sector") == sector)

    def companies(self, period: int | None = None) -> DataFrame:
        return self._by_period("company_month", period)

    def company_vs_sector(self, period: int | None = None) -> DataFrame:
        return self._by_period("company_vs_sector", period)

    def sector_evolution(self, as_of: int, sector: str | None = None) -> DataFrame:
        df = self.table("sector_evolution").where(F.col("as_of") == as_of)
        return df if sector is None else df.where(F.col("sector") == sector)

    def company_evolution(self, as_of: int, company_id: str | None = None) -> DataFrame:
        df = self.table("company_evolution").where(F.col("as_of") == as_of)
        return df if company_id is None else df.where(F.col("company_id") == F.lit(typed_id(company_id)))

    def alerts(self, period: int | None = None) -> DataFrame:
        return self._by_period("company_alerts", period)

    def anomalies(self, period: int | None = None) -> DataFrame:
        return self._by_period("sector_anomalies", period)

    def payments(self, period: int | None = None) -> DataFrame:
        return self._by_period("payments_month", period)
