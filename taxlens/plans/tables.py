"""The derived tables of one source folder, built lazily from the raw tables.

``Tables`` chains the builders: raw tables -> ingest -> company months ->
benchmarks, payments, comparison, evolution, anomalies, alerts.  Every
attribute is a lazy DataFrame; nothing runs until an action, and Catalyst
prunes whatever a query does not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Thresholds
from ..sources import ingest
from ..sources.raw import read_raw
from .alerts import alerts_of
from .anomalies import build_sector_anomalies
from .benchmarks import build_sector_benchmark, build_size_benchmark
from .company_month import build_company_figures, build_company_month
from .company_vs_sector import build_company_vs_sector, compare
from .evolution import build_company_evolution, build_sector_evolution
from .payments_month import build_payments_month
from . import alerts, anomalies, benchmarks, company_month, company_vs_sector, evolution, payments_month


def latest_period(df: DataFrame) -> int | None:
    """The newest period of a table: one aggregate, one value to the driver."""
    return df.agg(F.max("period")).first()[0]


class Tables:
    """Raw and derived tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, t: Thresholds = DEFAULT):
        self.spark = spark
        self.source_dir = source_dir
        self.t = t

    # raw
    @cached_property
    def sectors(self) -> DataFrame:
        return read_raw(self.spark, self.source_dir, "sectors")

    @cached_property
    def raw_taxpayers(self) -> DataFrame:
        return read_raw(self.spark, self.source_dir, "taxpayers")

    @cached_property
    def raw_declarations(self) -> DataFrame:
        return read_raw(self.spark, self.source_dir, "declarations")

    @cached_property
    def raw_payments(self) -> DataFrame:
        return read_raw(self.spark, self.source_dir, "payments")

    # ingested
    @cached_property
    def lines(self) -> DataFrame:
        """Clean distinct lines with the columns the derived tables read."""
        return ingest.ingest_declarations(self.raw_declarations, ingest.LINE_FIGURES)

    @cached_property
    def all_lines(self) -> DataFrame:
        """Clean distinct lines with every column, as ingest writes them."""
        return ingest.ingest_declarations(self.raw_declarations)

    @cached_property
    def payments(self) -> DataFrame:
        """Clean distinct payments with the columns the derived tables read."""
        return ingest.ingest_payments(self.raw_payments, ingest.PAYMENT_FIGURES)

    @cached_property
    def all_payments(self) -> DataFrame:
        """Clean distinct payments with every column, as ingest writes them."""
        return ingest.ingest_payments(self.raw_payments)

    @cached_property
    def taxpayers(self) -> DataFrame:
        return ingest.upsert_taxpayers(self.raw_taxpayers, self.sectors)

    # derived
    @cached_property
    def company_month(self) -> DataFrame:
        return build_company_month(self.lines, self.taxpayers, self.t)

    @cached_property
    def large_groups_possible(self) -> bool:
        """Whether a benchmark group could exceed the one-pass quantile limit.

        No sector-month holds more company-months than there are raw lines,
        and Parquet answers that count from its file footers.
        """
        return self.raw_declarations.count() > self.t.quantile_hash_limit

    @cached_property
    def benchmark_input(self) -> DataFrame:
        """Company months as the benchmarks read them: when groups may be too
        large for one task, cut from their lineage by a reliable checkpoint so
        the ranked quantiles plan over a scan."""
        if self.large_groups_possible:
            from ..session import shared_dir
            shared_dir(self.spark)
            return self.company_month.checkpoint()
        return self.company_month

    @cached_property
    def sector_benchmark(self) -> DataFrame:
        return build_sector_benchmark(self.benchmark_input, self.sectors, self.t,
                                      ranked_quantiles=self.large_groups_possible)

    @cached_property
    def size_benchmark(self) -> DataFrame:
        return build_size_benchmark(self.benchmark_input, self.t,
                                    ranked_quantiles=self.large_groups_possible)

    @cached_property
    def payments_month(self) -> DataFrame:
        return build_payments_month(self.payments)

    @cached_property
    def company_vs_sector(self) -> DataFrame:
        return build_company_vs_sector(self.company_month, self.sector_benchmark,
                                       self.payments_month, self.t)

    @cached_property
    def sector_anomalies(self) -> DataFrame:
        return build_sector_anomalies(self.sector_benchmark, self.t)

    @cached_property
    def company_figures(self) -> DataFrame:
        """Company months with their payments and rate variation, for tables that
        need all of them.  Large ones are checkpointed, so that the benchmark and
        the comparison both read the stored rows."""
        figures = build_company_figures(self.lines, self.taxpayers, self.payments_month, self.t)
        if self.large_groups_possible:
            from ..session import shared_dir
            shared_dir(self.spark)
            return figures.checkpoint()
        return figures

    @cached_property
    def figures_benchmark(self) -> DataFrame:
        """The sector benchmark made from ``company_figures``."""
        benchmark = build_sector_benchmark(self.company_figures, self.sectors, self.t,
                                           ranked_quantiles=self.large_groups_possible)
        return benchmark.checkpoint() if self.large_groups_possible else benchmark

    @cached_property
    def compared_figures(self) -> DataFrame:
        """``company_figures`` beside their sector's benchmark."""
        return compare(self.company_figures, self.figures_benchmark, self.t)

    @cached_property
    def company_alerts(self) -> DataFrame:
        return alerts_of(self.compared_figures, self.t)

    def sector_evolution(self, as_of: int | None = None,
                         volatility_cuts: tuple[float, float] | None = None) -> DataFrame:
        as_of = as_of or latest_period(self.sector_benchmark)
        return build_sector_evolution(self.sector_benchmark, as_of, self.t, volatility_cuts)

    def company_evolution(self, as_of: int | None = None) -> DataFrame:
        as_of = as_of or self.latest_filing_period()
        return build_company_evolution(self.company_month, self.taxpayers, as_of, self.t)

    def latest_filing_period(self) -> int | None:
        """Newest period of the company-month table: the newest valid line's period,
        since every valid line belongs to some company-month."""
        return latest_period(self.lines.select("period"))


# The same tables as DuckDB views over the raw tables, in build order.  A
# query's DuckDB statement is ``with_views(select)``: its SELECT may read
# any of these names.
VIEW_SQL = {
    "clean_lines": ingest.CLEAN_LINES_SQL,
    "quarantine_lines": ingest.QUARANTINE_LINES_SQL,
    "clean_payments": ingest.CLEAN_PAYMENTS_SQL,
    "current_taxpayers": ingest.CURRENT_TAXPAYERS_SQL,
    "latest_lines": company_month.LATEST_LINES_SQL,
    "company_month": company_month.COMPANY_MONTH_SQL,
    "sector_benchmark": benchmarks.SECTOR_BENCHMARK_SQL,
    "size_benchmark": benchmarks.SIZE_BENCHMARK_SQL,
    "payments_month": payments_month.PAYMENTS_MONTH_SQL,
    "company_vs_sector": company_vs_sector.COMPANY_VS_SECTOR_SQL,
    "sector_anomalies": anomalies.SECTOR_ANOMALIES_SQL,
    "company_alerts": alerts.COMPANY_ALERTS_SQL,
    "sector_evolution": evolution.SECTOR_EVOLUTION_SQL,
    "company_evolution": evolution.COMPANY_EVOLUTION_SQL,
}


def with_views(select: str) -> str:
    """A DuckDB statement that defines every derived view, then runs ``select``."""
    views = ",\n".join(f"{name} AS ({sql})" for name, sql in VIEW_SQL.items())
    return f"WITH {views}\n{select}"


BUILDER_SQL = {name: with_views(f"SELECT * FROM {name}") for name in VIEW_SQL}
