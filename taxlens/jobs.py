"""One job per query: ``(spark, source_dir, ...) -> DataFrame``.

``source_dir`` holds the raw tables ``sectors``, ``taxpayers``,
``declarations`` and ``payments`` as Parquet.  Each job builds the derived
tables it needs lazily (see ``plans.tables.Tables``) and returns the result
without collecting it.  Where a period is optional it defaults to the newest
period of the table the query reads.  Jobs that write files put them in a new
folder under the session's shared checkpoint folder unless given a path.
"""

from __future__ import annotations

import hashlib
import logging
import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import DEFAULT, Thresholds
from .operators import alerts as al_ops
from .operators import companies as co_ops
from .operators import payments as pay_ops
from .operators import reports as rep_ops
from .operators import arrears, comparisons, early_warning, risk
from .operators import sectors as sec_ops
from .operators import volatility as vol_ops
from .plans import refresh
from .plans import taxpayer_history as history
from .plans.tables import Tables, latest_period
from .session import run_dir, shared_dir
from .sources import ingest as ing
from .sources.sinks import export_csv, write_table
from .sources.store import Change, TableStore


def _tables(spark: SparkSession, source_dir: str, t: Thresholds = DEFAULT) -> Tables:
    return Tables(spark, source_dir, t)


def _period(df: DataFrame, period: int | None) -> int:
    return period if period is not None else latest_period(df)


def _newest(df: DataFrame, period: int | None) -> tuple[DataFrame, int]:
    """The table and the period to read: the given period, or the table's newest.

    To find the newest period the table is first checkpointed, so the query
    then reads the stored rows instead of building the table a second time.
    """
    if period is not None:
        return df, period
    shared_dir(df.sparkSession)
    df = df.checkpoint()
    return df, latest_period(df)


def _compared(spark: SparkSession, source_dir: str, period: int | None) -> tuple[DataFrame, int]:
    """The company comparison of one period, by default the newest with a return.

    Every company that filed has a comparison row, so the newest period comes
    from the filed lines alone, and the period filter reaches the raw scan.
    """
    tb = _tables(spark, source_dir)
    period = period if period is not None else tb.latest_filing_period()
    return tb.company_vs_sector.where(F.col("period") == period), period


# ingest ---------------------------------------------------------------------

def ingest_declarations(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and de-duplicate raw declaration lines, store them partitioned by
    period (replacing an earlier run's output) together with the quarantine,
    and return the stored clean table."""
    tb = _tables(spark, source_dir)
    change = Change(spark, out_dir or run_dir(spark, "ingest_declarations"))
    change.write("declaration_lines", tb.all_lines, "period")
    change.write("declaration_quarantine", ing.quarantine_declarations(tb.raw_declarations))
    return change.publish().read("declaration_lines")


def quarantine_declarations(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the declaration lines that ingest rejects, with the reason."""
    tb = _tables(spark, source_dir)
    out = os.path.join(out_dir or run_dir(spark, "quarantine_declarations"), "declaration_quarantine")
    write_table(ing.quarantine_declarations(tb.raw_declarations), out)
    return spark.read.parquet(out)


def ingest_payments(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and de-duplicate raw payments, store them partitioned by period
    with their quarantine, and return the stored clean table."""
    tb = _tables(spark, source_dir)
    change = Change(spark, out_dir or run_dir(spark, "ingest_payments"))
    change.write("payments", tb.all_payments, "period")
    change.write("payment_quarantine", ing.quarantine_payments(tb.raw_payments))
    return change.publish().read("payments")


def upsert_taxpayers(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge the registry records into the current taxpayer table stored in
    ``warehouse`` (created when absent) and return the new table."""
    tb, change = _tables(spark, source_dir), Change(spark, warehouse or run_dir(spark, "taxpayers"))
    current = change.read("taxpayers") if "taxpayers" in change else None
    change.write("taxpayers", ing.upsert_taxpayers(tb.raw_taxpayers, tb.sectors, current))
    return change.publish().read("taxpayers")


def ingest_quality_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count dirty rows per raw table and issue; write the report."""
    tb = _tables(spark, source_dir)
    report = ing.quality_report(tb.raw_declarations, tb.raw_payments, tb.raw_taxpayers, tb.sectors)
    out = os.path.join(out_dir or run_dir(spark, "quality_report"), "ingest_quality_report")
    write_table(report, out)
    return spark.read.parquet(out)


# builders -------------------------------------------------------------------

def _written(df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Store a derived table partitioned by period, in place of an earlier one, and return it read back."""
    change = Change(df.sparkSession, out_dir or run_dir(df.sparkSession, name))
    change.write(name, df, "period")
    return change.publish().read(name)


def _written_as_of(df: DataFrame, as_of: int | None, name: str, out_dir: str | None) -> DataFrame:
    """Store an evolution table's ``as_of`` partition and return it read back."""
    change = Change(df.sparkSession, out_dir or run_dir(df.sparkSession, name))
    written = change.write(name, df.withColumn("as_of", F.lit(as_of)), "as_of", only=[as_of])
    change.publish()
    return written.select(*df.columns)


def build_company_month(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly company table: latest return per company and period, its totals, rate, size and registry names."""
    return _written(_tables(spark, source_dir).company_month, "company_month", out_dir)


def build_sector_benchmark(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly sector benchmarks of the effective rate: counts, revenue, mean, quartiles, stddev and CV."""
    return _written(_tables(spark, source_dir).sector_benchmark, "sector_benchmark", out_dir)


def build_size_benchmark(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly benchmarks of the effective rate per sector and size class."""
    return _written(_tables(spark, source_dir).size_benchmark, "size_benchmark", out_dir)


def build_payments_month(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly payment totals per company with positive-payment counts and the running total paid."""
    return _written(_tables(spark, source_dir).payments_month, "payments_month", out_dir)


def build_company_vs_sector(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every company-month against its sector benchmark and payments: index, status, gap and divergence flag."""
    return _written(_tables(spark, source_dir).company_vs_sector, "company_vs_sector", out_dir)


def build_sector_evolution(spark: SparkSession, source_dir: str, as_of: int | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Eight-month summary of each sector's median rate up to ``as_of``: mean, variation, class and trend."""
    tb = _tables(spark, source_dir)
    as_of = _period(tb.sector_benchmark, as_of)
    return _written_as_of(tb.sector_evolution(as_of), as_of, "sector_evolution", out_dir)


def build_company_evolution(spark: SparkSession, source_dir: str, as_of: int | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Eight-month summary of each company up to ``as_of``: filings, rate variation and volatility class."""
    tb = _tables(spark, source_dir)
    as_of = as_of or tb.latest_filing_period()
    return _written_as_of(tb.company_evolution(as_of), as_of, "company_evolution", out_dir)


def build_sector_anomalies(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sector-months whose median rate is far from the period's or whose dispersion is high."""
    return _written(_tables(spark, source_dir).sector_anomalies, "sector_anomalies", out_dir)


def build_company_alerts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Risk score of every company-month and one typed, graded alert where a rule fires."""
    return _written(_tables(spark, source_dir).company_alerts, "company_alerts", out_dir)


# sectors --------------------------------------------------------------------

def list_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmarked periods, newest first."""
    return sec_ops.list_periods(_tables(spark, source_dir).sector_benchmark)


def list_sectors(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Benchmarked (sector, name) pairs by name, optionally of one period."""
    return sec_ops.list_sectors(_tables(spark, source_dir).sector_benchmark, period)


def _largest_sector(sb: DataFrame, period: int) -> DataFrame:
    return (sb.where(F.col("period") == period)
              .orderBy(F.desc_nulls_last("total_revenue"), "sector").limit(1))


def sector_profile(spark: SparkSession, source_dir: str, period: int | None = None,
                   sector_name: str | None = None) -> DataFrame:
    """Profile of a sector by name; without a name, the period's largest sector."""
    sb = _tables(spark, source_dir).sector_benchmark
    sb, p = _newest(sb, period)
    if sector_name is None:
        sector_name = _largest_sector(sb, p).select("sector_name").first()[0]
    return sec_ops.sector_profile(sb, p, sector_name)


def sector_series(spark: SparkSession, source_dir: str, sector: str | None = None) -> DataFrame:
    """History of one sector; without a code, the latest period's largest sector."""
    sb = _tables(spark, source_dir).sector_benchmark
    if sector is None:
        sector = _largest_sector(sb, latest_period(sb)).select("sector").first()[0]
    return sec_ops.sector_series(sb, sector)


def sector_size_profile(spark: SparkSession, source_dir: str, period: int | None = None,
                        sector: str | None = None) -> DataFrame:
    """Company count and median rate per size class of one sector-month."""
    tb = _tables(spark, source_dir)
    p = _period(tb.sector_benchmark, period)
    if sector is None:
        sector = _largest_sector(tb.sector_benchmark, p).select("sector").first()[0]
    return sec_ops.sector_size_profile(tb.size_benchmark, p, sector)


def sector_rate_bands(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Quartile band, midpoint, median offset and display bound of every sector in a period."""
    sb = _tables(spark, source_dir).sector_benchmark
    sb, p = _newest(sb, period)
    return sec_ops.sector_rate_bands(sb, p)


def top_sectors(spark: SparkSession, source_dir: str, period: int | None = None, k: int = 10) -> DataFrame:
    """The k sectors with the most revenue in a period (default: the newest)."""
    sb = _tables(spark, source_dir).sector_benchmark
    sb, p = _newest(sb, period)
    return sec_ops.top_sectors(sb, p, k)


def top_sector_series(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Median-rate history of the k sectors with the most revenue over all periods."""
    return sec_ops.top_sector_series(_tables(spark, source_dir).sector_benchmark, k)


def sector_history_stats(spark: SparkSession, source_dir: str, sector: str | None = None) -> DataFrame:
    """Periods, mean company count, revenue and spread of the median rate per sector."""
    return sec_ops.sector_history_stats(_tables(spark, source_dir).sector_benchmark, sector)


def sector_trend(spark: SparkSession, source_dir: str, sector: str | None = None) -> DataFrame:
    """Change of each sector's median rate from its first to its last benchmarked period."""
    return sec_ops.sector_trend(_tables(spark, source_dir).sector_benchmark, sector)


def overview_kpis(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Benchmarked sectors, companies, revenue and the plain mean of sector medians in a period."""
    tb = _tables(spark, source_dir)
    return sec_ops.overview_kpis(tb.sector_benchmark, tb.company_month,
                                 _period(tb.sector_benchmark, period))


def sector_abnormality(spark: SparkSession, source_dir: str, as_of: int | None = None) -> DataFrame:
    """Abnormality score of every sector from its eight-month variation and volatility class."""
    return sec_ops.sector_abnormality(_tables(spark, source_dir).sector_evolution(as_of))


def most_stable_sectors(spark: SparkSession, source_dir: str, k: int = 10,
                        as_of: int | None = None) -> DataFrame:
    """The k sectors with the lowest abnormality score."""
    return sec_ops.most_stable_sectors(_tables(spark, source_dir).sector_evolution(as_of), k)


def most_abnormal_sectors(spark: SparkSession, source_dir: str, k: int = 10,
                          as_of: int | None = None) -> DataFrame:
    """The k sectors with the highest abnormality score."""
    return sec_ops.most_abnormal_sectors(_tables(spark, source_dir).sector_evolution(as_of), k)


def volatile_sectors(spark: SparkSession, source_dir: str, as_of: int | None = None,
                     volatility_cuts: tuple[float, float] | None = None) -> DataFrame:
    """Sectors whose eight-month volatility class is ALTA or MEDIA."""
    se = _tables(spark, source_dir).sector_evolution(as_of, volatility_cuts)
    return sec_ops.volatile_sectors(se)


def sector_evolution_profile(spark: SparkSession, source_dir: str, sector: str | None = None,
                             as_of: int | None = None) -> DataFrame:
    """Evolution summary of one sector; without a code, the newest period's largest."""
    tb = _tables(spark, source_dir)
    if sector is None:
        sb = tb.sector_benchmark
        sector = _largest_sector(sb, latest_period(sb)).select("sector").first()[0]
    return sec_ops.sector_evolution_profile(tb.sector_evolution(as_of), sector)


def approx_sector_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sector-month rate quartiles from a bounded sketch."""
    return sec_ops.approx_sector_quartiles(_tables(spark, source_dir).company_month)


# companies ------------------------------------------------------------------

def _sample_company(cvs: DataFrame, period: int | None = None) -> str:
    """A company to look up when none is given: the smallest id of the newest
    period that has a sector benchmark."""
    rows = cvs.where(F.col("sector_median").isNotNull())
    if period is not None:
        rows = rows.where(F.col("period") == period)
    p = latest_period(rows)
    return rows.where(F.col("period") == p).agg(F.min("company_id")).first()[0]


def lookup_company(spark: SparkSession, source_dir: str, q: str | None = None,
                   period: int | None = None) -> DataFrame:
    """All comparison rows of one company by typed id, newest period first."""
    cvs = _tables(spark, source_dir).company_vs_sector
    return co_ops.lookup_company(cvs, _sample_company(cvs) if q is None else q, period)


def company_profile(spark: SparkSession, source_dir: str, q: str | None = None,
                    period: int | None = None) -> DataFrame:
    """One company's figures in a period against its sector."""
    cvs, p = _compared(spark, source_dir, period)
    return co_ops.company_profile(cvs, _sample_company(cvs, p) if q is None else q, p)


def rate_comparison(spark: SparkSession, source_dir: str, period: int | None = None,
                    q: str | None = None) -> DataFrame:
    """Own rate, sector median and quartiles of every company in a period, as labelled rows."""
    cvs, p = _compared(spark, source_dir, period)
    return co_ops.rate_comparison(cvs, p, q)


def company_vs_sector_series(spark: SparkSession, source_dir: str, q: str | None = None,
                             period: int | None = None) -> DataFrame:
    """A company's rate history beside the median history of its sector in a period."""
    tb = _tables(spark, source_dir)
    cvs = tb.company_vs_sector
    cvs, p = _newest(cvs, period)
    q = _sample_company(cvs, p) if q is None else q
    return co_ops.company_vs_sector_series(cvs, tb.sector_benchmark, q, p)


def compared_company_count(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Distinct companies compared with their sector in a period."""
    cvs, p = _compared(spark, source_dir, period)
    return co_ops.compared_company_count(cvs, p)


def size_distribution(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Company-months per size class in a period."""
    tb = _tables(spark, source_dir)
    return co_ops.size_distribution(tb.company_month, period or tb.latest_filing_period())


def dominant_size(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """The most frequent size class of a period and its share."""
    tb = _tables(spark, source_dir)
    return co_ops.dominant_size(tb.company_month, period or tb.latest_filing_period())


def size_summary(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Companies, revenue, tax due and mean rate per period and size class."""
    return co_ops.size_summary(_tables(spark, source_dir).company_month, period)


def sector_size_rate_matrix(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Mean rate per sector and size class in a period, one column per class."""
    tb = _tables(spark, source_dir)
    return co_ops.sector_size_rate_matrix(tb.company_month, period or tb.latest_filing_period())


def declaration_omissions(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Companies that filed in the previous month but not, or only without activity, in this one."""
    tb = _tables(spark, source_dir)
    return co_ops.declaration_omissions(tb.company_month, tb.taxpayers,
                                        period or tb.latest_filing_period())


def approx_company_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct filers per period and sector from the valid raw lines."""
    tb = _tables(spark, source_dir)
    valid = tb.raw_declarations.where(ing.valid_line()).withColumn(
        "company_id", ing.company_key("company_id"))
    return co_ops.approx_company_counts(valid, tb.taxpayers)


def revenue_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filing companies, revenue and tax due per period."""
    return co_ops.revenue_series(_tables(spark, source_dir).company_month)


# volatility -----------------------------------------------------------------

def company_evolution_lookup(spark: SparkSession, source_dir: str, q: str | None = None,
                             as_of: int | None = None) -> DataFrame:
    """Eight-month evolution rows of all companies, or of one typed id."""
    return vol_ops.company_evolution_lookup(_tables(spark, source_dir).company_evolution(as_of), q)


def most_volatile_companies(spark: SparkSession, source_dir: str, k: int = 20,
                            as_of: int | None = None) -> DataFrame:
    """The k high-volatility companies with the largest eight-month variation."""
    return vol_ops.most_volatile_companies(_tables(spark, source_dir).company_evolution(as_of), k)


def volatility_vs_revenue(spark: SparkSession, source_dir: str, as_of: int | None = None) -> DataFrame:
    """Eight-month variation beside revenue for companies with positive revenue."""
    return vol_ops.volatility_vs_revenue(_tables(spark, source_dir).company_evolution(as_of))


def volatility_kpis(spark: SparkSession, source_dir: str, as_of: int | None = None) -> DataFrame:
    """Companies per volatility class and the mean variation with its band."""
    return vol_ops.volatility_kpis(_tables(spark, source_dir).company_evolution(as_of))


def volatility_distribution(spark: SparkSession, source_dir: str, as_of: int | None = None) -> DataFrame:
    """Companies per volatility class, largest first."""
    return vol_ops.volatility_distribution(_tables(spark, source_dir).company_evolution(as_of))


def high_volatility_share(spark: SparkSession, source_dir: str, k: int = 10,
                          as_of: int | None = None) -> DataFrame:
    """Top k sectors by share of high-volatility companies."""
    return vol_ops.high_volatility_share(_tables(spark, source_dir).company_evolution(as_of), k)


# alerts ---------------------------------------------------------------------

def filter_alerts(spark: SparkSession, source_dir: str, period: int | None = None,
                  alert_type: str | None = None) -> DataFrame:
    """Alerts of a period, optionally of one type, by risk with rates in percent."""
    al = _tables(spark, source_dir).company_alerts
    al, p = _newest(al, period)
    return al_ops.filter_alerts(al, p, alert_type)


def list_alert_types(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Alert types present, optionally in one period."""
    return al_ops.list_alert_types(_tables(spark, source_dir).company_alerts, period)


def alerts_by_severity(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Alerts of a period per severity."""
    al = _tables(spark, source_dir).company_alerts
    al, p = _newest(al, period)
    return al_ops.alerts_by_severity(al, p)


def alerts_by_type(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Alerts of a period per type."""
    al = _tables(spark, source_dir).company_alerts
    al, p = _newest(al, period)
    return al_ops.alerts_by_type(al, p)


def alert_kpis(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """All, critical, high and medium alerts of a period."""
    al = _tables(spark, source_dir).company_alerts
    al, p = _newest(al, period)
    return al_ops.alert_kpis(al, p)


def top_audit_targets(spark: SparkSession, source_dir: str, period: int | None = None,
                      k: int = 20) -> DataFrame:
    """The k highest-risk alerts of a period."""
    al = _tables(spark, source_dir).company_alerts
    al, p = _newest(al, period)
    return al_ops.top_audit_targets(al, p, k)


def sector_audit_targets(spark: SparkSession, source_dir: str, sector: str | None = None,
                         k: int = 15, out_dir: str | None = None) -> DataFrame:
    """Per sector its k highest-risk alerts over all periods, exported as CSV."""
    shared_dir(spark)
    # The few ranked rows are kept, so the export and the caller do not rank all alerts again.
    out = al_ops.sector_audit_targets(_tables(spark, source_dir).company_alerts, sector, k).checkpoint()
    export_csv(out.orderBy("sector", "rank"),
               os.path.join(out_dir or run_dir(spark, "sector_audit_targets"), "sector_audit_targets.csv"))
    return out


def top_anomalies(spark: SparkSession, source_dir: str, period: int | None = None,
                  k: int = 15) -> DataFrame:
    """The k most relevant sector anomalies of a period."""
    an = _tables(spark, source_dir).sector_anomalies
    an, p = _newest(an, period)
    return al_ops.top_anomalies(an, p, k)


def modal_alert_type(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """The most frequent alert type of a period."""
    al = _tables(spark, source_dir).company_alerts
    al, p = _newest(al, period)
    return al_ops.modal_alert_type(al, p)


# payments -------------------------------------------------------------------

def payments_with_names(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Payment totals of a period with every name the company has there."""
    tb = _tables(spark, source_dir)
    return pay_ops.payments_with_names(tb.payments_month, tb.company_vs_sector,
                                       _period(tb.payments_month, period))


def reconcile_payments(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Tax payable against tax paid for every company-month of a period."""
    tb = _tables(spark, source_dir)
    return pay_ops.reconcile_payments(tb.company_month, tb.payments_month,
                                      period or tb.latest_filing_period())


def significant_divergences(spark: SparkSession, source_dir: str, period: int | None = None,
                            pct: float = 30.0, floor: float = 1000.0) -> DataFrame:
    """Reconciled companies whose gap exceeds ``pct`` percent of a payable above ``floor``."""
    return pay_ops.significant_divergences(reconcile_payments(spark, source_dir, period), pct, floor)


def divergence_summary(spark: SparkSession, source_dir: str, period: int | None = None,
                       pct: float = 30.0, floor: float = 1000.0) -> DataFrame:
    """Count and signed total gap of the significant divergences."""
    return pay_ops.divergence_summary(significant_divergences(spark, source_dir, period, pct, floor))


def top_divergences(spark: SparkSession, source_dir: str, period: int | None = None,
                    k: int = 15) -> DataFrame:
    """The k significant divergences with the largest signed gap."""
    return pay_ops.top_divergences(significant_divergences(spark, source_dir, period), k)


def top_flagged_divergences(spark: SparkSession, source_dir: str, period: int | None = None,
                            k: int = 20) -> DataFrame:
    """Flagged companies of a period by unpaid difference, with the flagged count."""
    cvs, p = _compared(spark, source_dir, period)
    return pay_ops.top_flagged_divergences(cvs, p, k)


def payment_kpis(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Total paid, payments, paying companies and average payment of a period."""
    pm = _tables(spark, source_dir).payments_month
    pm, p = _newest(pm, period)
    return pay_ops.payment_kpis(pm, p)


def payment_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total paid and payments per period."""
    return pay_ops.payment_series(_tables(spark, source_dir).payments_month)


def top_payers_by_amount(spark: SparkSession, source_dir: str, period: int | None = None,
                         k: int = 10) -> DataFrame:
    """The k companies of a period that paid the most."""
    return pay_ops.top_payers_by_amount(payments_with_names(spark, source_dir, period), k)


def top_payers_by_count(spark: SparkSession, source_dir: str, period: int | None = None,
                        k: int = 10) -> DataFrame:
    """The k companies of a period with the most payments."""
    return pay_ops.top_payers_by_count(payments_with_names(spark, source_dir, period), k)


def tax_arrears(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Every company's open tax debt up to a period: amount, months, oldest month and longest run."""
    tb = _tables(spark, source_dir)
    return arrears.tax_arrears(tb.company_month, tb.payments_month, tb.taxpayers, period or tb.latest_filing_period())


# reports --------------------------------------------------------------------

def executive_summary(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """One-row summary of companies, alerts and anomalies of a period."""
    tb = _tables(spark, source_dir)
    p = period or tb.latest_filing_period()
    return rep_ops.executive_summary(tb.company_month, tb.company_alerts, tb.sector_anomalies, p)


def key_findings(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Modal alert type, top anomaly and dominant size of a period as report rows."""
    tb = _tables(spark, source_dir)
    p = period or tb.latest_filing_period()
    return rep_ops.key_findings(tb.company_month, tb.company_alerts, tb.sector_anomalies, p)


def export_alerts_csv(spark: SparkSession, source_dir: str, period: int | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """One period's alerts as formatted text, written as a CSV file for auditors."""
    al = _tables(spark, source_dir).company_alerts
    al, p = _newest(al, period)
    rows = rep_ops.format_alerts(al, p)
    export_csv(rows, os.path.join(out_dir or run_dir(spark, "export_alerts"), f"alerts_{p}.csv"))
    return rows


# risk model -----------------------------------------------------------------

class RiskRun:
    """Features, split and fitted model of one period and algorithm.

    A fitted model is kept per (source folder, period, algorithm) for the
    life of the session, so evaluating, scoring and exporting reuse it
    instead of training again.
    """

    _fitted: dict[tuple, "risk.RiskModel"] = {}

    def __init__(self, spark: SparkSession, source_dir: str, period: int | None = None,
                 algorithm: str = "gbt", exclude_leaky: bool = False):
        self.spark = spark
        cvs, self.period = _compared(spark, source_dir, period)
        shared_dir(spark)
        self.cvs = cvs.checkpoint()
        self.algorithm = algorithm
        self.exclude_leaky = exclude_leaky
        # With the state of the source files, so that a reload is not scored with the model of older data.
        self.key = (spark.sparkContext.applicationId, str(refresh.raw_state(spark, source_dir)), self.period,
                    algorithm, exclude_leaky)
        self.features = risk.risk_features(self.cvs, self.period, exclude_leaky=exclude_leaky)
        self.split = risk.stratified_split(self.features)

    @property
    def model(self) -> "risk.RiskModel":
        if self.key not in self._fitted:
            shared_dir(self.spark)
            self._fitted[self.key] = risk.train(self.features, self.split, self.algorithm)
        return self._fitted[self.key]

    def test_predictions(self) -> DataFrame:
        return risk.test_predictions(self.model, self.features, self.split)

    def scored(self) -> DataFrame:
        return risk.score_companies(self.model, self.features, self.cvs, self.period)


def risk_labels(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Risk label of every company-month of a period."""
    cvs, p = _compared(spark, source_dir, period)
    return risk.risk_labels(cvs, p)


def risk_features(spark: SparkSession, source_dir: str, period: int | None = None,
                  exclude_leaky: bool = False) -> DataFrame:
    """Feature table of the risk classifier for a period."""
    cvs, p = _compared(spark, source_dir, period)
    return risk.risk_features(cvs, p, exclude_leaky=exclude_leaky)


def training_checks(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Whether a period's feature table can train the classifier."""
    return risk.training_checks(risk_features(spark, source_dir, period))


def stratified_split(spark: SparkSession, source_dir: str, period: int | None = None,
                     test: float = 0.3, seed: int = 42) -> DataFrame:
    """Seeded 70/30 split of a period's feature rows, kept per label."""
    return risk.stratified_split(risk_features(spark, source_dir, period), test, seed)


def train_risk_model_gbt(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Test-set predictions of gradient-boosted trees trained on the period's split."""
    return RiskRun(spark, source_dir, period, "gbt").test_predictions()


def train_risk_model_forest(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Test-set predictions of a random forest trained on the period's split."""
    return RiskRun(spark, source_dir, period, "forest").test_predictions()


def classification_metrics(spark: SparkSession, source_dir: str, period: int | None = None,
                           algorithm: str = "gbt") -> DataFrame:
    """Test-set accuracy and positive-class precision, recall and F1 with grades."""
    return risk.classification_metrics(RiskRun(spark, source_dir, period, algorithm).test_predictions())


def confusion_matrix(spark: SparkSession, source_dir: str, period: int | None = None,
                     algorithm: str = "gbt") -> DataFrame:
    """Test predictions counted by actual and predicted class."""
    return risk.confusion_matrix(RiskRun(spark, source_dir, period, algorithm).test_predictions())


def feature_importances(spark: SparkSession, source_dir: str, period: int | None = None,
                        algorithm: str = "gbt", k: int = 10) -> DataFrame:
    """The k most important features of the fitted model."""
    return risk.feature_importances(RiskRun(spark, source_dir, period, algorithm).model, k)


def score_companies(spark: SparkSession, source_dir: str, period: int | None = None,
                    algorithm: str = "gbt") -> DataFrame:
    """Risk probability of every company-month of a period, training rows included."""
    return RiskRun(spark, source_dir, period, algorithm).scored()


def hidden_risk_companies(spark: SparkSession, source_dir: str, period: int | None = None,
                          algorithm: str = "gbt", threshold: float = 0.5, k: int = 30,
                          out_dir: str | None = None) -> DataFrame:
    """Companies labelled safe that the model scores risky; exported as CSV."""
    run = RiskRun(spark, source_dir, period, algorithm)
    out = risk.hidden_risk_companies(run.scored(), threshold, k)
    export_csv(out, os.path.join(out_dir or run_dir(spark, "hidden_risk"),
                                 f"hidden_risk_{run.period}.csv"))
    return out


def feature_distribution(spark: SparkSession, source_dir: str, period: int | None = None,
                         feature: str = "rate") -> DataFrame:
    """Box-plot figures of one feature per label."""
    tb = _tables(spark, source_dir)
    cvs = tb.company_vs_sector
    features = risk.risk_features(cvs, _period(cvs, period))
    if tb.large_groups_possible:
        shared_dir(spark)
    return risk.feature_distribution(features, feature, large_groups=tb.large_groups_possible)


def probability_histogram(spark: SparkSession, source_dir: str, period: int | None = None,
                          algorithm: str = "gbt", bins: int = 50) -> DataFrame:
    """Scored probabilities per label in equal bins on [0, 1]."""
    return risk.probability_histogram(RiskRun(spark, source_dir, period, algorithm).scored(), bins)


def risk_model_run(spark: SparkSession, source_dir: str, period: int | None = None,
                   algorithm: str = "gbt", out_dir: str | None = None) -> DataFrame:
    """Label, featurise, check, split, train, evaluate, score and export one period.

    Writes the metrics, confusion matrix, importances, the fitted model (with
    its size classes) and the hidden-risk CSV under ``out_dir``, and returns
    the scores of every company.  When the training checks fail, nothing is
    trained, the reason is written to ``training_refused`` and logged, and the
    result is empty.
    """
    run = RiskRun(spark, source_dir, period, algorithm)
    out_dir = out_dir or run_dir(spark, f"risk_model_{run.period}_{algorithm}")
    try:
        model = run.model
    except risk.TrainingRefused as refused:
        logging.getLogger(__name__).warning("period %s: %s", run.period, refused)
        write_table(spark.createDataFrame([(run.period, str(refused))], "period int, reason string"),
                    os.path.join(out_dir, "training_refused"))
        return spark.createDataFrame(
            [], "company_id string, company_name string, sector string, label int, probability double")
    pred = run.test_predictions()
    write_table(risk.classification_metrics(pred), os.path.join(out_dir, "classification_metrics"))
    write_table(risk.confusion_matrix(pred), os.path.join(out_dir, "confusion_matrix"))
    write_table(risk.feature_importances(model, len(model.features)),
                os.path.join(out_dir, "feature_importances"))
    model.save(os.path.join(out_dir, "model"))
    scored = run.scored()
    export_csv(risk.hidden_risk_companies(scored), os.path.join(out_dir, "hidden_risk_companies.csv"))
    return scored


def early_warning_model(spark: SparkSession, source_dir: str, period: int | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Probability that a company will be risky in ``period``, learnt and computed from earlier months only.

    Saves the fitted model and its metrics for the period.  When there is too
    little to learn from, the reason is written to ``training_refused`` and
    logged, and the result is empty.
    """
    tb = _tables(spark, source_dir)
    period = period or tb.latest_filing_period()
    out_dir = out_dir or run_dir(spark, f"early_warning_{period}")
    shared_dir(spark)
    write_table(tb.company_vs_sector.where(F.col("period") <= period), os.path.join(out_dir, "company_vs_sector"))
    cvs = spark.read.parquet(os.path.join(out_dir, "company_vs_sector"))
    features = early_warning.monthly_features(cvs, period).checkpoint()
    try:
        model = early_warning.fit(features)
    except risk.TrainingRefused as refused:
        logging.getLogger(__name__).warning("period %s: %s", period, refused)
        write_table(spark.createDataFrame([(period, str(refused))], "period int, reason string"),
                    os.path.join(out_dir, "training_refused"))
        return spark.createDataFrame(
            [], "company_id string, company_name string, sector string, label int, probability double")
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    found = early_warning.forecast(model, features, cvs, period)
    judged = found.where("label IS NOT NULL").withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    write_table(risk.classification_metrics(judged), os.path.join(out_dir, "classification_metrics"))
    return found


# monthly refresh ------------------------------------------------------------

def monthly_refresh(spark: SparkSession, source_dir: str, period: int | None = None,
                    warehouse: str | None = None) -> DataFrame:
    """Rebuild every derived table for one period in ``warehouse`` (default: a
    new folder under the shared checkpoint folder); returns that period's
    company-vs-sector rows."""
    return refresh.monthly_refresh(spark, source_dir, warehouse or run_dir(spark, "warehouse"), period)


def absorb_late_data(spark: SparkSession, source_dir: str, cutoff: datetime | None = None,
                     warehouse: str | None = None) -> DataFrame:
    """Bring the tables in ``warehouse`` up to date with returns and payments received since ``cutoff``;
    returns the log of company-months that this changed."""
    return refresh.absorb_late_data(spark, source_dir, warehouse or run_dir(spark, "warehouse"), cutoff)


def _stored(spark: SparkSession, source_dir: str, warehouse: str | None) -> TableStore:
    """All derived tables, stored and up to date.

    Without ``warehouse`` they are kept in one folder per source under the
    shared folder, where later runs find them again.
    """
    name = hashlib.sha256(source_dir.encode()).hexdigest()[:16]
    return refresh.load_tables(spark, source_dir, warehouse or os.path.join(shared_dir(spark), "taxlens", f"tables-{name}"))


def management_report(spark: SparkSession, source_dir: str, period: int | None = None,
                      warehouse: str | None = None, out_dir: str | None = None) -> DataFrame:
    """A period's whole management report from the stored tables, written together with its alerts as CSV."""
    tables = _stored(spark, source_dir, warehouse)
    period = period or latest_period(tables.read("sector_benchmark"))
    out_dir = out_dir or run_dir(spark, "management_report")
    path = os.path.join(out_dir, f"report_{period}")
    write_table(rep_ops.management_report(tables, period), path)
    export_csv(rep_ops.format_alerts(tables.read("company_alerts"), period), os.path.join(out_dir, f"alerts_{period}.csv"))
    return spark.read.parquet(path)


def taxpayer_history(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge the registry records into the stored history of names and sectors and return it."""
    change = Change(spark, warehouse or run_dir(spark, "taxpayer_history"))
    known = change.read("taxpayer_states") if "taxpayer_states" in change else None
    tb = _tables(spark, source_dir)
    states = change.write("taxpayer_states", history.registry_states(tb.raw_taxpayers, known))
    change.write("taxpayer_history", history.build_taxpayer_history(states, tb.sectors))
    return change.publish(change.loaded).read("taxpayer_history")


# comparisons ------------------------------------------------------------------

def alert_followup(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Which alerts of a period are new, continue or ended, and for how many months companies have been alerted."""
    tb = _tables(spark, source_dir)
    return comparisons.alert_followup(tb.company_alerts, tb.company_vs_sector, _period(tb.sector_benchmark, period))


def sector_vs_economy(spark: SparkSession, source_dir: str, as_of: int | None = None) -> DataFrame:
    """Effective rate and volatility of every sector over eight months, compared with the whole economy."""
    tb = _tables(spark, source_dir)
    as_of = _period(tb.sector_benchmark, as_of)
    return comparisons.sector_vs_economy(tb.company_month, tb.sector_evolution(as_of), as_of)


# streaming ------------------------------------------------------------------

def _stream_source(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter that stream a table: its own folder of part files,
    or the one file in ``source_dir``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{source_dir}/{name}.parquet")
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return (path.toString(), None) if status.isDirectory() else (source_dir, f"{name}.parquet")


def stream_company_month(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream the declaration lines of ``source_dir`` into a company-month table
    until no file is left, and return the table."""
    from .streaming import upserts
    out_root = out_root or run_dir(spark, "stream_company_month")
    taxpayers = _tables(spark, source_dir).taxpayers
    folder, glob = _stream_source(spark, source_dir, "declarations")
    q = upserts.stream_company_month(spark, folder, taxpayers, out_root, file_glob=glob)
    q.awaitTermination()
    return upserts.read_company_month(spark, out_root)


def stream_payments_month(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream the payments of ``source_dir`` into a monthly payments table until
    no file is left, and return the table."""
    from .streaming import upserts
    out_root = out_root or run_dir(spark, "stream_payments_month")
    folder, glob = _stream_source(spark, source_dir, "payments")
    q = upserts.stream_payments_month(spark, folder, out_root, file_glob=glob)
    q.awaitTermination()
    return upserts.read_payments_month(spark, out_root)


# compliance views -----------------------------------------------------------

def sector_payment_compliance(spark: SparkSession, source_dir: str, period: int | None = None) -> DataFrame:
    """Tax payable against tax paid per sector and period."""
    from .operators import compliance
    return compliance.sector_payment_compliance(_tables(spark, source_dir).company_vs_sector, period)


def payment_channel_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments and net amount per channel and period."""
    from .operators import compliance
    return compliance.payment_channel_mix(_tables(spark, source_dir).payments)


def rectification_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of revenue and tax due brought by rectified returns, per period."""
    from .operators import compliance
    return compliance.rectification_impact(_tables(spark, source_dir).lines)


def late_filing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Original returns filed after the month following their period, per period."""
    from .operators import compliance
    return compliance.late_filing_report(_tables(spark, source_dir).lines)
