"""Reconciliation of tax payable with tax paid, and payment rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, UNKNOWN_PAYER, Thresholds
from ..plans.company_vs_sector import gap_columns

RECONCILE_COLUMNS = ["company_id", "company_name", "sector", "tax_payable", "paid", "gap", "gap_pct"]


def payments_with_names(pm: DataFrame, cvs: DataFrame, period: int) -> DataFrame:
    """Payment totals of ``period`` with every distinct name the company has there."""
    names = (cvs.where(F.col("period") == period)
                .select("company_id", "company_name").distinct())
    paid = pm.where(F.col("period") == period).select("company_id", "paid", "n_payments")
    return (paid.join(names, "company_id", "left")
                .select("company_id",
                        F.coalesce(F.col("company_name"), F.lit(UNKNOWN_PAYER)).alias("company_name"),
                        "paid", "n_payments"))


def reconcile_payments(cm: DataFrame, pm: DataFrame, period: int,
                       t: Thresholds = DEFAULT) -> DataFrame:
    """Every company-month of ``period`` with paid, gap and gap percentage."""
    rows = cm.where(F.col("period") == period)
    paid = pm.where(F.col("period") == period).select("company_id", "paid")
    joined = (rows.join(paid, "company_id", "left")
                  .withColumn("paid", F.coalesce(F.col("paid"), F.lit(0).cast("decimal(18,2)"))))
    return gap_columns(joined, t).select(*RECONCILE_COLUMNS)


def significant_divergences(rec: DataFrame, pct: float = 30.0, floor: float = 1000.0) -> DataFrame:
    """Reconciled rows with abs(gap_pct) > pct and tax_payable > floor (both strict)."""
    return rec.where((F.abs(F.col("gap_pct")) > pct) & (F.col("tax_payable") > floor))


def divergence_summary(sig: DataFrame) -> DataFrame:
    """Number of significant divergences and their signed total gap."""
    return (sig.agg(F.count(F.lit(1)).alias("n_divergences"),
                    F.coalesce(F.sum("gap"), F.lit(0)).cast("decimal(18,2)").alias("total_gap"))
               .withColumn("total_gap_millions", F.col("total_gap").cast("double") / 1_000_000))


def top_divergences(sig: DataFrame, k: int = 15) -> DataFrame:
    """The k significant divergences with the largest signed gap."""
    return sig.orderBy(F.desc_nulls_last("gap"), "company_id").limit(k)


def top_flagged_divergences(cvs: DataFrame, period: int, k: int = 20) -> DataFrame:
    """Flagged companies of ``period`` by unpaid difference, with the flagged count."""
    flagged = cvs.where((F.col("period") == period) & (F.col("divergence_flag") == 1))
    n = flagged.select(F.count(F.lit(1))).scalar()
    top = (flagged.withColumn("difference", (F.col("tax_payable") - F.col("paid")).cast("decimal(18,2)"))
                  .orderBy(F.desc_nulls_last("difference"), "company_id").limit(k))
    return top.select("company_id", "company_name", "sector", "tax_payable", "paid", "difference",
                      n.alias("n_flagged"))


def payment_kpis(pm: DataFrame, period: int) -> DataFrame:
    """Total paid, payments, paying companies and average payment of ``period``."""
    k = pm.where(F.col("period") == period).agg(
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(18,2)").alias("total_paid"),
        F.coalesce(F.sum("n_payments"), F.lit(0)).cast("bigint").alias("n_payments"),
        F.count_distinct(F.when(F.col("paid") > 0, F.col("company_id"))).alias("n_payers"))
    avg = F.when(F.col("n_payments") > 0,
                 F.col("total_paid").cast("double") / F.col("n_payments")).otherwise(0.0)
    return k.withColumn("avg_payment", avg)


def payment_series(pm: DataFrame) -> DataFrame:
    """Total paid and payments per period, ascending."""
    return (pm.groupBy("period").agg(
                F.sum("paid").cast("decimal(18,2)").alias("total_paid"),
                F.sum("n_payments").cast("bigint").alias("n_payments"))
              .select("period", "total_paid",
                      (F.col("total_paid").cast("double") / 1_000_000).alias("total_paid_millions"),
                      "n_payments")
              .orderBy("period"))


def top_payers_by_amount(pn: DataFrame, k: int = 10) -> DataFrame:
    """The k named payment rows with the largest paid."""
    return (pn.orderBy(F.desc_nulls_last("paid"), "company_id", "company_name").limit(k)
              .select("company_id", "company_name", "paid",
                      (F.col("paid").cast("double") / 1_000_000).alias("paid_millions"),
                      "n_payments"))


def top_payers_by_count(pn: DataFrame, k: int = 10) -> DataFrame:
    """The k named payment rows with the most payments."""
    return (pn.orderBy(F.desc_nulls_last("n_payments"), "company_id", "company_name").limit(k)
              .select("company_id", "company_name", "n_payments", "paid"))


# DuckDB statements of the jobs with their default arguments, over the views
# of ``plans.tables.with_views``; tests compare them with the Spark jobs.
def _sql(select: str) -> str:
    from ..plans.tables import with_views
    return with_views(select)


_LATEST_PM = "(SELECT max(period) FROM payments_month)"
_LATEST_CM = "(SELECT max(period) FROM company_month)"

_NAMED = f"""
SELECT p.company_id, coalesce(n.company_name, 'Não identificado') AS company_name, p.paid, p.n_payments
FROM (SELECT * FROM payments_month WHERE period = {_LATEST_PM}) p
LEFT JOIN (SELECT DISTINCT company_id, company_name FROM company_vs_sector
           WHERE period = {_LATEST_PM}) n USING (company_id)"""
_RECONCILED = f"""
SELECT company_id, company_name, sector, tax_payable, paid, gap,
       CASE WHEN tax_payable > 0 THEN CAST(gap AS DOUBLE) / CAST(tax_payable AS DOUBLE) * 100
            ELSE 0.0 END AS gap_pct
FROM (SELECT c.company_id, c.company_name, c.sector, c.tax_payable, coalesce(p.paid, 0) AS paid,
             CAST(c.tax_payable - coalesce(p.paid, 0) AS DECIMAL(18,2)) AS gap
      FROM (SELECT * FROM company_month WHERE period = {_LATEST_CM}) c
      LEFT JOIN (SELECT * FROM payments_month WHERE period = {_LATEST_CM}) p USING (company_id))"""
_SIGNIFICANT = f"SELECT * FROM ({_RECONCILED}) WHERE abs(gap_pct) > 30 AND tax_payable > 1000"

PAYMENTS_WITH_NAMES_SQL = _sql(_NAMED)
RECONCILE_PAYMENTS_SQL = _sql(_RECONCILED)
SIGNIFICANT_DIVERGENCES_SQL = _sql(_SIGNIFICANT)
DIVERGENCE_SUMMARY_SQL = _sql(f"""
SELECT count(*) AS n_divergences, CAST(coalesce(sum(gap), 0) AS DECIMAL(18,2)) AS total_gap,
       CAST(coalesce(sum(gap), 0) AS DOUBLE) / 1000000 AS total_gap_millions
FROM ({_SIGNIFICANT})""")
TOP_DIVERGENCES_SQL = _sql(f"SELECT * FROM ({_SIGNIFICANT}) ORDER BY gap DESC NULLS LAST, company_id LIMIT 15")
TOP_FLAGGED_DIVERGENCES_SQL = _sql(f"""
SELECT company_id, company_name, sector, tax_payable, paid,
       CAST(tax_payable - paid AS DECIMAL(18,2)) AS difference,
       (SELECT count(*) FROM company_vs_sector WHERE period = {_LATEST_CM} AND divergence_flag = 1)
         AS n_flagged
FROM company_vs_sector WHERE period = {_LATEST_CM} AND divergence_flag = 1
ORDER BY difference DESC NULLS LAST, company_id LIMIT 20""")
PAYMENT_KPIS_SQL = _sql(f"""
SELECT total_paid, n_payments, n_payers,
       CASE WHEN n_payments > 0 THEN CAST(total_paid AS DOUBLE) / n_payments ELSE 0.0 END AS avg_payment
FROM (SELECT CAST(coalesce(sum(paid), 0) AS DECIMAL(18,2)) AS total_paid,
             CAST(coalesce(sum(n_payments), 0) AS BIGINT) AS n_payments,
             count(DISTINCT company_id) FILTER (WHERE paid > 0) AS n_payers
      FROM payments_month WHERE period = {_LATEST_PM})""")
PAYMENT_SERIES_SQL = _sql("""
SELECT period, CAST(sum(paid) AS DECIMAL(18,2)) AS total_paid,
       CAST(sum(paid) AS DOUBLE) / 1000000 AS total_paid_millions, CAST(sum(n_payments) AS BIGINT) AS n_payments
FROM payments_month GROUP BY period ORDER BY period""")
TOP_PAYERS_BY_AMOUNT_SQL = _sql(f"""
SELECT company_id, company_name, paid, CAST(paid AS DOUBLE) / 1000000 AS paid_millions, n_payments
FROM ({_NAMED}) ORDER BY paid DESC NULLS LAST, company_id, company_name LIMIT 10""")
TOP_PAYERS_BY_COUNT_SQL = _sql(f"""
SELECT company_id, company_name, n_payments, paid
FROM ({_NAMED}) ORDER BY n_payments DESC NULLS LAST, company_id, company_name LIMIT 10""")
