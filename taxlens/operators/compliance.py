"""Compliance views beyond single companies: sector payment compliance, the
mix of payment channels and the effect of rectified returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.company_month import return_totals


def sector_payment_compliance(cvs: DataFrame, period: int | None = None,
                              underpaid_share: float = 0.7) -> DataFrame:
    """Per (period, non-null sector): tax payable, tax paid, the paid share in
    percent, and the companies with tax payable that paid less than
    ``underpaid_share`` of it."""
    rows = cvs.where(F.col("sector").isNotNull())
    if period is not None:
        rows = rows.where(F.col("period") == period)
    owed = F.col("tax_payable") > 0
    g = rows.groupBy("period", "sector").agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.coalesce(F.sum(F.when(owed, F.col("tax_payable"))), F.lit(0)).cast("decimal(18,2)").alias("tax_payable"),
        F.coalesce(F.sum(F.when(owed, F.col("paid"))), F.lit(0)).cast("decimal(18,2)").alias("paid"),
        F.count_if(owed).alias("n_owing"),
        F.count_if(owed & (F.col("paid") < F.col("tax_payable") * underpaid_share)).alias("n_underpaying"))
    share = F.when(F.col("tax_payable") > 0,
                   F.col("paid").cast("double") / F.col("tax_payable").cast("double") * 100)
    return g.select("period", "sector", "n_companies", "n_owing", "tax_payable", "paid",
                    share.alias("paid_pct"), "n_underpaying")


def payment_channel_mix(payments: DataFrame) -> DataFrame:
    """Per (period, channel): positive payments, net amount and the channel's
    share of the period's net amount; a null channel is a group of its own.

    The share uses a window per period over its few channel rows.
    """
    g = payments.groupBy("period", "channel").agg(
        F.count_if(F.col("amount") > 0).alias("n_payments"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"))
    total = F.sum("amount").over(Window.partitionBy("period"))
    share = F.when(total != 0, F.col("amount").cast("double") / total.cast("double") * 100)
    return g.select("period", "channel", "n_payments", "amount", share.alias("amount_pct"))


def rectification_impact(lines: DataFrame) -> DataFrame:
    """Per period: company-months whose latest return is a rectification, and how
    much it changed revenue and tax due against the original it replaced.

    The original is the version-0 return with the latest filing time (then
    the highest decl_id).  Returns are summed with partial aggregation first,
    so the per company-month step sees only a handful of rows.
    """
    totals = return_totals(lines)
    rank = F.struct("version", "filed_at", "decl_id")
    orig = F.when(F.col("version") == 0, F.struct("filed_at", "decl_id"))
    per_key = totals.groupBy("company_id", "period").agg(
        F.max_by(F.struct("version", "revenue", "tax_due"), rank).alias("_latest"),
        F.max_by(F.struct("revenue", "tax_due"), orig).alias("_orig"),
        F.count_if(F.col("version") == 0).alias("_n_orig"))
    rect = per_key.where((F.col("_latest.version") > 0) & (F.col("_n_orig") > 0))
    return (rect.groupBy("period").agg(
                F.count(F.lit(1)).alias("n_rectified"),
                F.coalesce(F.sum(F.col("_latest.revenue") - F.col("_orig.revenue")), F.lit(0))
                 .cast("decimal(18,2)").alias("revenue_change"),
                F.coalesce(F.sum(F.col("_latest.tax_due") - F.col("_orig.tax_due")), F.lit(0))
                 .cast("decimal(18,2)").alias("tax_due_change"))
              .orderBy("period"))


def late_filings(lines: DataFrame) -> DataFrame:
    """Original returns (version 0) filed after the month following their period.

    The due date is the last day of the month after the period; the delay is
    the number of days from it to the filing date (UTC).  One row per late
    return, with its company, period, filing time and delay.
    """
    totals = return_totals(lines).where(F.col("version") == 0)
    start = F.make_date(F.floor(F.col("period") / 100).cast("int"), (F.col("period") % 100).cast("int"),
                        F.lit(1))
    due = F.date_sub(F.add_months(start, 2), 1)
    # The UTC calendar date of the filing, whatever the session time zone.
    filed_on = F.date_from_unix_date(F.floor(F.unix_micros("filed_at") / 86_400_000_000).cast("int"))
    delay = F.datediff(filed_on, due)
    return (totals.select("company_id", "period", "decl_id", "filed_at", due.alias("due_date"),
                          delay.alias("days_late"))
                  .where(F.col("days_late") > 0))


def late_filing_report(lines: DataFrame) -> DataFrame:
    """Per period: original returns, how many were filed late, and the mean and
    largest delay in days of the late ones."""
    totals = return_totals(lines).where(F.col("version") == 0).groupBy("period").agg(
        F.count(F.lit(1)).alias("n_returns"))
    late = late_filings(lines).groupBy("period").agg(
        F.count(F.lit(1)).alias("n_late"), F.avg("days_late").alias("mean_days_late"),
        F.max("days_late").alias("max_days_late"))
    return (totals.join(late, "period", "left")
                  .select("period", "n_returns", F.coalesce("n_late", F.lit(0)).alias("n_late"),
                          "mean_days_late", "max_days_late")
                  .orderBy("period"))


# DuckDB statements of the jobs with their default arguments, over the views
# of ``plans.tables.with_views``; tests compare them with the Spark jobs.
def _sql(select: str) -> str:
    from ..plans.tables import with_views
    return with_views(select)


SECTOR_PAYMENT_COMPLIANCE_SQL = _sql("""
SELECT period, sector, n_companies, n_owing, tax_payable, paid,
       CASE WHEN tax_payable > 0 THEN CAST(paid AS DOUBLE) / CAST(tax_payable AS DOUBLE) * 100 END AS paid_pct,
       n_underpaying
FROM (SELECT period, sector, count(*) AS n_companies,
             CAST(coalesce(sum(tax_payable) FILTER (WHERE tax_payable > 0), 0) AS DECIMAL(18,2)) AS tax_payable,
             CAST(coalesce(sum(paid) FILTER (WHERE tax_payable > 0), 0) AS DECIMAL(18,2)) AS paid,
             count(*) FILTER (WHERE tax_payable > 0) AS n_owing,
             count(*) FILTER (WHERE tax_payable > 0 AND paid < tax_payable * 0.7) AS n_underpaying
      FROM company_vs_sector WHERE sector IS NOT NULL GROUP BY period, sector)""")

PAYMENT_CHANNEL_MIX_SQL = _sql("""
SELECT period, channel, n_payments, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY period) <> 0
            THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY period) AS DOUBLE) * 100 END
         AS amount_pct
FROM (SELECT period, channel, count(*) FILTER (WHERE amount > 0) AS n_payments,
             CAST(sum(amount) AS DECIMAL(18,2)) AS amount
      FROM clean_payments GROUP BY period, channel)""")

RECTIFICATION_IMPACT_SQL = _sql("""
SELECT * FROM (WITH r AS (SELECT company_id, period, decl_id, max(version) AS version, max(filed_at) AS filed_at,
                  sum(revenue) AS revenue, sum(tax_due) AS tax_due
           FROM clean_lines GROUP BY company_id, period, decl_id),
k AS (SELECT company_id, period,
             arg_max(struct_pack(v := version, r := revenue, t := tax_due),
                     struct_pack(v := version, f := filed_at, d := decl_id)) AS latest,
             arg_max(struct_pack(r := revenue, t := tax_due), struct_pack(f := filed_at, d := decl_id))
               FILTER (WHERE version = 0) AS orig,
             count(*) FILTER (WHERE version = 0) AS n_orig
      FROM r GROUP BY company_id, period)
SELECT period, count(*) AS n_rectified,
       CAST(coalesce(sum(latest.r - orig.r), 0) AS DECIMAL(18,2)) AS revenue_change,
       CAST(coalesce(sum(latest.t - orig.t), 0) AS DECIMAL(18,2)) AS tax_due_change
FROM k WHERE latest.v > 0 AND n_orig > 0 GROUP BY period) ORDER BY period""")

LATE_FILING_REPORT_SQL = _sql("""
SELECT period, n_returns, coalesce(n_late, 0) AS n_late, mean_days_late, max_days_late FROM (
  SELECT r.period, count(*) AS n_returns,
         count(*) FILTER (WHERE d > 0) AS n_late,
         avg(d) FILTER (WHERE d > 0) AS mean_days_late,
         CAST(max(d) FILTER (WHERE d > 0) AS INTEGER) AS max_days_late
  FROM (SELECT period, CAST(date_diff('day',
                 CAST(make_date(CAST(period // 100 AS INTEGER), CAST(period % 100 AS INTEGER), 1)
                      + INTERVAL 2 MONTH - INTERVAL 1 DAY AS DATE),
                 CAST(max(filed_at) AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS d
        FROM clean_lines GROUP BY company_id, period, decl_id
        HAVING max(version) = 0) r
  GROUP BY r.period
) ORDER BY period""")
