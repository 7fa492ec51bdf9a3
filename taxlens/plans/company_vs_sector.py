"""Each company-month against its sector benchmark and its payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Thresholds
from ..functions.bands import status_band

COLUMNS = ["period", "company_id", "company_name", "sector", "sector_name", "size",
           "revenue", "tax_due", "tax_payable", "paid", "rate", "sector_median",
           "sector_p25", "sector_p75", "rate_index", "status", "gap", "gap_pct",
           "divergence_flag", "non_filer"]


def gap_columns(df: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Adds gap = tax_payable - paid, gap_pct and the divergence flag."""
    payable = F.col("tax_payable")
    gap = (payable - F.col("paid")).cast("decimal(18,2)")
    pct = F.when(payable > 0, F.col("gap").cast("double") / payable.cast("double") * 100).otherwise(0.0)
    flag = F.when((F.abs(F.col("gap_pct")) > t.divergence_pct) & (payable > t.divergence_floor), 1).otherwise(0)
    return (df.withColumn("gap", gap).withColumn("gap_pct", pct)
              .withColumn("divergence_flag", flag.cast("int")))


def build_company_vs_sector(cm: DataFrame, sb: DataFrame, pm: DataFrame,
                            t: Thresholds = DEFAULT) -> DataFrame:
    """One row per company-month.  Payments join on the company-month key."""
    paid = pm.select("period", "company_id", "paid")
    return compare(cm.join(paid, ["period", "company_id"], "left"), sb, t).select(*COLUMNS)


def compare(cm: DataFrame, sb: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Company months that carry what was ``paid``, with their comparison; other columns stay.

    The benchmark holds one row per sector-month, however many companies there
    are, so it is broadcast and the company months stay where they are.
    """
    bench = sb.select("period", "sector",
                      F.col("rate_median").alias("sector_median"),
                      F.col("rate_p25").alias("sector_p25"),
                      F.col("rate_p75").alias("sector_p75"))
    out = (cm.join(F.broadcast(bench), ["period", "sector"], "left")
             .withColumn("paid", F.coalesce(F.col("paid"), F.lit(0).cast("decimal(18,2)")))
             .withColumn("rate_index", F.when(
                 F.col("rate").isNotNull() & (F.col("sector_median") > 0),
                 F.col("rate") / F.col("sector_median")))
             .withColumn("status", status_band("rate_index", t)))
    return gap_columns(out, t)


# DuckDB statement of the same table over company_month, sector_benchmark and
# payments_month.
COMPANY_VS_SECTOR_SQL = """
SELECT period, company_id, company_name, sector, sector_name, size, revenue, tax_due,
       tax_payable, paid, rate, sector_median, sector_p25, sector_p75, rate_index, status,
       gap, gap_pct,
       CASE WHEN abs(gap_pct) > 30 AND tax_payable > 1000 THEN 1 ELSE 0 END AS divergence_flag,
       non_filer
FROM (
  SELECT *, CASE WHEN tax_payable > 0 THEN CAST(gap AS DOUBLE) / CAST(tax_payable AS DOUBLE) * 100
                 ELSE 0.0 END AS gap_pct
  FROM (
    SELECT c.period, c.company_id, c.company_name, c.sector, c.sector_name, c.size,
           c.revenue, c.tax_due, c.tax_payable, coalesce(p.paid, 0) AS paid, c.rate,
           b.rate_median AS sector_median, b.rate_p25 AS sector_p25, b.rate_p75 AS sector_p75,
           CASE WHEN c.rate IS NOT NULL AND b.rate_median > 0 THEN c.rate / b.rate_median END AS rate_index,
           CASE WHEN rate_index IS NULL THEN NULL
                WHEN rate_index < 0.5 THEN 'MUITO_ABAIXO'
                WHEN rate_index < 0.8 THEN 'ABAIXO'
                WHEN rate_index <= 1.2 THEN 'NORMAL'
                WHEN rate_index <= 1.5 THEN 'ACIMA'
                ELSE 'MUITO_ACIMA' END AS status,
           CAST(c.tax_payable - coalesce(p.paid, 0) AS DECIMAL(18,2)) AS gap,
           c.non_filer
    FROM company_month c
    LEFT JOIN sector_benchmark b ON b.period = c.period AND b.sector = c.sector
    LEFT JOIN payments_month p ON p.period = c.period AND p.company_id = c.company_id
  ) j
) k
"""
