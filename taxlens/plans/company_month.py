"""Monthly company table: the latest return per company and period.

Lines are first summed per return (``decl_id``) with partial aggregation, so
a return with very many lines leaves each map task as one row; only then is
the latest return of each (company, period) picked, over a handful of
returns per key.  Rectifications (higher ``version``) therefore replace the
original, and a late original simply adds its period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Thresholds

MONEY = "decimal(18,2)"
FIGURES = ["revenue", "tax_due", "tax_payable"]

COLUMNS = ["period", "company_id", "company_name", "sector", "sector_name", "size",
           "revenue", "tax_due", "tax_payable", "rate", "non_filer"]


def size_class(revenue: F.Column, t: Thresholds = DEFAULT) -> F.Column:
    """MICRO / PEQUENO / MEDIO / GRANDE of a period's revenue; null stays null."""
    a, b, c = t.size_cuts
    return (F.when(revenue.isNull(), F.lit(None).cast("string"))
            .when(revenue < F.lit(a), "MICRO")
            .when(revenue < F.lit(b), "PEQUENO")
            .when(revenue < F.lit(c), "MEDIO")
            .otherwise("GRANDE"))


def return_totals(lines: DataFrame) -> DataFrame:
    """One row per (company_id, period, decl_id): sums and the return's rank key.

    Every buffer is fixed-width (maxima, decimal sums, a count), so Spark runs
    a hash aggregate with a map-side partial step.
    """
    return lines.groupBy("company_id", "period", "decl_id").agg(
        F.max("version").alias("version"),
        F.max("filed_at").alias("filed_at"),
        *[F.sum(c).alias(c) for c in FIGURES],
        F.max("non_filer").alias("non_filer"),
        F.count(F.lit(1)).alias("n_lines"))


def latest_returns(lines: DataFrame, paid: DataFrame | None = None) -> DataFrame:
    """Per (company_id, period), the totals of the latest return: highest
    version, then latest filed_at, then highest decl_id.  With ``paid``, monthly
    payments, also what the company paid for that month.

    The return totals (a handful of rows per company and month, whatever the
    number of lines) are hash-partitioned by company alone, which serves this
    aggregation, the join with the registry and the per-company windows
    downstream without another shuffle of company months.
    """
    totals, extra = return_totals(lines), []
    order = F.struct("version", "filed_at", "decl_id")
    if paid is not None:
        # Payments travel with the returns, so no company month is shuffled again to meet them.
        totals = totals.withColumn("_filed", F.lit(True)).unionByName(
            paid.select("company_id", "period", "paid"), allowMissingColumns=True)
        order, extra = F.when(F.col("_filed"), order), [F.max("paid").alias("paid")]
    best = totals.repartition("company_id").groupBy("company_id", "period").agg(
        F.max_by(F.struct("decl_id", *FIGURES, "non_filer", "n_lines"), order).alias("_r"), *extra)
    return best.where(F.col("_r").isNotNull()).select("company_id", "period", "_r.*", *(["paid"] if extra else []))


def latest_return_lines(lines: DataFrame) -> DataFrame:
    """The lines that belong to the latest return of their company and period."""
    chosen = latest_returns(lines).select("company_id", "period", "decl_id")
    return lines.join(chosen, ["company_id", "period", "decl_id"], "left_semi")


def build_company_month(lines: DataFrame, taxpayers: DataFrame,
                        t: Thresholds = DEFAULT) -> DataFrame:
    """One row per (period, company_id) with a return.

    ``lines`` are clean, distinct declaration lines; ``taxpayers`` the current
    taxpayer table.  Money sums are null when every line is null.
    """
    return _with_registry(latest_returns(lines), taxpayers, t).select(*COLUMNS)


def build_company_figures(lines: DataFrame, taxpayers: DataFrame, payments_month: DataFrame,
                          t: Thresholds = DEFAULT) -> DataFrame:
    """The company months with all that their comparison and alerts need of one company.

    Adds ``paid`` (null without a payment), ``cv_8m`` and ``n_lines``, the lines
    of the return.  Everything is found while the rows lie together by company.
    """
    from .alerts import window_variation
    cm = _with_registry(latest_returns(lines, payments_month), taxpayers, t)
    return cm.select(*COLUMNS, "paid", window_variation(t).alias("cv_8m"), "n_lines")


def _with_registry(latest: DataFrame, taxpayers: DataFrame, t: Thresholds) -> DataFrame:
    revenue = F.col("revenue")
    rate = F.when(revenue > 0, F.col("tax_due").cast("double") / revenue.cast("double"))
    cm = latest.withColumns({c: F.col(c).cast(MONEY) for c in FIGURES} | {"non_filer": F.col("non_filer").cast("int")})
    cm = cm.withColumn("rate", rate).withColumn("size", size_class(F.col("revenue"), t))
    names = taxpayers.select("company_id", "company_name", "sector", "sector_name")
    return cm.join(names, "company_id", "left")


# DuckDB statement of the same table, over the views clean_lines (ingested
# declaration lines) and current_taxpayers; a test compares the two.
LATEST_LINES_SQL = """
SELECT * EXCLUDE (rv, rf) FROM (
  SELECT l.*, max(version) OVER (PARTITION BY company_id, period, decl_id) AS rv,
         max(filed_at) OVER (PARTITION BY company_id, period, decl_id) AS rf
  FROM clean_lines l
) x
QUALIFY decl_id = arg_max(decl_id, struct_pack(v := rv, f := rf, d := decl_id))
                  OVER (PARTITION BY company_id, period)
"""

COMPANY_MONTH_SQL = """
SELECT r.period, r.company_id, t.company_name, t.sector, t.sector_name,
       CASE WHEN r.revenue IS NULL THEN NULL
            WHEN r.revenue < 150000 THEN 'MICRO'
            WHEN r.revenue < 350000 THEN 'PEQUENO'
            WHEN r.revenue < 650000 THEN 'MEDIO'
            ELSE 'GRANDE' END AS size,
       r.revenue, r.tax_due, r.tax_payable,
       CASE WHEN r.revenue > 0 THEN CAST(r.tax_due AS DOUBLE) / CAST(r.revenue AS DOUBLE) END AS rate,
       r.non_filer
FROM (
  SELECT company_id, period,
         CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
         CAST(sum(tax_due) AS DECIMAL(18,2)) AS tax_due,
         CAST(sum(tax_payable) AS DECIMAL(18,2)) AS tax_payable,
         CAST(max(non_filer) AS INTEGER) AS non_filer
  FROM latest_lines
  GROUP BY company_id, period
) r
LEFT JOIN current_taxpayers t USING (company_id)
"""
