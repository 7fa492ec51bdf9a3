"""Open tax debt per company over its whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import month_index

MONEY = "decimal(18,2)"


def tax_arrears(cm: DataFrame, pm: DataFrame, taxpayers: DataFrame, period: int) -> DataFrame:
    """Companies with months up to ``period`` whose tax payable is not fully paid.

    Consecutive open months share the difference between their month index and
    their rank among the company's open months, so each run is one group.  A
    company has at most one row per month in any window.
    """
    due = F.col("tax_payable") - F.coalesce("paid", F.lit(0))
    rank = F.row_number().over(Window.partitionBy("company_id").orderBy("period"))
    runs = (cm.where(F.col("period") <= period).select("period", "company_id", "tax_payable")
            .join(pm.select("period", "company_id", "paid"), ["period", "company_id"], "left")
            .where(due > 0).select("period", "company_id", due.alias("due"))
            .withColumn("run", month_index("period") - rank)
            .groupBy("company_id", "run").agg(F.sum("due").alias("due"), F.count("*").alias("months"), F.min("period").alias("since")))
    debts = runs.groupBy("company_id").agg(
        F.sum("due").cast(MONEY).alias("open_tax"), F.sum("months").alias("months_open"),
        F.min("since").alias("oldest_open"), F.max("months").alias("longest_run"))
    return (debts.join(taxpayers.select("company_id", "company_name", "sector"), "company_id", "left")
            .select("company_id", "company_name", "sector", "open_tax", "months_open", "oldest_open", "longest_run"))


# DuckDB statement of the same rows, over the views of ``plans.tables.with_views``.  It
# finds runs by counting the months since the last one that is not open.
TAX_ARREARS = """
SELECT company_id, max(company_name) AS company_name, max(t.sector) AS sector,
       CAST(sum(due) AS DECIMAL(18,2)) AS open_tax, count(*) AS months_open, min(period) AS oldest_open,
       max(month - before) AS longest_run
FROM (
  SELECT o.*, (SELECT max(m.month) FROM months m WHERE m.month < o.month
               AND NOT EXISTS (SELECT 1 FROM unpaid u WHERE u.company_id = o.company_id AND u.month = m.month)) AS before
  FROM unpaid o
) r LEFT JOIN current_taxpayers t USING (company_id)
GROUP BY company_id
"""

UNPAID = """
unpaid AS (
  SELECT c.company_id, c.period, c.period // 100 * 12 + c.period % 100 AS month, c.tax_payable - coalesce(p.paid, 0) AS due
  FROM company_month c LEFT JOIN payments_month p USING (period, company_id)
  WHERE c.tax_payable > coalesce(p.paid, 0)
), months AS (SELECT unnest(range(2000 * 12, 2100 * 12)) AS month)
"""


def _sql() -> str:
    from ..plans.tables import with_views
    return with_views("").rstrip() + ",\n" + UNPAID + TAX_ARREARS


TAX_ARREARS_SQL = _sql()
