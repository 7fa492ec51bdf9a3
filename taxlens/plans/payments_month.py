"""Monthly payment totals per company with a running total paid to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COLUMNS = ["period", "company_id", "paid", "n_payments", "paid_to_date"]


def build_payments_month(payments: DataFrame) -> DataFrame:
    """One row per (period, company_id) with a payment.

    ``payments`` are clean, distinct payments.  Reversals (negative amounts)
    are summed in, so ``paid`` may be 0 or negative; ``n_payments`` counts
    positive payments only.  The running total is a window per company over
    its periods, at most one row per month, so no group grows with the data
    beyond the length of the history.
    """
    monthly = payments.groupBy("period", "company_id").agg(
        F.sum("amount").cast("decimal(18,2)").alias("paid"),
        # Payments are distinct per payment_id, so a count is a distinct count.
        F.count_if(F.col("amount") > 0).alias("n_payments"))
    to_date = (Window.partitionBy("company_id").orderBy("period")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn(
        "paid_to_date", F.sum("paid").over(to_date).cast("decimal(18,2)")).select(*COLUMNS)


# DuckDB statement of the same table over the view clean_payments.
PAYMENTS_MONTH_SQL = """
SELECT period, company_id, paid, n_payments,
       CAST(sum(paid) OVER (PARTITION BY company_id ORDER BY period
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2))
         AS paid_to_date
FROM (
  SELECT period, company_id, CAST(sum(amount) AS DECIMAL(18,2)) AS paid,
         count(DISTINCT payment_id) FILTER (WHERE amount > 0) AS n_payments
  FROM clean_payments GROUP BY period, company_id
) m
"""
