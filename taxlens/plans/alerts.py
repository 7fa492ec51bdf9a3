"""Audit-risk score of every company-month and one typed alert where a rule fires."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Thresholds
from ..functions.bands import alert_severity
from ..functions.keys import month_index

COLUMNS = ["period", "company_id", "alert_type", "company_name", "sector", "sector_name",
           "size", "severity", "risk_score", "cv_8m", "revenue", "rate", "sector_median"]


def window_variation(t: Thresholds = DEFAULT) -> F.Column:
    """cv_8m of a company-month over the window of months ending at it.

    A range frame on the month index, not a row frame, so that months without
    a return shorten the window instead of stretching it.  Partitions are
    single companies: at most one row per month each.
    """
    w = (Window.partitionBy("company_id").orderBy(month_index("period"))
         .rangeBetween(-(t.window_months - 1), 0))
    n = F.count("rate").over(w)
    mean = F.avg("rate").over(w)
    sd = F.stddev_samp("rate").over(w)
    return F.when((n >= t.min_window_rates) & (mean != 0), sd / mean)


def rolling_variation(cm: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """cv_8m of every company-month."""
    return cm.select("period", "company_id", window_variation(t).alias("cv_8m"))


def build_company_alerts(cvs: DataFrame, cm: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """One row per company-month with an alert type."""
    return alerts_of(cvs.join(rolling_variation(cm, t), ["period", "company_id"], "left"), t)


def alerts_of(scored: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """The alerts of compared company months that carry their ``cv_8m``."""
    # A null counts 0; ``least`` alone would skip it and give the full points.
    dev, vol = (F.when(x.isNull(), 0.0).otherwise(F.least(x, F.lit(1.0)))
                for x in (2 * F.abs(1 - F.col("rate_index")), 2 * F.col("cv_8m")))
    flag = F.coalesce(F.col("divergence_flag"), F.lit(0))
    score = 50 * dev + 20 * vol + 30 * flag
    kind = (F.when(F.col("divergence_flag") == 1, "PAYMENT_GAP")
             .when(F.col("status").isin("MUITO_ABAIXO", "ABAIXO"), "LOW_RATE")
             .when(F.col("status") == "MUITO_ACIMA", "HIGH_RATE")
             .when(F.col("cv_8m") > t.volatility_high, "HIGH_VOLATILITY"))
    return (scored.withColumn("alert_type", kind)
                  .where(F.col("alert_type").isNotNull())
                  .withColumn("risk_score", score.cast("double"))
                  .withColumn("severity", alert_severity("risk_score", t))
                  .select(*COLUMNS))


# DuckDB statement of the same table over company_vs_sector and company_month.
COMPANY_ALERTS_SQL = """
SELECT period, company_id, alert_type, company_name, sector, sector_name, size,
       CASE WHEN risk_score > 80 THEN 'CRITICO' WHEN risk_score >= 60 THEN 'ALTO'
            WHEN risk_score >= 40 THEN 'MEDIO' ELSE 'BAIXO' END AS severity,
       risk_score, cv_8m, revenue, rate, sector_median
FROM (
  SELECT v.*, r.cv_8m,
         50 * CASE WHEN v.rate_index IS NULL THEN 0.0 ELSE least(2 * abs(1 - v.rate_index), 1.0) END
           + 20 * CASE WHEN r.cv_8m IS NULL THEN 0.0 ELSE least(2 * r.cv_8m, 1.0) END
           + 30 * coalesce(v.divergence_flag, 0) AS risk_score,
         CASE WHEN v.divergence_flag = 1 THEN 'PAYMENT_GAP'
              WHEN v.status IN ('MUITO_ABAIXO', 'ABAIXO') THEN 'LOW_RATE'
              WHEN v.status = 'MUITO_ACIMA' THEN 'HIGH_RATE'
              WHEN r.cv_8m > 0.5 THEN 'HIGH_VOLATILITY' END AS alert_type
  FROM company_vs_sector v
  LEFT JOIN (
    SELECT period, company_id,
           CASE WHEN count(rate) OVER w >= 3 AND avg(rate) OVER w <> 0
                THEN stddev_samp(rate) OVER w / avg(rate) OVER w END AS cv_8m
    FROM (SELECT *, (period // 100) * 12 + period % 100 - 1 AS mi FROM company_month) c
    WINDOW w AS (PARTITION BY company_id ORDER BY mi RANGE BETWEEN 7 PRECEDING AND CURRENT ROW)
  ) r USING (period, company_id)
) s
WHERE alert_type IS NOT NULL
"""
