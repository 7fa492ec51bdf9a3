"""Sector-months whose median rate or internal dispersion stands out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Thresholds
from ..functions.bands import deviation_severity

COLUMNS = ["period", "sector", "sector_name", "anomaly_type", "severity", "relevance",
           "z_score", "n_companies"]


def build_sector_anomalies(sb: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """One row per benchmark row that matches an anomaly rule.

    The z-score compares a sector's median rate with all sectors of the same
    period; the period window holds one row per sector, a bounded group.
    """
    per_period = Window.partitionBy("period")
    m = F.avg("rate_median").over(per_period)
    s = F.stddev_samp("rate_median").over(per_period)
    top = F.max("total_revenue").over(per_period)
    z = F.coalesce(F.when(s != 0, (F.col("rate_median") - m) / s), F.lit(0.0))
    df = sb.select("period", "sector", "sector_name", "n_companies", "rate_cv", "total_revenue",
                   z.alias("z_score"), top.alias("_top"))
    kind = (F.when(F.col("z_score") < -t.anomaly_z, "LOW_RATE")
             .when(F.col("z_score") > t.anomaly_z, "HIGH_RATE")
             .when(F.col("rate_cv") > t.anomaly_cv, "HIGH_DISPERSION"))
    share = F.when(F.col("_top") > 0,
                   F.col("total_revenue").cast("double") / F.col("_top").cast("double")).otherwise(0.0)
    relevance = 60 * F.least(F.abs("z_score") / 3, F.lit(1.0)) + 40 * F.coalesce(share, F.lit(0.0))
    return (df.withColumn("anomaly_type", kind)
              .where(F.col("anomaly_type").isNotNull())
              .withColumn("severity", deviation_severity("z_score"))
              .withColumn("relevance", relevance)
              .select(*COLUMNS))


# DuckDB statement of the same table over the view sector_benchmark.
SECTOR_ANOMALIES_SQL = """
SELECT period, sector, sector_name, anomaly_type,
       CASE WHEN abs(z_score) > 2 THEN 'ALTA' WHEN abs(z_score) > 1 THEN 'MEDIA' ELSE 'BAIXA' END AS severity,
       60 * least(abs(z_score) / 3, 1.0)
         + 40 * coalesce(CASE WHEN top > 0 THEN CAST(total_revenue AS DOUBLE) / CAST(top AS DOUBLE)
                              ELSE 0.0 END, 0.0) AS relevance,
       z_score, n_companies
FROM (
  SELECT *, CASE WHEN z_score < -2 THEN 'LOW_RATE' WHEN z_score > 2 THEN 'HIGH_RATE'
                 WHEN rate_cv > 0.3 THEN 'HIGH_DISPERSION' END AS anomaly_type
  FROM (
    SELECT period, sector, sector_name, n_companies, rate_cv, total_revenue,
           coalesce(CASE WHEN s <> 0 THEN (rate_median - m) / s END, 0.0) AS z_score, top
    FROM (
      SELECT *, avg(rate_median) OVER (PARTITION BY period) AS m,
             stddev_samp(rate_median) OVER (PARTITION BY period) AS s,
             max(total_revenue) OVER (PARTITION BY period) AS top
      FROM sector_benchmark
    ) a
  ) b
) c
WHERE anomaly_type IS NOT NULL
"""
