"""Eight-month summaries of sectors and companies up to a chosen (as-of) period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Thresholds
from ..functions.bands import volatility_class
from ..functions.keys import index_of, month_index

SECTOR_EVOLUTION_COLUMNS = ["sector", "sector_name", "n_periods", "rate_mean_8m", "temporal_cv",
                            "volatility", "change_pct", "trend", "revenue_8m"]

COMPANY_EVOLUTION_COLUMNS = ["company_id", "company_name", "sector", "main_size", "months_filed",
                             "months_missing", "rate_mean_8m", "cv_8m", "volatility", "revenue_8m"]


def in_window(df: DataFrame, as_of: int, months: int) -> DataFrame:
    """Rows of the ``months`` calendar months ending at ``as_of``.

    Written on the period column itself so that the range prunes period
    partitions of a written table.
    """
    lo = index_of(as_of) - months + 1
    first = (lo // 12) * 100 + lo % 12 + 1
    return df.where(F.col("period").between(first, as_of)).where(
        month_index("period") >= lo)


def variation(values: str, min_values: int) -> F.Column:
    """Sample stddev / mean of the non-null values; null with too few or a zero mean."""
    mean = F.avg(values)
    return F.when((F.count(values) >= min_values) & (mean != 0),
                  F.stddev_samp(values) / mean)


def trend_label(change: F.Column, t: Thresholds = DEFAULT) -> F.Column:
    return (F.when(change.isNull(), F.lit(None).cast("string"))
            .when(change > t.trend_pct, "CRESCENTE")
            .when(change < -t.trend_pct, "DECRESCENTE")
            .otherwise("ESTAVEL"))


def build_sector_evolution(sb: DataFrame, as_of: int, t: Thresholds = DEFAULT,
                           volatility_cuts: tuple[float, float] | None = None) -> DataFrame:
    """One row per sector with a benchmark in the window ending at ``as_of``.

    ``volatility_cuts`` replaces the (low, high) cut-offs of the class.
    """
    low, high = volatility_cuts or (t.volatility_low, t.volatility_high)
    w = in_window(sb, as_of, t.window_months)
    first = F.min_by("rate_median", "period")
    last = F.max_by("rate_median", "period")
    agg = w.groupBy("sector").agg(
        F.max("sector_name").alias("sector_name"),
        F.count(F.lit(1)).alias("n_periods"),
        F.avg("rate_median").alias("rate_mean_8m"),
        variation("rate_median", t.min_window_rates).alias("temporal_cv"),
        F.when(F.count(F.lit(1)) >= 2,
               F.when(first > 0, (last - first) / first * 100).otherwise(0.0)).alias("change_pct"),
        F.sum("total_revenue").cast("decimal(18,2)").alias("revenue_8m"))
    return (agg.withColumn("volatility", volatility_class("temporal_cv", t, low, high))
               .withColumn("trend", trend_label(F.col("change_pct"), t))
               .select(*SECTOR_EVOLUTION_COLUMNS))


def build_company_evolution(cm: DataFrame, taxpayers: DataFrame, as_of: int,
                            t: Thresholds = DEFAULT) -> DataFrame:
    """One row per company with a company-month in the window ending at ``as_of``.

    Every aggregate keeps a fixed-size buffer per company (the size mode holds
    at most the four size classes), so a company with many rows costs no more
    memory than one with few.
    """
    w = in_window(cm, as_of, t.window_months)
    filed = F.count_if(F.coalesce(F.col("non_filer"), F.lit(0)) != 1)
    agg = w.groupBy("company_id").agg(
        filed.alias("months_filed"),
        F.avg("rate").alias("rate_mean_8m"),
        variation("rate", t.min_window_rates).alias("cv_8m"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue_8m"),
        F.mode("size", True).alias("main_size"))
    agg = (agg.withColumn("months_missing", F.lit(t.window_months) - F.col("months_filed"))
              .withColumn("volatility", volatility_class("cv_8m", t)))
    names = taxpayers.select("company_id", "company_name", "sector")
    return agg.join(names, "company_id", "left").select(*COMPANY_EVOLUTION_COLUMNS)


def sector_evolution_sql(as_of: str = "(SELECT max(period) FROM sector_benchmark)",
                         low: float = 0.2, high: float = 0.5) -> str:
    """DuckDB statement of the sector evolution over the view sector_benchmark."""
    return f"""
SELECT sector, sector_name, n_periods, rate_mean_8m, temporal_cv,
       CASE WHEN temporal_cv IS NULL THEN NULL WHEN temporal_cv > {high} THEN 'ALTA'
            WHEN temporal_cv >= {low} THEN 'MEDIA' ELSE 'BAIXA' END AS volatility,
       change_pct,
       CASE WHEN change_pct IS NULL THEN NULL WHEN change_pct > 5 THEN 'CRESCENTE'
            WHEN change_pct < -5 THEN 'DECRESCENTE' ELSE 'ESTAVEL' END AS trend,
       revenue_8m
FROM (
  SELECT sector, max(sector_name) AS sector_name, count(*) AS n_periods,
         avg(rate_median) AS rate_mean_8m,
         CASE WHEN count(rate_median) >= 3 AND avg(rate_median) <> 0
              THEN stddev_samp(rate_median) / avg(rate_median) END AS temporal_cv,
         CASE WHEN count(*) >= 2 THEN
           CASE WHEN arg_min(rate_median, period) > 0
                THEN (arg_max(rate_median, period) - arg_min(rate_median, period))
                     / arg_min(rate_median, period) * 100 ELSE 0.0 END END AS change_pct,
         CAST(sum(total_revenue) AS DECIMAL(18,2)) AS revenue_8m
  FROM sector_benchmark
  WHERE (period // 100) * 12 + period % 100 - 1 BETWEEN
        ({as_of} // 100) * 12 + {as_of} % 100 - 8 AND ({as_of} // 100) * 12 + {as_of} % 100 - 1
  GROUP BY sector
) g
"""


SECTOR_EVOLUTION_SQL = sector_evolution_sql()

COMPANY_EVOLUTION_SQL = """
WITH w AS (
  SELECT * FROM company_month
  WHERE (period // 100) * 12 + period % 100 - 1 >
        ((SELECT max(period) FROM company_month) // 100) * 12
          + (SELECT max(period) FROM company_month) % 100 - 9
),
modal AS (
  SELECT company_id, size FROM (SELECT company_id, size, count(*) AS n FROM w
                                WHERE size IS NOT NULL GROUP BY company_id, size)
  QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY n DESC, size) = 1
),
g AS (
  SELECT company_id,
         count(*) FILTER (WHERE coalesce(non_filer, 0) <> 1) AS months_filed,
         avg(rate) AS rate_mean_8m,
         CASE WHEN count(rate) >= 3 AND avg(rate) <> 0 THEN stddev_samp(rate) / avg(rate) END AS cv_8m,
         CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue_8m
  FROM w GROUP BY company_id
)
SELECT g.company_id, t.company_name, t.sector, m.size AS main_size, g.months_filed,
       8 - g.months_filed AS months_missing, g.rate_mean_8m, g.cv_8m,
       CASE WHEN g.cv_8m IS NULL THEN NULL WHEN g.cv_8m > 0.5 THEN 'ALTA'
            WHEN g.cv_8m >= 0.2 THEN 'MEDIA' ELSE 'BAIXA' END AS volatility,
       g.revenue_8m
FROM g LEFT JOIN modal m USING (company_id) LEFT JOIN current_taxpayers t USING (company_id)
"""
