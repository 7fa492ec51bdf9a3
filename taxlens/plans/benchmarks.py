"""Monthly benchmarks of the effective rate per sector and per sector and size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Thresholds
from ..functions.stats import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("rate_p25", "rate_median", "rate_p75")

SECTOR_BENCHMARK_COLUMNS = [
    "period", "sector", "sector_name", "n_companies", "n_active", "n_relevant",
    "total_revenue", "rate_mean", "rate_median", "rate_p25", "rate_p75",
    "rate_stddev", "rate_cv"]

SIZE_BENCHMARK_COLUMNS = [
    "period", "sector", "size", "n_companies", "rate_mean", "rate_median",
    "rate_p25", "rate_p75", "rate_stddev"]


def _rate_stats(cm: DataFrame, keys: list[str], min_rates: int,
                ranked_quantiles: bool = False, hash_limit: int = DEFAULT.quantile_hash_limit) -> DataFrame:
    """Counts, mean and sample stddev per group, plus exact quartiles.

    By default the quartiles are Spark's exact ``percentile`` in the same
    aggregate: one pass, but each group's distinct rates meet in one task.
    With ``ranked_quantiles`` they come from ``exact_quantiles``, which never
    holds a group in one task; that suits company-month tables read back
    from storage, whose plans stay short.
    """
    quartiles = [] if ranked_quantiles else [
        F.percentile("rate", list(QUARTILES)).alias("_q")]
    moments = cm.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.count("rate").alias("_n_rates"),
        F.count_if(F.col("revenue") > 0).alias("n_active"),
        F.count_if((F.col("revenue") > 0) & (F.col("tax_due") > 0)).alias("n_relevant"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("total_revenue"),
        F.avg("rate").alias("rate_mean"),
        F.stddev_samp("rate").alias("rate_stddev"),
        *quartiles)
    moments = moments.where(F.col("_n_rates") >= min_rates)
    if not ranked_quantiles:
        return moments.select("*", *[F.col("_q")[i].alias(n) for i, n in enumerate(QUARTILE_NAMES)])
    ranked = exact_quantiles(cm.join(moments.select(*keys), keys, "left_semi"),
                             keys, "rate", QUARTILES, QUARTILE_NAMES, hash_limit=hash_limit)
    return moments.join(ranked, keys, "left")


def build_sector_benchmark(cm: DataFrame, sectors: DataFrame, t: Thresholds = DEFAULT,
                           ranked_quantiles: bool = False) -> DataFrame:
    """One row per (period, sector) with at least ``min_sector_rates`` rates."""
    base = cm.where(F.col("sector").isNotNull()).select(
        "period", "sector", "revenue", "tax_due", "rate")
    stats = _rate_stats(base, ["period", "sector"], t.min_sector_rates, ranked_quantiles,
                        t.quantile_hash_limit)
    stats = stats.withColumn(
        "rate_cv", F.when(F.col("rate_mean") != 0, F.col("rate_stddev") / F.col("rate_mean")))
    names = F.broadcast(sectors.select("sector", "sector_name"))
    return stats.join(names, "sector", "left").select(*SECTOR_BENCHMARK_COLUMNS)


def build_size_benchmark(cm: DataFrame, t: Thresholds = DEFAULT,
                         ranked_quantiles: bool = False) -> DataFrame:
    """One row per (period, sector, size) with at least ``min_size_rates`` rates."""
    base = cm.where(F.col("sector").isNotNull() & F.col("size").isNotNull()).select(
        "period", "sector", "size", "revenue", "tax_due", "rate")
    stats = _rate_stats(base, ["period", "sector", "size"], t.min_size_rates, ranked_quantiles,
                        t.quantile_hash_limit)
    return stats.select(*SIZE_BENCHMARK_COLUMNS)


# DuckDB statements of the same tables over the view company_month.
SECTOR_BENCHMARK_SQL = """
SELECT g.period, g.sector, s.sector_name, g.n_companies, g.n_active, g.n_relevant,
       g.total_revenue, g.rate_mean, g.rate_median, g.rate_p25, g.rate_p75, g.rate_stddev,
       CASE WHEN g.rate_mean <> 0 THEN g.rate_stddev / g.rate_mean END AS rate_cv
FROM (
  SELECT period, sector, count(*) AS n_companies,
         count(*) FILTER (WHERE revenue > 0) AS n_active,
         count(*) FILTER (WHERE revenue > 0 AND tax_due > 0) AS n_relevant,
         CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS total_revenue,
         avg(rate) AS rate_mean,
         quantile_cont(rate, 0.5) AS rate_median,
         quantile_cont(rate, 0.25) AS rate_p25,
         quantile_cont(rate, 0.75) AS rate_p75,
         stddev_samp(rate) AS rate_stddev
  FROM company_month WHERE sector IS NOT NULL
  GROUP BY period, sector
  HAVING count(rate) >= 5
) g LEFT JOIN sectors s USING (sector)
"""

SIZE_BENCHMARK_SQL = """
SELECT period, sector, size, count(*) AS n_companies, avg(rate) AS rate_mean,
       quantile_cont(rate, 0.5) AS rate_median,
       quantile_cont(rate, 0.25) AS rate_p25,
       quantile_cont(rate, 0.75) AS rate_p75,
       stddev_samp(rate) AS rate_stddev
FROM company_month WHERE sector IS NOT NULL AND size IS NOT NULL
GROUP BY period, sector, size
HAVING count(rate) >= 3
"""
