"""Company volatility analyses over the eight-month company evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Thresholds
from ..functions.bands import dispersion_band
from .companies import typed_id


def company_evolution_lookup(ce: DataFrame, q: str | None = None) -> DataFrame:
    """All evolution rows, or the one of the company typed as ``q``."""
    if q is None:
        return ce
    return ce.where(F.col("company_id") == F.lit(typed_id(q)))


def most_volatile_companies(ce: DataFrame, k: int = 20) -> DataFrame:
    """The k ALTA companies with the largest cv_8m."""
    return (ce.where(F.col("volatility") == "ALTA")
              .orderBy(F.desc_nulls_last("cv_8m"), "company_id").limit(k)
              .select("company_id", "company_name", "sector", "main_size", "cv_8m",
                      "rate_mean_8m", "months_filed"))


def volatility_vs_revenue(ce: DataFrame) -> DataFrame:
    """cv_8m beside revenue in millions, for companies with positive revenue."""
    return (ce.where(F.col("revenue_8m") > 0)
              .select("company_id", "company_name", "sector",
                      (F.col("revenue_8m").cast("double") / 1_000_000).alias("revenue_millions"),
                      "cv_8m", "volatility", "months_filed"))


def volatility_kpis(ce: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Companies per class and the mean cv_8m with its dispersion band."""
    k = ce.agg(
        F.count_if(F.col("volatility") == "ALTA").alias("n_alta"),
        F.count_if(F.col("volatility") == "MEDIA").alias("n_media"),
        F.count_if(F.col("volatility") == "BAIXA").alias("n_baixa"),
        F.coalesce(F.avg("cv_8m"), F.lit(0.0)).alias("mean_cv"))
    return k.withColumn("dispersion", dispersion_band("mean_cv", t))


def volatility_distribution(ce: DataFrame) -> DataFrame:
    """Companies per non-null volatility class, largest first."""
    return (ce.where(F.col("volatility").isNotNull()).groupBy("volatility")
              .agg(F.count(F.lit(1)).alias("n_companies"))
              .orderBy(F.desc("n_companies"), "volatility"))


def high_volatility_share(ce: DataFrame, k: int = 10) -> DataFrame:
    """Top k sectors by share of ALTA companies, returned in ascending share."""
    share = (ce.where(F.col("sector").isNotNull()).groupBy("sector")
               .agg((F.count_if(F.col("volatility") == "ALTA") / F.count(F.lit(1)) * 100)
                    .alias("pct_alta")))
    top = share.orderBy(F.desc("pct_alta"), "sector").limit(k)
    return top.orderBy("pct_alta", F.desc("sector"))


# DuckDB statements of the jobs with their default arguments, over the views
# of ``plans.tables.with_views``; tests compare them with the Spark jobs.
def _sql(select: str) -> str:
    from ..plans.tables import with_views
    return with_views(select)


COMPANY_EVOLUTION_LOOKUP_SQL = _sql("SELECT * FROM company_evolution")
MOST_VOLATILE_COMPANIES_SQL = _sql("""
SELECT company_id, company_name, sector, main_size, cv_8m, rate_mean_8m, months_filed
FROM company_evolution WHERE volatility = 'ALTA' ORDER BY cv_8m DESC NULLS LAST, company_id LIMIT 20""")
VOLATILITY_VS_REVENUE_SQL = _sql("""
SELECT company_id, company_name, sector, CAST(revenue_8m AS DOUBLE) / 1000000 AS revenue_millions,
       cv_8m, volatility, months_filed
FROM company_evolution WHERE revenue_8m > 0""")
VOLATILITY_KPIS_SQL = _sql("""
SELECT n_alta, n_media, n_baixa, mean_cv,
       CASE WHEN mean_cv > 0.3 THEN 'Alto' WHEN mean_cv > 0.15 THEN 'Médio' ELSE 'Baixo' END AS dispersion
FROM (SELECT count(*) FILTER (WHERE volatility = 'ALTA') AS n_alta,
             count(*) FILTER (WHERE volatility = 'MEDIA') AS n_media,
             count(*) FILTER (WHERE volatility = 'BAIXA') AS n_baixa,
             coalesce(avg(cv_8m), 0.0) AS mean_cv FROM company_evolution)""")
VOLATILITY_DISTRIBUTION_SQL = _sql("""
SELECT volatility, count(*) AS n_companies FROM company_evolution WHERE volatility IS NOT NULL
GROUP BY volatility ORDER BY n_companies DESC, volatility""")
HIGH_VOLATILITY_SHARE_SQL = _sql("""
SELECT sector, pct_alta FROM (
  SELECT sector, count(*) FILTER (WHERE volatility = 'ALTA') / count(*) * 100 AS pct_alta
  FROM company_evolution WHERE sector IS NOT NULL GROUP BY sector
  ORDER BY pct_alta DESC, sector LIMIT 10
) ORDER BY pct_alta, sector DESC""")
