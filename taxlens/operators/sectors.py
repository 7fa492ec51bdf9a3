"""Sector analyses: listings, profiles, histories, trends, bands and rankings.

All of them read the sector benchmark (one row per sector-month), the size
benchmark or the sector evolution, which are small aggregates; top-k uses
``orderBy(...).limit(k)``, planned as a single take-ordered step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Thresholds
from ..functions.bands import dispersion_band
from ..functions.frames import side_by_side
from ..functions.stats import approx_quantiles

MILLION = 1_000_000
BILLION = 1_000_000_000


def _pct(c: str) -> F.Column:
    return F.col(c) * 100


def _div(c: str, by: float) -> F.Column:
    return F.col(c).cast("double") / by


def list_periods(sb: DataFrame) -> DataFrame:
    """Distinct benchmark periods, newest first."""
    return sb.select("period").distinct().orderBy(F.desc("period"))


def list_sectors(sb: DataFrame, period: int | None = None) -> DataFrame:
    """Distinct (sector, sector_name) pairs, both non-null, by name then code."""
    if period is not None:
        sb = sb.where(F.col("period") == period)
    return (sb.where(F.col("sector").isNotNull() & F.col("sector_name").isNotNull())
              .select("sector", "sector_name").distinct()
              .orderBy("sector_name", "sector"))


def sector_profile(sb: DataFrame, period: int, sector_name: str,
                   t: Thresholds = DEFAULT) -> DataFrame:
    """Key figures of the sector named exactly ``sector_name`` in ``period``."""
    rows = sb.where((F.col("period") == period) & (F.col("sector_name") == F.lit(sector_name)))
    return (rows.orderBy("sector").limit(1)
                .select("sector", "sector_name", "n_companies",
                        _div("total_revenue", MILLION).alias("revenue_millions"),
                        _pct("rate_median").alias("median_pct"), "rate_cv",
                        dispersion_band("rate_cv", t).alias("dispersion")))


def sector_series(sb: DataFrame, sector: str) -> DataFrame:
    """One sector's benchmark history, ascending by period."""
    return (sb.where(F.col("sector") == sector)
              .select("period", _pct("rate_mean").alias("mean_pct"),
                      _pct("rate_median").alias("median_pct"),
                      _pct("rate_p25").alias("p25_pct"), _pct("rate_p75").alias("p75_pct"),
                      "rate_cv", "n_companies", "n_active",
                      _div("total_revenue", MILLION).alias("revenue_millions"))
              .orderBy("period"))


def sector_size_profile(zb: DataFrame, period: int, sector: str) -> DataFrame:
    """Company count and median rate per size class of one sector-month."""
    return (zb.where((F.col("period") == period) & (F.col("sector") == sector))
              .select("size", "n_companies", _pct("rate_median").alias("median_pct")))


def sector_rate_bands(sb: DataFrame, period: int) -> DataFrame:
    """Quartile band, midpoint, median offset and display bound of every sector."""
    p25, med, p75 = _pct("rate_p25"), _pct("rate_median"), _pct("rate_p75")
    mid = (p25 + p75) / 2
    return (sb.where(F.col("period") == period)
              .select("sector", "sector_name", p25.alias("p25_pct"), med.alias("median_pct"),
                      p75.alias("p75_pct"), mid.alias("midpoint_pct"),
                      (med - mid).alias("median_offset_pct"),
                      F.greatest(p75 * 1.2, F.lit(20.0)).alias("upper_pct")))


def top_sectors(sb: DataFrame, period: int, k: int = 10) -> DataFrame:
    """The k sectors of ``period`` with the most revenue."""
    return (sb.where(F.col("period") == period)
              .orderBy(F.desc_nulls_last("total_revenue"), "sector").limit(k)
              .select("sector", "sector_name", "n_companies",
                      _div("total_revenue", MILLION).alias("revenue_millions"),
                      _pct("rate_median").alias("median_pct")))


def top_sector_series(sb: DataFrame, k: int = 10) -> DataFrame:
    """Median-rate history of the k sectors with the most revenue over all periods.

    The top-k list has k rows, so it is broadcast into the semi-join.
    """
    top = (sb.groupBy("sector").agg(F.sum("total_revenue").alias("_rev"))
             .orderBy(F.desc_nulls_last("_rev"), "sector").limit(k).select("sector"))
    return (sb.join(F.broadcast(top), "sector", "left_semi")
              .select("sector", "period", "sector_name", _pct("rate_median").alias("median_pct")))


def sector_history_stats(sb: DataFrame, sector: str | None = None) -> DataFrame:
    """Periods, mean company count, revenue and spread of the median rate per sector."""
    if sector is not None:
        sb = sb.where(F.col("sector") == sector)
    m = _pct("rate_median")
    return sb.groupBy("sector").agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.avg("n_companies").alias("avg_companies"),
        (F.sum("total_revenue").cast("double") / BILLION).alias("revenue_billions"),
        F.avg(m).alias("median_mean_pct"),
        F.stddev_samp(m).alias("median_std_pct"),
        (F.max(m) - F.min(m)).alias("median_range_pct"))


def sector_trend(sb: DataFrame, sector: str | None = None) -> DataFrame:
    """Change of the median rate from the first to the last benchmarked period."""
    if sector is not None:
        sb = sb.where(F.col("sector") == sector)
    g = sb.groupBy("sector").agg(
        F.count(F.lit(1)).alias("_n"),
        (F.min_by("rate_median", "period") * 100).alias("first_pct"),
        (F.max_by("rate_median", "period") * 100).alias("last_pct"))
    change = F.when(F.col("first_pct") > 0,
                    (F.col("last_pct") - F.col("first_pct")) / F.col("first_pct") * 100).otherwise(0.0)
    points = F.col("last_pct") - F.col("first_pct")
    return (g.where(F.col("_n") >= 2)
             .select("sector", "first_pct", "last_pct", change.alias("change_pct"),
                     points.alias("change_points"),
                     F.sign(points).cast("int").alias("direction")))


def overview_kpis(sb: DataFrame, cm: DataFrame, period: int) -> DataFrame:
    """Benchmarked sectors, companies, revenue and the plain mean of sector medians."""
    s = sb.where(F.col("period") == period).agg(
        F.count(F.lit(1)).alias("n_sectors"),
        (F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("double") / BILLION).alias("revenue_billions"),
        (F.avg("rate_median") * 100).alias("mean_median_pct"))
    c = cm.where(F.col("period") == period).agg(F.count_distinct("company_id").alias("n_companies"))
    return side_by_side(s, c).select("n_sectors", "n_companies", "revenue_billions", "mean_median_pct")


def _scored(se: DataFrame) -> DataFrame:
    term = (F.when(F.col("volatility") == "BAIXA", 0)
             .when(F.col("volatility") == "MEDIA", 50)
             .when(F.col("volatility") == "ALTA", 100)
             .otherwise(50))
    return se.select("sector", "sector_name", "temporal_cv", "volatility",
                     (F.col("temporal_cv") * 100 + term).alias("score"),
                     _pct("rate_mean_8m").alias("rate_mean_pct"))


def sector_abnormality(se: DataFrame) -> DataFrame:
    """Abnormality score: temporal CV * 100 plus a volatility-class term
    (BAIXA 0, MEDIA 50, ALTA 100, anything else 50); a null CV gives null."""
    return _scored(se).drop("rate_mean_pct")


def most_stable_sectors(se: DataFrame, k: int = 10) -> DataFrame:
    """The k sectors with the lowest abnormality score."""
    return _scored(se).orderBy(F.asc_nulls_last("score"), "sector").limit(k)


def most_abnormal_sectors(se: DataFrame, k: int = 10) -> DataFrame:
    """The k sectors with the highest abnormality score."""
    return _scored(se).orderBy(F.desc_nulls_last("score"), "sector").limit(k)


def volatile_sectors(se: DataFrame) -> DataFrame:
    """Sectors whose eight-month volatility class is ALTA or MEDIA."""
    return (se.where(F.col("volatility").isin("ALTA", "MEDIA"))
              .select("sector", "sector_name", "temporal_cv", "volatility",
                      _pct("rate_mean_8m").alias("rate_mean_pct"),
                      _div("revenue_8m", MILLION).alias("revenue_millions")))


def sector_evolution_profile(se: DataFrame, sector: str) -> DataFrame:
    """Volatility class, trend and mean median rate of one sector."""
    return (se.where(F.col("sector") == sector)
              .select("sector", "volatility", "trend", _pct("rate_mean_8m").alias("rate_mean_pct")))


def approx_sector_quartiles(cm: DataFrame, t: Thresholds = DEFAULT,
                            accuracy: int = 10000) -> DataFrame:
    """Sector-month quartiles from a bounded sketch, for the same groups as the
    sector benchmark; ranks are within n / accuracy of exact."""
    base = cm.where(F.col("sector").isNotNull())
    counts = (base.groupBy("period", "sector").agg(F.count("rate").alias("n_rates"))
                  .where(F.col("n_rates") >= t.min_sector_rates))
    q = approx_quantiles(base, ["period", "sector"], "rate", (0.25, 0.5, 0.75),
                         ("rate_p25", "rate_p50", "rate_p75"), accuracy)
    return counts.join(q, ["period", "sector"]).select(
        "period", "sector", "n_rates", "rate_p25", "rate_p50", "rate_p75")


# DuckDB statements of the jobs with their default arguments, over the views
# of ``plans.tables.with_views``; tests compare them with the Spark jobs.
def _sql(select: str) -> str:
    from ..plans.tables import with_views
    return with_views(select)


_LATEST_SB = "(SELECT max(period) FROM sector_benchmark)"
_LARGEST = (f"(SELECT sector FROM sector_benchmark WHERE period = {_LATEST_SB} "
            "ORDER BY total_revenue DESC NULLS LAST, sector LIMIT 1)")

LIST_PERIODS_SQL = _sql("SELECT DISTINCT period FROM sector_benchmark ORDER BY period DESC")
LIST_SECTORS_SQL = _sql("""SELECT DISTINCT sector, sector_name FROM sector_benchmark
WHERE sector IS NOT NULL AND sector_name IS NOT NULL ORDER BY sector_name, sector""")
SECTOR_PROFILE_SQL = _sql(f"""
SELECT sector, sector_name, n_companies, CAST(total_revenue AS DOUBLE) / 1000000 AS revenue_millions,
       rate_median * 100 AS median_pct, rate_cv,
       CASE WHEN rate_cv > 0.3 THEN 'Alto' WHEN rate_cv > 0.15 THEN 'Médio' ELSE 'Baixo' END AS dispersion
FROM sector_benchmark
WHERE period = {_LATEST_SB}
  AND sector_name = (SELECT sector_name FROM sector_benchmark WHERE period = {_LATEST_SB}
                     ORDER BY total_revenue DESC NULLS LAST, sector LIMIT 1)
ORDER BY sector LIMIT 1""")
SECTOR_SERIES_SQL = _sql(f"""
SELECT period, rate_mean * 100 AS mean_pct, rate_median * 100 AS median_pct, rate_p25 * 100 AS p25_pct,
       rate_p75 * 100 AS p75_pct, rate_cv, n_companies, n_active,
       CAST(total_revenue AS DOUBLE) / 1000000 AS revenue_millions
FROM sector_benchmark WHERE sector = {_LARGEST} ORDER BY period""")
SECTOR_SIZE_PROFILE_SQL = _sql(f"""
SELECT size, n_companies, rate_median * 100 AS median_pct FROM size_benchmark
WHERE period = {_LATEST_SB} AND sector = {_LARGEST}""")
SECTOR_RATE_BANDS_SQL = _sql(f"""
SELECT sector, sector_name, rate_p25 * 100 AS p25_pct, rate_median * 100 AS median_pct,
       rate_p75 * 100 AS p75_pct, (rate_p25 * 100 + rate_p75 * 100) / 2 AS midpoint_pct,
       rate_median * 100 - (rate_p25 * 100 + rate_p75 * 100) / 2 AS median_offset_pct,
       greatest(rate_p75 * 100 * 1.2, 20.0) AS upper_pct
FROM sector_benchmark WHERE period = {_LATEST_SB}""")
TOP_SECTORS_SQL = _sql(f"""
SELECT sector, sector_name, n_companies, CAST(total_revenue AS DOUBLE) / 1000000 AS revenue_millions,
       rate_median * 100 AS median_pct
FROM sector_benchmark WHERE period = {_LATEST_SB}
ORDER BY total_revenue DESC NULLS LAST, sector LIMIT 10""")
TOP_SECTOR_SERIES_SQL = _sql("""
SELECT sector, period, sector_name, rate_median * 100 AS median_pct FROM sector_benchmark
WHERE sector IN (SELECT sector FROM sector_benchmark GROUP BY sector
                 ORDER BY sum(total_revenue) DESC NULLS LAST, sector LIMIT 10)""")
SECTOR_HISTORY_STATS_SQL = _sql("""
SELECT sector, count(*) AS n_periods, avg(n_companies) AS avg_companies,
       CAST(sum(total_revenue) AS DOUBLE) / 1000000000 AS revenue_billions,
       avg(rate_median * 100) AS median_mean_pct, stddev_samp(rate_median * 100) AS median_std_pct,
       max(rate_median * 100) - min(rate_median * 100) AS median_range_pct
FROM sector_benchmark GROUP BY sector""")
SECTOR_TREND_SQL = _sql("""
SELECT sector, first_pct, last_pct,
       CASE WHEN first_pct > 0 THEN (last_pct - first_pct) / first_pct * 100 ELSE 0.0 END AS change_pct,
       last_pct - first_pct AS change_points, CAST(sign(last_pct - first_pct) AS INTEGER) AS direction
FROM (SELECT sector, count(*) AS n, arg_min(rate_median, period) * 100 AS first_pct,
             arg_max(rate_median, period) * 100 AS last_pct
      FROM sector_benchmark GROUP BY sector) g
WHERE n >= 2""")
OVERVIEW_KPIS_SQL = _sql(f"""
SELECT (SELECT count(*) FROM sector_benchmark WHERE period = {_LATEST_SB}) AS n_sectors,
       (SELECT count(DISTINCT company_id) FROM company_month WHERE period = {_LATEST_SB}) AS n_companies,
       (SELECT CAST(coalesce(sum(total_revenue), 0) AS DOUBLE) / 1000000000 FROM sector_benchmark
         WHERE period = {_LATEST_SB}) AS revenue_billions,
       (SELECT avg(rate_median) * 100 FROM sector_benchmark WHERE period = {_LATEST_SB}) AS mean_median_pct""")
_SCORE = """temporal_cv * 100 + CASE volatility WHEN 'BAIXA' THEN 0 WHEN 'MEDIA' THEN 50
                                             WHEN 'ALTA' THEN 100 ELSE 50 END"""
SECTOR_ABNORMALITY_SQL = _sql(f"""
SELECT sector, sector_name, temporal_cv, volatility, {_SCORE} AS score FROM sector_evolution""")
MOST_STABLE_SECTORS_SQL = _sql(f"""
SELECT sector, sector_name, temporal_cv, volatility, {_SCORE} AS score, rate_mean_8m * 100 AS rate_mean_pct
FROM sector_evolution ORDER BY score ASC NULLS LAST, sector LIMIT 10""")
MOST_ABNORMAL_SECTORS_SQL = _sql(f"""
SELECT sector, sector_name, temporal_cv, volatility, {_SCORE} AS score, rate_mean_8m * 100 AS rate_mean_pct
FROM sector_evolution ORDER BY score DESC NULLS LAST, sector LIMIT 10""")
VOLATILE_SECTORS_SQL = _sql("""
SELECT sector, sector_name, temporal_cv, volatility, rate_mean_8m * 100 AS rate_mean_pct,
       CAST(revenue_8m AS DOUBLE) / 1000000 AS revenue_millions
FROM sector_evolution WHERE volatility IN ('ALTA', 'MEDIA')""")
SECTOR_EVOLUTION_PROFILE_SQL = _sql(f"""
SELECT sector, volatility, trend, rate_mean_8m * 100 AS rate_mean_pct
FROM sector_evolution WHERE sector = {_LARGEST}""")
