"""Company analyses: lookups, profiles, rate comparisons, size and filing counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import SIZES
from ..functions.keys import shift_period
from ..functions.stats import pivot_mean

LOOKUP_COLUMNS = ["period", "company_id", "company_name", "sector", "sector_name", "size",
                  "revenue", "tax_due", "rate", "sector_median", "rate_index", "status"]


def typed_id(q: str) -> str:
    """A typed company id reduced to its digits; blanks and punctuation drop out."""
    return "".join(ch for ch in q if "0" <= ch <= "9")


def lookup_company(cvs: DataFrame, q: str, period: int | None = None) -> DataFrame:
    """All comparison rows of one company, newest period first.

    Ids are stored as digits, so the lookup is a plain equality that reaches
    the Parquet scan as a pushed filter.
    """
    rows = cvs.where(F.col("company_id") == F.lit(typed_id(q)))
    if period is not None:
        rows = rows.where(F.col("period") == period)
    return rows.select(*LOOKUP_COLUMNS).orderBy(F.desc("period"))


def company_profile(cvs: DataFrame, q: str, period: int) -> DataFrame:
    """One company's figures in ``period`` against its sector."""
    row = cvs.where((F.col("company_id") == F.lit(typed_id(q))) & (F.col("period") == period))
    return row.select(
        "company_id", "company_name", "sector", "sector_name", "size", "revenue", "tax_due",
        "status",
        F.coalesce(F.col("rate") * 100, F.lit(0.0)).alias("rate_pct"),
        F.coalesce(F.col("sector_median") * 100, F.lit(0.0)).alias("sector_median_pct"),
        "rate_index",
        ((F.col("rate_index") - 1) * 100).alias("index_dev_pct"))


def rate_comparison(cvs: DataFrame, period: int, q: str | None = None) -> DataFrame:
    """Four labelled rows per company: own rate, sector median, P25 and P75, in %."""
    rows = cvs.where((F.col("period") == period) & F.col("rate").isNotNull()
                     & F.col("sector_median").isNotNull())
    if q is not None:
        rows = rows.where(F.col("company_id") == F.lit(typed_id(q)))
    wide = rows.select("company_id",
                       (F.col("rate") * 100).alias("company"),
                       (F.col("sector_median") * 100).alias("sector_median"),
                       F.coalesce(F.col("sector_p25") * 100, F.lit(0.0)).alias("sector_p25"),
                       F.coalesce(F.col("sector_p75") * 100, F.lit(0.0)).alias("sector_p75"))
    return wide.unpivot("company_id", ["company", "sector_median", "sector_p25", "sector_p75"],
                        "measure", "value_pct")


def company_vs_sector_series(cvs: DataFrame, sb: DataFrame, q: str, period: int) -> DataFrame:
    """The company's rate history beside the median history of its sector in ``period``.

    The chosen sector is at most one row, broadcast into a semi-join; the two
    histories meet in a full outer join on the period.  Without a benchmark
    history for that sector (or without a sector) the result is empty.
    """
    mine = cvs.where(F.col("company_id") == F.lit(typed_id(q)))
    sector = (mine.where((F.col("period") == period) & F.col("sector").isNotNull())
                  .select("sector").distinct())
    company = mine.select("period", (F.col("rate") * 100).alias("company_rate_pct"))
    bench = (sb.join(F.broadcast(sector), "sector", "left_semi")
               .select("period", (F.col("rate_median") * 100).alias("sector_median_pct")))
    joined = company.join(bench, "period", "full")
    n_bench = bench.select(F.count(F.lit(1))).scalar()
    return (joined.where(n_bench > 0)
                  .select("period", "company_rate_pct", "sector_median_pct").orderBy("period"))


def compared_company_count(cvs: DataFrame, period: int) -> DataFrame:
    """Distinct companies compared with their sector in ``period``."""
    return cvs.where(F.col("period") == period).agg(
        F.count_distinct("company_id").alias("n_companies"))


def size_distribution(cm: DataFrame, period: int) -> DataFrame:
    """Company-months of ``period`` per non-null size class."""
    return (cm.where((F.col("period") == period) & F.col("size").isNotNull())
              .groupBy("size").agg(F.count(F.lit(1)).alias("n_rows")))


def dominant_size(cm: DataFrame, period: int) -> DataFrame:
    """The most frequent size of ``period`` and its share of all its company-months."""
    rows = cm.where(F.col("period") == period)
    counts = rows.where(F.col("size").isNotNull()).groupBy("size").agg(
        F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.desc("n_rows"), "size").limit(1)
    total = rows.select(F.count(F.lit(1))).scalar()
    return top.select("size", "n_rows", (F.col("n_rows") / total * 100).alias("share_pct"))


def size_summary(cm: DataFrame, period: int | None = None) -> DataFrame:
    """Per (period, size), null sizes included: companies, revenue, tax due, mean rate."""
    if period is not None:
        cm = cm.where(F.col("period") == period)
    return cm.groupBy("period", "size").agg(
        F.count_distinct("company_id").alias("n_companies"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        F.sum("tax_due").cast("decimal(18,2)").alias("tax_due"),
        F.avg("rate").alias("rate_mean"))


def sector_size_rate_matrix(cm: DataFrame, period: int) -> DataFrame:
    """Mean rate per sector (rows) and size class (columns) in ``period``.

    The pivot values are the four known classes, so Spark needs no extra
    pass to find them.
    """
    rows = cm.where((F.col("period") == period) & F.col("sector").isNotNull()
                    & F.col("size").isNotNull() & F.col("rate").isNotNull())
    wide = pivot_mean(rows, "sector", "size", "rate", SIZES)
    return wide.select("sector", *[F.col(s).alias(s.lower()) for s in SIZES])


def declaration_omissions(cm: DataFrame, taxpayers: DataFrame, period: int) -> DataFrame:
    """Companies that filed in the month before ``period`` but have no return,
    or only a no-activity return, in ``period``."""
    prev = shift_period(period, -1)
    before = (cm.where((F.col("period") == prev) & (F.coalesce(F.col("non_filer"), F.lit(0)) != 1))
                .select("company_id", F.col("revenue").alias("last_revenue"),
                        F.col("tax_due").alias("last_tax_due")))
    now = cm.where(F.col("period") == period).select("company_id", F.col("non_filer").alias("_nf"))
    kind = (F.when(F.col("_nf").isNull() & F.col("_present").isNull(), "missing")
             .when(F.col("_nf") == 1, "no_activity"))
    joined = before.join(now.withColumn("_present", F.lit(True)), "company_id", "left")
    out = joined.withColumn("omission_type", kind).where(F.col("omission_type").isNotNull())
    names = taxpayers.select("company_id", "company_name", "sector")
    return out.join(names, "company_id", "left").select(
        "company_id", "company_name", "sector", "omission_type", "last_revenue", "last_tax_due")


def approx_company_counts(lines: DataFrame, taxpayers: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Approximate distinct filing companies per (period, sector), from raw lines.

    A theta sketch per group holds up to ``2 ** lg_entries`` hashes: it is exact
    up to that many companies and within about 2% above.  Lines are first
    reduced to distinct (period, company), so a company with very many lines
    joins its registry record once a period.  A null sector is a group of its own.
    """
    keyed = (lines.select("period", "company_id").distinct()
                  .join(taxpayers.select("company_id", "sector"), "company_id", "left"))
    return keyed.groupBy("period", "sector").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("company_id", lg_entries)).cast("double")
         .alias("n_companies_approx"))


def revenue_series(cm: DataFrame) -> DataFrame:
    """Per period: companies filing, total revenue and tax due."""
    return (cm.groupBy("period").agg(
                F.count_distinct("company_id").alias("n_companies"),
                F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
                F.coalesce(F.sum("tax_due"), F.lit(0)).cast("decimal(18,2)").alias("tax_due"))
              .withColumn("revenue_billions", F.col("revenue").cast("double") / 1e9)
              .select("period", "n_companies", "revenue", "revenue_billions", "tax_due")
              .orderBy("period"))


# DuckDB statements of the jobs with their default arguments, over the views
# of ``plans.tables.with_views``; tests compare them with the Spark jobs.
def _sql(select: str) -> str:
    from ..plans.tables import with_views
    return with_views(select)


_LATEST_CM = "(SELECT max(period) FROM company_month)"
_SAMPLE = (f"(SELECT min(company_id) FROM company_vs_sector WHERE sector_median IS NOT NULL AND period = "
           f"(SELECT max(period) FROM company_vs_sector WHERE sector_median IS NOT NULL))")
_SAMPLE_IN = (f"(SELECT min(company_id) FROM company_vs_sector WHERE sector_median IS NOT NULL AND period = "
              f"{_LATEST_CM})")

LOOKUP_COMPANY_SQL = _sql(f"""
SELECT period, company_id, company_name, sector, sector_name, size, revenue, tax_due, rate,
       sector_median, rate_index, status
FROM company_vs_sector WHERE company_id = {_SAMPLE} ORDER BY period DESC""")
COMPANY_PROFILE_SQL = _sql(f"""
SELECT company_id, company_name, sector, sector_name, size, revenue, tax_due, status,
       coalesce(rate * 100, 0.0) AS rate_pct, coalesce(sector_median * 100, 0.0) AS sector_median_pct,
       rate_index, (rate_index - 1) * 100 AS index_dev_pct
FROM company_vs_sector WHERE company_id = {_SAMPLE_IN} AND period = {_LATEST_CM}""")
RATE_COMPARISON_SQL = _sql(f"""
SELECT company_id, measure, value_pct FROM (
  SELECT company_id, rate * 100 AS company, sector_median * 100 AS sector_median,
         coalesce(sector_p25 * 100, 0.0) AS sector_p25, coalesce(sector_p75 * 100, 0.0) AS sector_p75
  FROM company_vs_sector
  WHERE period = {_LATEST_CM} AND rate IS NOT NULL AND sector_median IS NOT NULL
) UNPIVOT (value_pct FOR measure IN (company, sector_median, sector_p25, sector_p75))""")
COMPANY_VS_SECTOR_SERIES_SQL = _sql(f"""
SELECT * FROM (WITH s AS (SELECT sector FROM company_vs_sector
           WHERE company_id = {_SAMPLE_IN} AND period = {_LATEST_CM} AND sector IS NOT NULL),
     c AS (SELECT period, rate * 100 AS company_rate_pct FROM company_vs_sector
           WHERE company_id = {_SAMPLE_IN}),
     b AS (SELECT period, rate_median * 100 AS sector_median_pct FROM sector_benchmark
           WHERE sector IN (SELECT sector FROM s))
SELECT coalesce(c.period, b.period) AS period, c.company_rate_pct, b.sector_median_pct
FROM c FULL JOIN b ON c.period = b.period
WHERE (SELECT count(*) FROM b) > 0
) ORDER BY period""")
COMPARED_COMPANY_COUNT_SQL = _sql(f"""
SELECT count(DISTINCT company_id) AS n_companies FROM company_vs_sector WHERE period = {_LATEST_CM}""")
SIZE_DISTRIBUTION_SQL = _sql(f"""
SELECT size, count(*) AS n_rows FROM company_month WHERE period = {_LATEST_CM} AND size IS NOT NULL
GROUP BY size""")
DOMINANT_SIZE_SQL = _sql(f"""
SELECT size, n_rows, n_rows / (SELECT count(*) FROM company_month WHERE period = {_LATEST_CM}) * 100
       AS share_pct
FROM (SELECT size, count(*) AS n_rows FROM company_month WHERE period = {_LATEST_CM} AND size IS NOT NULL
      GROUP BY size) ORDER BY n_rows DESC, size LIMIT 1""")
SIZE_SUMMARY_SQL = _sql("""
SELECT period, size, count(DISTINCT company_id) AS n_companies,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(tax_due) AS DECIMAL(18,2)) AS tax_due,
       avg(rate) AS rate_mean
FROM company_month GROUP BY period, size""")
SECTOR_SIZE_RATE_MATRIX_SQL = _sql(f"""
SELECT sector, avg(rate) FILTER (WHERE size = 'MICRO') AS micro,
       avg(rate) FILTER (WHERE size = 'PEQUENO') AS pequeno,
       avg(rate) FILTER (WHERE size = 'MEDIO') AS medio,
       avg(rate) FILTER (WHERE size = 'GRANDE') AS grande
FROM company_month
WHERE period = {_LATEST_CM} AND sector IS NOT NULL AND size IS NOT NULL AND rate IS NOT NULL
GROUP BY sector""")
DECLARATION_OMISSIONS_SQL = _sql(f"""
SELECT * FROM (WITH p AS (SELECT {_LATEST_CM} AS p),
     prev AS (SELECT CASE WHEN p % 100 = 1 THEN p - 89 ELSE p - 1 END AS q FROM p),
     b AS (SELECT company_id, revenue AS last_revenue, tax_due AS last_tax_due FROM company_month
           WHERE period = (SELECT q FROM prev) AND coalesce(non_filer, 0) <> 1),
     n AS (SELECT company_id, non_filer FROM company_month WHERE period = (SELECT p FROM p))
SELECT b.company_id, t.company_name, t.sector,
       CASE WHEN n.company_id IS NULL THEN 'missing' ELSE 'no_activity' END AS omission_type,
       b.last_revenue, b.last_tax_due
FROM b LEFT JOIN n USING (company_id) LEFT JOIN current_taxpayers t USING (company_id)
WHERE n.company_id IS NULL OR n.non_filer = 1)""")
REVENUE_SERIES_SQL = _sql("""
SELECT period, count(DISTINCT company_id) AS n_companies,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(revenue), 0) AS DOUBLE) / 1e9 AS revenue_billions,
       CAST(coalesce(sum(tax_due), 0) AS DECIMAL(18,2)) AS tax_due
FROM company_month GROUP BY period ORDER BY period""")
