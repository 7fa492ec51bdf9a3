"""Alert and anomaly listings, counts and audit-target rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALERT_LIST_COLUMNS = ["company_id", "company_name", "sector", "sector_name", "size",
                      "alert_type", "severity", "risk_score", "revenue"]


def _of(al: DataFrame, period: int) -> DataFrame:
    return al.where(F.col("period") == period)


def filter_alerts(al: DataFrame, period: int, alert_type: str | None = None) -> DataFrame:
    """Alerts of ``period`` (optionally of one type) by risk, rates in percent."""
    rows = _of(al, period)
    if alert_type is not None:
        rows = rows.where(F.col("alert_type") == F.lit(alert_type))
    return (rows.select(*ALERT_LIST_COLUMNS, (F.col("rate") * 100).alias("rate_pct"),
                        (F.col("sector_median") * 100).alias("sector_median_pct"))
                .orderBy(F.desc_nulls_last("risk_score"), "company_id"))


def list_alert_types(al: DataFrame, period: int | None = None) -> DataFrame:
    """Distinct non-null alert types, ascending."""
    if period is not None:
        al = _of(al, period)
    return (al.where(F.col("alert_type").isNotNull()).select("alert_type").distinct()
              .orderBy("alert_type"))


def alerts_by_severity(al: DataFrame, period: int) -> DataFrame:
    """Alerts of ``period`` per non-null severity."""
    return (_of(al, period).where(F.col("severity").isNotNull())
              .groupBy("severity").agg(F.count(F.lit(1)).alias("n_alerts")))


def alerts_by_type(al: DataFrame, period: int) -> DataFrame:
    """Alerts of ``period`` per non-null type."""
    return (_of(al, period).where(F.col("alert_type").isNotNull())
              .groupBy("alert_type").agg(F.count(F.lit(1)).alias("n_alerts")))


def alert_kpis(al: DataFrame, period: int) -> DataFrame:
    """All alerts of ``period`` and the CRITICO, ALTO and MEDIO ones."""
    return _of(al, period).agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.count_if(F.col("severity") == "CRITICO").alias("n_critico"),
        F.count_if(F.col("severity") == "ALTO").alias("n_alto"),
        F.count_if(F.col("severity") == "MEDIO").alias("n_medio"))


def top_audit_targets(al: DataFrame, period: int, k: int = 20) -> DataFrame:
    """The k alerts of ``period`` with the highest risk score."""
    return (_of(al, period).orderBy(F.desc_nulls_last("risk_score"), "company_id").limit(k)
              .select("company_id", "company_name", "sector", "size", "alert_type",
                      "severity", "risk_score"))


def sector_audit_targets(al: DataFrame, sector: str | None = None, k: int = 15) -> DataFrame:
    """Per sector, its k highest-risk alerts over all periods.

    ``row_number() <= k`` over a sector window is planned with a per-partition
    group limit before the shuffle, so each sector ships at most k rows per
    map task rather than all of its alerts.
    """
    rows = al.where(F.col("sector").isNotNull())
    if sector is not None:
        rows = rows.where(F.col("sector") == sector)
    w = Window.partitionBy("sector").orderBy(
        F.desc_nulls_last("risk_score"), F.desc("period"), "company_id")
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                .select("sector", "rank", "period", "company_id", "company_name",
                        "alert_type", "severity", "risk_score"))


def top_anomalies(an: DataFrame, period: int, k: int = 15) -> DataFrame:
    """The k anomalies of ``period`` with the highest relevance."""
    return (_of(an, period).orderBy(F.desc_nulls_last("relevance"), "sector").limit(k)
              .select("sector", "sector_name", "anomaly_type", "severity", "relevance",
                      "n_companies"))


def modal_alert_type(al: DataFrame, period: int) -> DataFrame:
    """The most frequent alert type of ``period``; ties to the smallest text."""
    return (alerts_by_type(al, period).orderBy(F.desc("n_alerts"), "alert_type").limit(1))


# DuckDB statements of the jobs with their default arguments, over the views
# of ``plans.tables.with_views``; tests compare them with the Spark jobs.
def _sql(select: str) -> str:
    from ..plans.tables import with_views
    return with_views(select)


_LATEST_AL = "(SELECT max(period) FROM company_alerts)"

FILTER_ALERTS_SQL = _sql(f"""
SELECT company_id, company_name, sector, sector_name, size, alert_type, severity, risk_score, revenue,
       rate * 100 AS rate_pct, sector_median * 100 AS sector_median_pct
FROM company_alerts WHERE period = {_LATEST_AL} ORDER BY risk_score DESC NULLS LAST, company_id""")
LIST_ALERT_TYPES_SQL = _sql("""
SELECT DISTINCT alert_type FROM company_alerts WHERE alert_type IS NOT NULL ORDER BY alert_type""")
ALERTS_BY_SEVERITY_SQL = _sql(f"""
SELECT severity, count(*) AS n_alerts FROM company_alerts
WHERE period = {_LATEST_AL} AND severity IS NOT NULL GROUP BY severity""")
ALERTS_BY_TYPE_SQL = _sql(f"""
SELECT alert_type, count(*) AS n_alerts FROM company_alerts
WHERE period = {_LATEST_AL} AND alert_type IS NOT NULL GROUP BY alert_type""")
ALERT_KPIS_SQL = _sql(f"""
SELECT count(*) AS n_alerts, count(*) FILTER (WHERE severity = 'CRITICO') AS n_critico,
       count(*) FILTER (WHERE severity = 'ALTO') AS n_alto,
       count(*) FILTER (WHERE severity = 'MEDIO') AS n_medio
FROM company_alerts WHERE period = {_LATEST_AL}""")
TOP_AUDIT_TARGETS_SQL = _sql(f"""
SELECT company_id, company_name, sector, size, alert_type, severity, risk_score
FROM company_alerts WHERE period = {_LATEST_AL}
ORDER BY risk_score DESC NULLS LAST, company_id LIMIT 20""")
SECTOR_AUDIT_TARGETS_SQL = _sql("""
SELECT sector, CAST(rank AS INTEGER) AS rank, period, company_id, company_name, alert_type, severity,
       risk_score
FROM (SELECT *, row_number() OVER (PARTITION BY sector
                                   ORDER BY risk_score DESC NULLS LAST, period DESC, company_id) AS rank
      FROM company_alerts WHERE sector IS NOT NULL)
WHERE rank <= 15""")
TOP_ANOMALIES_SQL = _sql("""
SELECT sector, sector_name, anomaly_type, severity, relevance, n_companies FROM sector_anomalies
WHERE period = (SELECT max(period) FROM sector_anomalies)
ORDER BY relevance DESC NULLS LAST, sector LIMIT 15""")
MODAL_ALERT_TYPE_SQL = _sql(f"""
SELECT alert_type, count(*) AS n_alerts FROM company_alerts
WHERE period = {_LATEST_AL} AND alert_type IS NOT NULL
GROUP BY alert_type ORDER BY n_alerts DESC, alert_type LIMIT 1""")
