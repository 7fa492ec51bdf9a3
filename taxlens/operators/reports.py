"""Report tables: executive summary, key findings and the formatted alert export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.frames import side_by_side
from ..functions.text import code_label, decimal_comma, money_text, percent_text
from ..sources.store import TableStore
from .alerts import alerts_by_severity, modal_alert_type, top_anomalies
from .companies import dominant_size, revenue_series, size_distribution
from .sectors import top_sectors


def executive_summary(cm: DataFrame, al: DataFrame, an: DataFrame, period: int) -> DataFrame:
    """One row of company, alert and anomaly figures for ``period``."""
    c = cm.where(F.col("period") == period).agg(
        F.count_distinct("company_id").alias("n_companies"),
        F.count_distinct("sector").alias("n_sectors"),
        (F.coalesce(F.sum("revenue"), F.lit(0)).cast("double") / 1e12).alias("revenue_trillions"))
    a = al.where(F.col("period") == period).agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.count_if(F.col("severity") == "CRITICO").alias("n_critico"),
        F.count_distinct("company_id").alias("n_alerted_companies"))
    n = an.where(F.col("period") == period).agg(
        F.count(F.lit(1)).alias("n_anomalies"),
        F.count_if(F.col("severity") == "ALTA").alias("n_alta"))
    return side_by_side(c, a, n)


def key_findings(cm: DataFrame, al: DataFrame, an: DataFrame, period: int) -> DataFrame:
    """Up to three findings of ``period``: modal alert type, top anomaly, dominant size."""
    modal = modal_alert_type(al, period).select(
        F.lit("modal_alert_type").alias("finding"), F.col("alert_type").alias("subject"),
        F.col("n_alerts").cast("double").alias("value"),
        F.concat(F.lit("Most frequent alert type: "), F.col("alert_type"), F.lit(" ("),
                 F.col("n_alerts").cast("string"), F.lit(" alerts)")).alias("text"))
    anomaly = top_anomalies(an, period, 1).select(
        F.lit("top_anomaly").alias("finding"), F.col("sector").alias("subject"),
        F.col("relevance").alias("value"),
        F.concat(F.lit("Most relevant sector anomaly: "), code_label("sector", "sector_name"),
                 F.lit(", "), F.col("anomaly_type"), F.lit(", relevance "),
                 decimal_comma("relevance")).alias("text"))
    size = dominant_size(cm, period).select(
        F.lit("dominant_size").alias("finding"), F.col("size").alias("subject"),
        F.col("share_pct").alias("value"),
        F.concat(F.lit("Dominant company size: "), F.col("size"), F.lit(", "),
                 decimal_comma("share_pct"), F.lit("% of companies")).alias("text"))
    return modal.unionByName(anomaly).unionByName(size)


def management_report(tables: TableStore, period: int) -> DataFrame:
    """All figures of a period's report, one row per section, item and measure.

    Reads the stored tables only.  A section without rows is absent.
    """
    cm, sb, al, an = (tables.read(n) for n in ("company_month", "sector_benchmark", "company_alerts", "sector_anomalies"))

    def section(name: str, df: DataFrame, item: F.Column, measures: list[str]) -> DataFrame:
        figures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                                      for m in measures]))
        return df.select(F.lit(name).alias("section"), item.cast("string").alias("item"), figures.alias("f")).select(
            "section", "item", "f.*")

    summary = executive_summary(cm, al, an, period)
    largest = top_sectors(sb, period, 10).select("sector").join(sb.where(F.col("period") == period), "sector")
    findings = key_findings(cm, al, an, period).select(
        F.lit("findings").alias("section"), F.col("finding").alias("item"), F.col("subject").alias("measure"), "value")
    parts = [
        section("summary", summary, F.lit("all"), summary.columns),
        section("top_sectors", largest, F.col("sector"), ["total_revenue", "n_companies", "rate_median"]),
        section("history", revenue_series(cm), F.col("period"), ["n_companies", "revenue_billions"]),
        section("severity", alerts_by_severity(al, period), F.col("severity"), ["n_alerts"]),
        section("size", size_distribution(cm, period), F.col("size"), ["n_rows"]),
        findings]
    return reduce(DataFrame.unionByName, parts)


EXPORT_COLUMNS = ["company_id", "company_name", "sector_label", "size", "alert_type",
                  "severity", "risk_score", "revenue", "rate"]


def format_alerts(al: DataFrame, period: int) -> DataFrame:
    """Alerts of ``period`` as report text, by risk then company id."""
    rows = al.where(F.col("period") == period)
    return (rows.orderBy(F.desc_nulls_last("risk_score"), "company_id")
                .select("company_id", "company_name",
                        code_label("sector", "sector_name").alias("sector_label"),
                        "size", "alert_type", "severity",
                        decimal_comma("risk_score").alias("risk_score"),
                        money_text("revenue").alias("revenue"),
                        percent_text("rate").alias("rate")))


# DuckDB statements of the jobs with their default arguments, over the views
# of ``plans.tables.with_views``; tests compare them with the Spark jobs.
def _sql(select: str) -> str:
    from ..plans.tables import with_views
    return with_views(select)


_LATEST_CM = "(SELECT max(period) FROM company_month)"

EXECUTIVE_SUMMARY_SQL = _sql(f"""
SELECT (SELECT count(DISTINCT company_id) FROM company_month WHERE period = {_LATEST_CM}) AS n_companies,
       (SELECT count(DISTINCT sector) FROM company_month WHERE period = {_LATEST_CM}) AS n_sectors,
       (SELECT CAST(coalesce(sum(revenue), 0) AS DOUBLE) / 1e12 FROM company_month
         WHERE period = {_LATEST_CM}) AS revenue_trillions,
       (SELECT count(*) FROM company_alerts WHERE period = {_LATEST_CM}) AS n_alerts,
       (SELECT count(*) FROM company_alerts WHERE period = {_LATEST_CM} AND severity = 'CRITICO') AS n_critico,
       (SELECT count(DISTINCT company_id) FROM company_alerts WHERE period = {_LATEST_CM})
         AS n_alerted_companies,
       (SELECT count(*) FROM sector_anomalies WHERE period = {_LATEST_CM}) AS n_anomalies,
       (SELECT count(*) FROM sector_anomalies WHERE period = {_LATEST_CM} AND severity = 'ALTA') AS n_alta""")
