"""Comparisons over time and with the whole economy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Thresholds
from ..functions.keys import index_of, month_index, shift_period
from ..plans.evolution import in_window


def alert_followup(al: DataFrame, cvs: DataFrame, period: int) -> DataFrame:
    """Companies alerted in ``period`` or the month before: what became of their alert.

    A company whose alert is gone was ``cleared`` if it filed a return in
    ``period`` and has ``no_return`` otherwise.  ``months_alerted`` counts the
    unbroken run of months with an alert that ends at ``period``.
    """
    figures = ("alert_type", "severity", "risk_score")
    now = al.where(F.col("period") == period).select("company_id", F.lit(True).alias("now"), *figures)
    before = al.where(F.col("period") == shift_period(period, -1)).select(
        "company_id", F.lit(True).alias("before"), F.col("alert_type").alias("previous_type"),
        F.col("severity").alias("previous_severity"), F.col("risk_score").alias("previous_score"))
    filed = cvs.where(F.col("period") == period).select("company_id", F.lit(True).alias("filed"))
    # In an unbroken run, the k-th alert from the end lies k - 1 months before the period.
    newest_first = F.row_number().over(Window.partitionBy("company_id").orderBy(F.desc("period")))
    runs = (al.where(F.col("period") <= period).select("company_id", "period", newest_first.alias("k"))
            .where(F.lit(index_of(period)) - month_index("period") == F.col("k") - 1)
            .groupBy("company_id").agg(F.count("*").alias("months_alerted")))
    change = (F.when(F.col("now") & F.col("before"), "continuing").when(F.col("now"), "new")
              .when(F.col("filed"), "cleared").otherwise("no_return"))
    return (now.join(before, "company_id", "full").join(filed, "company_id", "left").join(runs, "company_id", "left")
            .select("company_id", change.alias("change"), *figures, "previous_type", "previous_severity", "previous_score",
                    F.coalesce("months_alerted", F.lit(0)).cast("long").alias("months_alerted")))


def sector_vs_economy(cm: DataFrame, se: DataFrame, as_of: int, t: Thresholds = DEFAULT) -> DataFrame:
    """Each sector's effective rate over the window, and its variation between months, beside the whole economy's.

    Rates are sums of tax over sums of revenue, so large companies weigh more.
    One pass adds up every sector's and the economy's months as grouping sets.
    """
    months = (in_window(cm, as_of, t.window_months).where(F.col("rate").isNotNull())
              .groupingSets([["sector", "period"], ["period"]], "sector", "period")
              .agg(F.grouping("sector").alias("whole"), *[F.sum(c).cast("double").alias(c) for c in ("tax_due", "revenue")])
              .withColumn("rate", F.col("tax_due") / F.col("revenue")))
    mean = F.avg("rate")
    rates = months.groupBy("whole", "sector").agg(
        (F.sum("tax_due") / F.sum("revenue")).alias("rate"),
        F.when((F.count("rate") >= t.min_window_rates) & (mean != 0), F.stddev_samp("rate") / mean).alias("cv"))
    sectors = rates.where("whole = 0").select("sector", F.col("rate").alias("sector_rate"), F.col("cv").alias("sector_cv"))
    economy = rates.where("whole = 1").select(F.col("rate").alias("economy_rate"), F.col("cv").alias("economy_cv"))

    def index(part: str, whole: str) -> F.Column:
        return F.when(F.col(whole) != 0, F.col(part) / F.col(whole))

    # The economy is one row.
    return (se.select("sector", "sector_name").join(sectors, "sector", "left").join(F.broadcast(economy), how="cross")
            .select("sector", "sector_name", "sector_rate", "economy_rate", index("sector_rate", "economy_rate").alias("rate_index"),
                    "sector_cv", "economy_cv", index("sector_cv", "economy_cv").alias("cv_index")))
