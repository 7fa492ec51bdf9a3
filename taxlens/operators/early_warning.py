"""Forecast of which companies will be labelled risky in a month, from earlier months only.

Every training row pairs a company's figures up to one month with its label in
the next.  All rows come from months before the target month, so the forecast
can be made before that month's returns arrive and does not change when they do.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Thresholds
from ..functions.keys import index_of, month_index
from .risk import TrainingRefused, is_risky

FEATURES = ["risky", "risky_before", "risky_share", "rate_index", "mean_index", "index_range", "diverging_share",
            "log_revenue", "no_activity", "months"]


def monthly_features(cvs: DataFrame, period: int, t: Thresholds = DEFAULT) -> DataFrame:
    """Figures of every company-month before ``period`` over the window ending at it, with the ``next_label``.

    ``next_label`` is the label of the following calendar month, null without a
    return there or if it is not before ``period``.
    """
    by_month = Window.partitionBy("company_id").orderBy("month")
    window, last, following = by_month.rangeBetween(1 - t.window_months, 0), by_month.rangeBetween(-1, -1), by_month.rangeBetween(1, 1)
    index = F.least(F.coalesce("rate_index", F.lit(1.0)), F.lit(5.0))
    rows = (cvs.where(F.col("period") < period)
            .select("company_id", "company_name", "sector", month_index("period").alias("month"),
                    is_risky().cast("double").alias("risky"), index.alias("rate_index"),
                    (F.coalesce("divergence_flag", F.lit(0)) == 1).cast("double").alias("diverging"),
                    F.log1p(F.greatest(F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_revenue"),
                    F.coalesce("non_filer", F.lit(0)).cast("double").alias("no_activity")))
    return rows.select(
        "*", F.coalesce(F.max("risky").over(last), F.lit(0.0)).alias("risky_before"), F.avg("risky").over(window).alias("risky_share"),
        F.avg("rate_index").over(window).alias("mean_index"),
        (F.max("rate_index").over(window) - F.min("rate_index").over(window)).alias("index_range"),
        F.avg("diverging").over(window).alias("diverging_share"), F.count("*").over(window).cast("double").alias("months"),
        F.max("risky").over(following).alias("next_label"))


def fit(features: DataFrame, t: Thresholds = DEFAULT) -> PipelineModel:
    """Fit the forecast on all rows whose next label is known."""
    known = features.where(F.col("next_label").isNotNull())
    counts = {r["next_label"]: r["count"] for r in known.groupBy("next_label").count().collect()}
    if sum(counts.values()) < t.min_training_rows:
        raise TrainingRefused(f"{sum(counts.values())} training rows, at least {t.min_training_rows} needed")
    if len(counts) < 2:
        raise TrainingRefused("all training rows have the same label")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LogisticRegression(labelCol="next_label", regParam=0.001)]).fit(known)


def forecast(model: PipelineModel, features: DataFrame, cvs: DataFrame, period: int) -> DataFrame:
    """Companies with a return in the month before ``period``, their probability of being risky in it, and the label if known."""
    last = features.where(F.col("month") == index_of(period) - 1)
    labels = cvs.where(F.col("period") == period).select("company_id", is_risky().cast("int").alias("label"))
    return (model.transform(last).select("company_id", "company_name", "sector", vector_to_array("probability")[1].alias("probability"))
            .join(labels, "company_id", "left").select("company_id", "company_name", "sector", "label", "probability"))
