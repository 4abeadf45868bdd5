"""Forecasting and scoring jobs over the clean chart history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hitparade.operators import models
from hitparade.plans.cleaned import clean_entries
from hitparade.operators.ordering import top_k


def streams_forecast(spark: SparkSession, data_dir: str, span: int = 14,
                     damping: float = 0.25) -> DataFrame:
    """Next-day top-chart streams of each track in each region, from its recent days."""
    clean = clean_entries(spark, data_dir)
    return models.latest_forecasts(clean, span, damping).select(
        "track_url", "region", F.col("day").alias("last_day"), "forecast_day", "last_streams",
        "mean_recent", "slope", "days_used", "forecast_streams")


def viral_to_top_prediction(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    """Chance that a viral track enters its region's top chart within ``horizon`` days.

    A logistic regression is trained on every labelled viral day (the track
    not yet on the top chart, outcome known) and scores each track at its
    latest viral day in each region.
    """
    clean = clean_entries(spark, data_dir)
    examples = models.viral_examples(clean, horizon).checkpoint()
    model = models.fit_entry_model(examples)
    latest = top_k(examples, ["track_url", "region"], [F.col("dnum").desc()], 1)
    return models.score(model, latest).select(
        "track_url", "region", "day", F.col("viral_rank").cast("int").alias("viral_rank"),
        "viral_days", "score")
