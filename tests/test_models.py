"""Held-out checks of the forecast and the viral-to-top score."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from hitparade.operators import models
from hitparade.operators.history import clean_history
from hitparade.plans import models as jobs


def _clean(spark, data_dir):
    return clean_history(spark.read.parquet(f"{data_dir}/chart_entries.parquet")).checkpoint()


def test_forecast_beats_last_value_on_next_days(spark, sf01):
    clean = _clean(spark, sf01)
    actual = models.daily_track_streams(clean).select(
        "track_url", "region", F.col("day").alias("forecast_day"), F.col("streams").alias("actual"))
    scored = models.streams_forecasts(clean).join(actual, ["track_url", "region", "forecast_day"])
    err = scored.agg(F.avg(F.abs(F.col("forecast_streams") - F.col("actual"))).alias("model"),
                     F.avg(F.abs(F.col("last_streams") - F.col("actual"))).alias("naive")).first()
    assert scored.count() > 100
    assert err["model"] < err["naive"]


def test_forecast_one_row_per_track_and_region(spark, sf01):
    out = jobs.streams_forecast(spark, sf01)
    assert out.count() == out.select("track_url", "region").distinct().count()
    assert out.where(F.col("forecast_streams") < 0).count() == 0


def test_viral_score_ranks_later_entries(spark, sf01):
    examples = models.viral_examples(_clean(spark, sf01)).checkpoint()
    cut = examples.agg(F.percentile_approx("dnum", 0.6)).first()[0]
    model = models.fit_entry_model(examples.where(F.col("dnum") <= cut - 14))
    held_out = models.score(model, examples.where((F.col("dnum") > cut) & F.col("labelled")))
    assert held_out.where(F.col("label") == 1).count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held_out)
    assert auc > 0.6


def test_viral_scores_are_probabilities(spark, sf01):
    out = jobs.viral_to_top_prediction(spark, sf01)
    assert out.count() == out.select("track_url", "region").distinct().count()
    assert out.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
