"""Forecasts and scores learned from the chart history.

Both models are built from window aggregates over a track's own days (a
partition holds one track in one region, bounded by the number of chart
days); training uses Spark ML, which fits on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from hitparade.operators.tracks import dated, on_chart


def daily_track_streams(clean: DataFrame) -> DataFrame:
    """Top-chart streams per track, region and day."""
    return (dated(clean.where(on_chart("top")), "track_url", "region", "streams")
            .groupBy("track_url", "region", "day", "dnum").agg(F.sum("streams").alias("streams")))


def streams_forecasts(clean: DataFrame, span: int = 14, damping: float = 0.25) -> DataFrame:
    """For every track, region and day: the forecast of the next day's streams.

    The forecast is the least-squares line through the ``span`` calendar days
    ending on the day (days without a row are simply absent), read at the
    next day with its slope damped by ``damping``: the recent mean when
    ``damping`` is 0. With fewer than three points the slope is 0.
    """
    daily = daily_track_streams(clean)
    w = (Window.partitionBy("track_url", "region").orderBy("dnum")
         .rangeBetween(-(span - 1), 0))
    x = F.col("dnum").cast("double")
    y = F.col("streams").cast("double")
    n, sx, sy = F.count("*").over(w), F.sum(x).over(w), F.sum(y).over(w)
    sxx, sxy = F.sum(x * x).over(w), F.sum(x * y).over(w)
    feats = daily.select("track_url", "region", "day", "dnum", "streams",
                         n.alias("n"), sx.alias("sx"), sy.alias("sy"), sxx.alias("sxx"),
                         sxy.alias("sxy"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when((F.col("n") >= 3) & (denom != 0),
                   (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    mean_x, mean_y = F.col("sx") / F.col("n"), F.col("sy") / F.col("n")
    ahead = F.col("dnum").cast("double") + 1.0 - mean_x
    forecast = F.greatest(F.lit(0.0), mean_y + F.lit(damping) * slope * ahead)
    return feats.select("track_url", "region", "day",
                        F.date_add("day", 1).alias("forecast_day"),
                        F.col("streams").alias("last_streams"),
                        (F.col("sy") / F.col("n")).alias("mean_recent"),
                        slope.alias("slope"), F.col("n").alias("days_used"),
                        F.round(forecast).cast("bigint").alias("forecast_streams"))


def latest_forecasts(clean: DataFrame, span: int = 14, damping: float = 0.25) -> DataFrame:
    """The next-day forecast of each track and region, from its latest chart day."""
    from hitparade.operators.ordering import top_k
    return (top_k(streams_forecasts(clean, span, damping), ["track_url", "region"],
                  [F.col("day").desc()], 1).drop("position"))


FEATURES = ("viral_rank", "rank_change", "viral_days", "best_viral_rank", "viral_regions")


def viral_examples(clean: DataFrame, horizon: int = 14) -> DataFrame:
    """One row per track, region and viral day before the track's first top-chart day.

    Features come from the track's viral history up to that day; ``label`` is
    1 when the track enters the region's top chart within ``horizon`` days.
    ``labelled`` is false for days too recent to know the answer.
    """
    rows = dated(clean.where(F.col("chart").isin("top", "viral")), "track_url", "region")
    per_day = (rows.groupBy("track_url", "region", "day", "dnum")
               .agg(F.min(F.when(on_chart("viral"), F.col("rank"))).alias("viral_rank"),
                    F.max(on_chart("viral")).alias("on_viral"),
                    F.max(on_chart("top")).alias("on_top")))
    track = Window.partitionBy("track_url", "region").orderBy("dnum")
    upto = track.rangeBetween(Window.unboundedPreceding, 0)
    ahead = track.rangeBetween(1, horizon)
    last_day = per_day.agg(F.max("dnum")).scalar()
    viral_regions = Window.partitionBy("track_url", "dnum")
    feats = (per_day
             .withColumn("_top_before", F.max(F.col("on_top").cast("int")).over(upto))
             .withColumn("label", F.coalesce(F.max(F.col("on_top").cast("int")).over(ahead),
                                             F.lit(0)).cast("double"))
             .withColumn("prev_viral", F.min("viral_rank").over(track.rangeBetween(-1, -1)))
             .withColumn("viral_days", F.count("viral_rank").over(upto).cast("double"))
             .withColumn("best_viral_rank", F.min("viral_rank").over(upto).cast("double"))
             .withColumn("viral_regions",
                         F.count(F.when(F.col("on_viral"), 1)).over(viral_regions).cast("double"))
             .where(F.col("on_viral") & F.col("viral_rank").isNotNull()
                    & (F.col("_top_before") == 0)))
    return feats.select(
        "track_url", "region", "day", "dnum",
        F.col("viral_rank").cast("double").alias("viral_rank"),
        F.coalesce(F.col("prev_viral") - F.col("viral_rank"), F.lit(0)).cast("double")
        .alias("rank_change"),
        "viral_days", "best_viral_rank", "viral_regions", "label",
        (F.col("dnum") + horizon <= last_day).alias("labelled"))


def fit_entry_model(examples: DataFrame):
    """A logistic regression of ``label`` on the viral features (Spark ML)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                                 regParam=0.01)]
    return Pipeline(stages=stages).fit(examples.where(F.col("labelled")))


def score(model, examples: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    return (model.transform(examples)
            .withColumn("score", vector_to_array("probability")[1])
            .drop("raw", "features", "rawPrediction", "probability", "prediction"))
