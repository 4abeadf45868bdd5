"""What markets, artists and weeks have in common: shared tracks, joint credits, staying power."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hitparade.functions.dates import chart_day, month_start


def debut_retention(charted: DataFrame) -> DataFrame:
    """Per region, debut month and week since the debut: tracks that could chart and that did.

    ``charted`` has ``region``, ``track_url`` and ``day``. Tracks of a region's
    first day are left out, as they may be older. Only weeks that end by the
    region's last day count. Cohort sizes come from counts per debut day, so
    no track is repeated per week.
    """
    days = charted.select("region", "track_url", "day").distinct()
    spans = days.groupBy("region").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    debuts = (days.groupBy("region", "track_url").agg(F.min("day").alias("debut"))
              .join(spans, "region").where("debut > first")
              .withColumn("weeks", F.expr("CAST((datediff(last, debut) + 1) DIV 7 AS INT)")).where("weeks > 0")
              .select("region", "track_url", "debut", "weeks", month_start(F.col("debut")).alias("cohort_month")))
    cohort = ["region", "cohort_month", "week"]
    sizes = (debuts.groupBy("region", "cohort_month", "weeks").count()
             .select("region", "cohort_month", "count", F.explode(F.expr("sequence(0, weeks - 1)")).alias("week"))
             .groupBy(*cohort).agg(F.sum("count").alias("tracks")))
    seen = (days.join(debuts, ["region", "track_url"])
            .withColumn("week", F.expr("CAST(datediff(day, debut) DIV 7 AS INT)")).where("week < weeks")
            .select(*cohort, "track_url").distinct().groupBy(*cohort).agg(F.count("*").alias("charting")))
    charting = F.coalesce("charting", F.lit(0).cast("bigint"))
    return sizes.join(seen, cohort, "left").select(
        *cohort, "tracks", charting.alias("charting"), (charting / F.col("tracks")).alias("share"))


def market_similarity(charted: DataFrame) -> DataFrame:
    """Pairs of markets with a track in common, and how alike their sets of tracks are.

    Tracks that chart in the same markets are counted together before pairs
    are made, so the pairs grow with the different sets of markets and not
    with the tracks.
    """
    tracks = charted.select("region", "track_url").distinct()
    sizes = tracks.groupBy("region").agg(F.count("*").alias("n"))
    together = (tracks.groupBy("track_url").agg(F.sort_array(F.collect_list("region")).alias("markets"))
                .where(F.size("markets") > 1).groupBy("markets").agg(F.count("*").alias("n")))
    shared = (together.select("n", "markets", F.posexplode("markets").alias("at", "market_a"))
              .select("n", "market_a", F.explode(F.expr("slice(markets, at + 2, size(markets))")).alias("market_b"))
              .groupBy("market_a", "market_b").agg(F.sum("n").alias("shared_tracks")))
    return (shared.join(sizes.toDF("market_a", "tracks_a"), "market_a").join(sizes.toDF("market_b", "tracks_b"), "market_b")
            .select("market_a", "market_b", "tracks_a", "tracks_b", "shared_tracks",
                    (F.col("shared_tracks") / (F.col("tracks_a") + F.col("tracks_b") - F.col("shared_tracks"))).alias("similarity")))


def collaborations(entries: DataFrame) -> DataFrame:
    """Pairs of artists credited together, with their joint tracks, streams and first chart day.

    Rows are summed per credit and track first; names are split and paired
    only after that.
    """
    credits = (entries.where(F.col("track_url").isNotNull() & F.col("artist").contains(", "))
               .groupBy("artist", "track_url")
               .agg(F.sum("streams").alias("streams"), F.min(chart_day(F.col("chart_date"))).alias("day")))
    names = F.sort_array(F.array_distinct(F.filter(F.split("artist", ", "), lambda name: name != "")))
    pairs = (credits.withColumn("names", names)
             .select("track_url", "streams", "day", "names", F.posexplode("names").alias("at", "artist_a"))
             .select("track_url", "streams", "day", "artist_a",
                     F.explode(F.expr("slice(names, at + 2, size(names))")).alias("artist_b")))
    per_track = (pairs.groupBy("artist_a", "artist_b", "track_url")
                 .agg(F.sum("streams").alias("streams"), F.min("day").alias("day")))
    return per_track.groupBy("artist_a", "artist_b").agg(
        F.count("*").alias("tracks"), F.coalesce(F.sum("streams"), F.lit(0)).alias("total_streams"),
        F.min("day").alias("first_day"))
