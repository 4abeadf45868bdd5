"""Recordings of one song: remixes, live takes, sped-up versions and re-releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hitparade.functions.text import normal_form_udf

# Words that mark a version where they stand in brackets or after a dash at the end of a title.
VERSION_WORDS = ("remix", "mix", "live", "acoustic", "sped up", "slowed", "edit", "version", "remaster", "remastered",
                 "instrumental", "demo", "deluxe", "feat", "ft", "featuring")
_WORD = r"\b(?:" + "|".join(VERSION_WORDS) + r")\b"
VERSION_PART = rf"(?:\s*[(\[][^()\[\]]*{_WORD}[^()\[\]]*[)\]]|\s+-\s[^-]*{_WORD}[^-]*)+$"


def song_versions(entries: DataFrame) -> DataFrame:
    """One row per track: its song, and the number of recordings that the song has.

    Tracks are one song when their titles are equal without version marks,
    case and spacing, and their first credited artist is the same. A track
    goes by its most frequent title and credit; without either it is a song of
    its own. ``song_id`` is the song's smallest ``track_url``.
    """
    named = entries.where(F.col("track_url").isNotNull()).groupBy("track_url", "title", "artist").agg(F.count("*").alias("n"))
    best = F.min(F.struct(F.col("title").isNull().alias("a"), F.col("artist").isNull().alias("b"), (-F.col("n")).alias("k"),
                          "title", "artist"))
    tracks = named.groupBy("track_url").agg(best.alias("best")).select("track_url", "best.title", "best.artist")
    plain = normal_form_udf(F.col("title"))
    tracks = (tracks.withColumn("plain", plain).withColumn("lead", normal_form_udf(F.split("artist", ", ")[0]))
              .withColumn("base", F.regexp_replace("plain", VERSION_PART, ""))
              .withColumn("song_title", F.when(F.col("base") == "", F.col("plain")).otherwise(F.col("base"))))
    songs = (tracks.where("song_title IS NOT NULL AND lead IS NOT NULL").groupBy("song_title", "lead")
             .agg(F.min("track_url").alias("song_id"), F.count("*").alias("recordings")))
    return tracks.join(songs, ["song_title", "lead"], "left").select(
        "track_url", "title", "artist", "song_title", F.coalesce("song_id", "track_url").alias("song_id"),
        F.coalesce("recordings", F.lit(1)).cast("bigint").alias("recordings"),
        F.coalesce(F.col("song_title") != F.col("plain"), F.lit(False)).alias("is_version"))
