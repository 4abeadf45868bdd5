"""The dashboard pages: headline tiles over the chart table and its breakdowns."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from hitparade.operators import approx, metrics, variants
from hitparade.operators.history import with_day
from hitparade.plans.cleaned import clean_entries
from hitparade.plans.sqlparts import with_clean
from hitparade.session import new_folder
from hitparade.sources.cache import CachedTable
from hitparade.sources.sinks import write_parquet
from hitparade.sources.tables import chart_entries, table_path

DASHBOARD_OVERVIEW_SQL = """
SELECT count(DISTINCT title) AS songs, count(DISTINCT artist) AS artists,
       count(DISTINCT region) AS regions,
       CAST(coalesce(sum(streams), 0) AS BIGINT) AS total_streams
FROM chart_entries
"""


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dashboard tiles over the whole chart table, repeats included."""
    return metrics.overview(chart_entries(spark, data_dir))


APPROX_OVERVIEW_SQL = DASHBOARD_OVERVIEW_SQL


def approx_overview(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """The dashboard tiles with sketch-based distinct counts for very large tables."""
    return metrics.approx_overview(chart_entries(spark, data_dir), lg_k)


REGION_OVERVIEW_SQL = with_clean("""
SELECT region, count(DISTINCT title) AS songs, count(DISTINCT artist) AS artists,
       count(DISTINCT track_url) AS tracks, count(*) AS entries,
       CAST(coalesce(sum(streams), 0) AS BIGINT) AS total_streams
FROM clean WHERE region IS NOT NULL GROUP BY region
""")


def region_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tiles per market over the clean history."""
    clean = clean_entries(spark, data_dir).where(F.col("region").isNotNull())
    return metrics.grouped_tiles(clean, ["region"], tracks=True).select(
        "region", "songs", "artists", "tracks", "entries", "total_streams")


DAILY_OVERVIEW_SQL = with_clean("""
SELECT day, count(DISTINCT title) AS songs, count(DISTINCT artist) AS artists,
       count(DISTINCT region) AS regions, count(*) AS entries,
       CAST(coalesce(sum(streams), 0) AS BIGINT) AS total_streams
FROM dated WHERE day IS NOT NULL GROUP BY day
""")


def daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tiles per chart day over the clean history."""
    clean = with_day(clean_entries(spark, data_dir))
    return metrics.grouped_tiles(clean, ["day"]).select(
        "day", "songs", "artists", "regions", "entries", "total_streams")


DASHBOARD_CACHE_REFRESH_SQL = """
SELECT 'cached' AS phase, count(DISTINCT title) AS songs, count(DISTINCT artist) AS artists,
       count(DISTINCT region) AS regions, CAST(coalesce(sum(streams), 0) AS BIGINT) AS total_streams
FROM chart_entries WHERE loaded_at < TIMESTAMP '2023-01-01 00:00:00'
UNION ALL
SELECT 'refreshed', count(DISTINCT title), count(DISTINCT artist), count(DISTINCT region),
       CAST(coalesce(sum(streams), 0) AS BIGINT)
FROM chart_entries
"""


def dashboard_cache_refresh(spark: SparkSession, data_dir: str,
                            cutoff: str = "2023-01-01 00:00:00",
                            table_dir: str | None = None) -> DataFrame:
    """Serve the tiles from a cached chart table, then see rows loaded later.

    The chart table folder first holds the rows loaded before ``cutoff``; the
    table is cached and the tiles computed from the cache. Then the later
    rows land in the folder as new files, the cache is invalidated and the
    table read again, and the tiles are computed once more. Each phase's
    tiles are checkpointed when computed, so the first is not recomputed
    from the refreshed table.
    """
    table_dir = table_dir or new_folder(spark, "dashboard_table")
    entries = chart_entries(spark, data_dir)
    limit = F.lit(cutoff).cast("timestamp_ntz")
    write_parquet(entries.where(F.col("loaded_at") < limit), table_dir, mode="append")
    shared = CachedTable(spark, "chart_table_" + uuid.uuid4().hex[:8],
                         lambda: spark.read.parquet(table_dir))
    cached = (metrics.overview(shared.load()).select(F.lit("cached").alias("phase"), "*")
              .checkpoint())
    write_parquet(entries.where(~(F.col("loaded_at") < limit)), table_dir, mode="append")
    refreshed = (metrics.overview(shared.invalidate())
                 .select(F.lit("refreshed").alias("phase"), "*").checkpoint())
    return cached.unionByName(refreshed)


def shared_chart_table(spark: SparkSession, data_dir: str) -> CachedTable:
    """The chart table both dashboard pages share, cached under a name tied to its source."""
    key = hashlib.sha1(table_path(data_dir, "chart_entries").encode("utf-8")).hexdigest()[:12]
    return CachedTable(spark, f"chart_entries_{key}", lambda: chart_entries(spark, data_dir))


def pro_dashboard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The professional page: the shared chart table, loaded once and cached."""
    return shared_chart_table(spark, data_dir).load()


def approx_daily_distinct(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Per chart day: exact rows, approximate distinct tracks and artists."""
    return approx.daily_distinct(clean_entries(spark, data_dir), lg_k)


def approx_streams_quantiles(spark: SparkSession, data_dir: str,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of top-chart streams per region."""
    return approx.streams_quantiles(clean_entries(spark, data_dir), accuracy)


APPROX_TOP_TITLES_SQL = with_clean("""
SELECT title, count(*) AS est_rows FROM clean WHERE title IS NOT NULL GROUP BY title
HAVING count(*) >= 0.01 * (SELECT count(*) FROM clean WHERE title IS NOT NULL)
""")


def approx_top_titles(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Titles that take at least ``share`` of all titled chart rows."""
    return approx.heavy_titles(clean_entries(spark, data_dir), share)


PRO_DASHBOARD_LOAD_SQL = "SELECT * FROM chart_entries"


def _norm_sql(col: str) -> str:
    return (f"trim(regexp_replace(replace(replace(lower(nfc_normalize({col})), 'ς', 'σ'), 'ß', 'ss'), "
            f"'\\s+', ' ', 'g'))")


CANONICAL_DASHBOARD_OVERVIEW_SQL = f"""
SELECT count(DISTINCT {_norm_sql('title')}) AS songs, count(DISTINCT {_norm_sql('artist')}) AS artists,
       count(DISTINCT {_norm_sql('region')}) AS regions,
       CAST(coalesce(sum(streams), 0) AS BIGINT) AS total_streams
FROM chart_entries
"""


def canonical_dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline tiles with spelling variants (case, spacing, Unicode form) counted once.

    Titles, artist strings and market names become (kind, value) rows that
    are reduced to distinct values (combined map-side), so the Python normal
    form runs once per value; the distinct normal forms are counted per
    kind. The stream total is an exact scalar aggregate.
    """
    entries = chart_entries(spark, data_dir)
    kinds = (("songs", "title"), ("artists", "artist"), ("regions", "region"))
    values = (entries.select(F.explode(F.array(*[
                  F.struct(F.lit(k).alias("kind"), F.col(c).alias("value")) for k, c in kinds]))
                  .alias("v"))
              .select("v.*").where(F.col("value").isNotNull()).distinct())
    counts = (values.select("kind", variants.normal_form_udf(F.col("value")).alias("norm"))
              .groupBy().pivot("kind", [k for k, _ in kinds]).agg(F.count_distinct("norm")))
    streams = entries.agg(metrics.total("streams")).scalar()
    return counts.select(*[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k, _ in kinds],
                         streams.alias("total_streams"))
