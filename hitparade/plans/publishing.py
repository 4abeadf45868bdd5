"""The whole refresh: history, new deliveries and corrections become one published chart table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from hitparade.functions.dates import chart_day
from hitparade.functions.text import normal_form_udf
from hitparade.operators import metrics
from hitparade.operators.corrections import POSITION, winning_corrections
from hitparade.operators.history import CHART_DAY, without
from hitparade.plans.cleaned import clean_entries
from hitparade.plans.delivery import CHART_CSV_INCREMENTAL_LOAD_SQL, chart_csv_incremental_load
from hitparade.plans.sqlparts import CLEAN_HISTORY, day_sql
from hitparade.session import new_folder
from hitparade.sources.cache import CachedTable
from hitparade.sources.sinks import VersionedTable
from hitparade.sources.tables import CHART_ENTRY_COLUMNS, chart_corrections, chart_files

_NORM = ("trim(regexp_replace(replace(replace(lower(nfc_normalize(region)), 'ς', 'σ'), 'ß', 'ss'), "
         "'\\s+', ' ', 'g'))")

CHART_HISTORY_PUBLISH_SQL = f"""
WITH al AS (
  SELECT *, false AS fresh FROM ({CLEAN_HISTORY})
  UNION ALL BY NAME
  SELECT CAST(NULL AS BIGINT) AS entry_id, l.* EXCLUDE (line_no, file_name), f.delivered_at AS loaded_at, true AS fresh
  FROM ({CHART_CSV_INCREMENTAL_LOAD_SQL}) l JOIN chart_files f ON l.file_id = f.file_id),
mains AS (SELECT norm, arg_min(region, (-n, region COLLATE "C")) AS main
          FROM (SELECT region, {_NORM} AS norm, count(*) AS n FROM al WHERE region IS NOT NULL GROUP BY region) GROUP BY norm),
r AS (SELECT entry_id, {day_sql()} AS chart_date, coalesce(main, region) AS region, chart, rank, title, artist, track_url, trend,
             streams, file_id, loaded_at, fresh FROM al LEFT JOIN mains ON {_NORM} = mains.norm),
c AS (SELECT * FROM (SELECT action, {day_sql()} AS chart_date, coalesce(main, region) AS region, chart, rank, title, artist, track_url,
                            trend, streams, corrected_at, correction_id
                     FROM chart_corrections LEFT JOIN mains ON {_NORM} = mains.norm) WHERE chart_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY chart_date, region, chart, rank ORDER BY corrected_at DESC, correction_id DESC) = 1)
SELECT r.* EXCLUDE (fresh), CAST(NULL AS BIGINT) AS correction_id FROM r
WHERE (fresh OR NOT EXISTS (SELECT 1 FROM r n WHERE n.fresh AND n.chart_date = r.chart_date AND n.region = r.region AND n.chart = r.chart))
  AND NOT EXISTS (SELECT 1 FROM c WHERE c.chart_date = r.chart_date AND c.region = r.region AND c.chart = r.chart AND c.rank = r.rank)
UNION ALL
SELECT NULL, chart_date, region, chart, rank, title, artist, track_url, trend, streams, NULL, corrected_at, correction_id
FROM c WHERE action = 'upsert'
"""


def market_names(rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """``region`` and ``main``: each spelling of a market and the one that most ``rows`` use.

    Markets that only corrections name are left out. The normal form runs once per spelling.
    """
    used = rows.groupBy("region").agg(F.count("*").alias("n"))
    spellings = (used.unionByName(corrections.select("region", F.lit(0).cast("bigint").alias("n")))
                 .where(F.col("region").isNotNull()).groupBy("region").agg(F.max("n").alias("n"))
                 .withColumn("norm", normal_form_udf(F.col("region"))))
    mains = (spellings.where("n > 0").groupBy("norm")
             .agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("region").alias("v")))["v"].alias("main")))
    return spellings.join(mains, "norm").select("region", "main")


def refreshed(history: DataFrame, loaded: DataFrame, corrections: DataFrame) -> DataFrame:
    """History with newly loaded chart-days in place of old ones, clean days and markets, and corrections applied.

    The spellings of market names are few and are broadcast. Of the stored rows only
    those are shuffled that a new chart-day or a correction may replace.
    """
    loaded = loaded.select(*CHART_ENTRY_COLUMNS)
    names = F.broadcast(market_names(history.unionByName(loaded), corrections))

    def cleaned(df: DataFrame) -> DataFrame:
        return (df.join(names, "region", "left").withColumn("region", F.coalesce("main", "region")).drop("main")
                .withColumn("chart_date", chart_day(F.col("chart_date"))))

    old, new = cleaned(history), cleaned(loaded)
    winners = winning_corrections(cleaned(corrections).where(F.col("chart_date").isNotNull()))
    corrected = winners.select(*POSITION)
    kept = without(old, new.select(*CHART_DAY).distinct(), corrected).unionByName(without(new, corrected))
    upserts = (winners.where("action = 'upsert'").withColumnRenamed("corrected_at", "loaded_at")
               .withColumn("entry_id", F.lit(None).cast("bigint")).withColumn("file_id", F.lit(None).cast("bigint")))
    columns = [*CHART_ENTRY_COLUMNS, "correction_id"]
    return kept.withColumn("correction_id", F.lit(None).cast("bigint")).select(*columns).unionByName(upserts.select(*columns))


def chart_history_publish(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Publish the refreshed chart table and serve both dashboard pages from one cached copy.

    The table is written as the next version below ``table_root`` (a new work
    folder by default); then the cached copy of the version before is dropped.
    The user page's tiles are written beside it from the new copy, which is
    also what the professional page gets: the returned table.
    """
    root = table_root or new_folder(spark, "published_charts")
    delivered = chart_files(spark, data_dir).select("file_id", F.col("delivered_at").alias("loaded_at"))
    loaded = (chart_csv_incremental_load(spark, data_dir).join(delivered, "file_id")
              .withColumn("entry_id", F.lit(None).cast("bigint")))
    table = VersionedTable(spark, f"{root}/charts")
    table.replace(refreshed(clean_entries(spark, data_dir), loaded, chart_corrections(spark, data_dir)))
    pages = CachedTable(spark, "published_" + hashlib.sha1(root.encode()).hexdigest()[:12], table.read)
    VersionedTable(spark, f"{root}/tiles").replace(metrics.overview(pages.invalidate()))
    return pages.load()
