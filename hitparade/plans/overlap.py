"""Reports on what markets and artists share, and on how long new songs last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hitparade.operators import overlap, variants, versions
from hitparade.operators.history import with_day
from hitparade.plans.cleaned import clean_entries
from hitparade.plans.sqlparts import with_clean

# Top-chart rows under the main spelling of their market's name.
_MARKETS = """
, raw AS (SELECT region, count(*) AS n,
                 trim(regexp_replace(replace(replace(lower(nfc_normalize(region)), 'ς', 'σ'), 'ß', 'ss'),
                                     '\\s+', ' ', 'g')) AS norm
          FROM clean WHERE region IS NOT NULL GROUP BY region),
mains AS (SELECT norm, arg_min(region, (-n, region COLLATE "C")) AS market FROM raw GROUP BY norm),
tops AS (SELECT market AS region, track_url, day FROM dated JOIN raw ON dated.region = raw.region
         JOIN mains ON raw.norm = mains.norm WHERE chart = 'top' AND track_url IS NOT NULL)
"""


def _top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-chart rows with a track and a market, under the main spelling of the market's name."""
    clean = clean_entries(spark, data_dir)
    names = variants.canonical_values(clean, "region").select("region", "canonical")
    return (clean.where((F.col("chart") == "top") & F.col("track_url").isNotNull()).join(names, "region")
            .select(F.col("canonical").alias("region"), "track_url", "chart_date"))


DEBUT_COHORT_RETENTION_SQL = with_clean(_MARKETS + """
, days AS (SELECT DISTINCT region, track_url, day FROM tops WHERE day IS NOT NULL),
spans AS (SELECT region, min(day) AS f, max(day) AS l FROM days GROUP BY region),
debuts AS (SELECT d.region, track_url, min(day) AS debut, any_value(l) AS l FROM days d JOIN spans s ON d.region = s.region
           GROUP BY d.region, track_url HAVING min(day) > any_value(f)),
due AS (SELECT region, track_url, debut, unnest(range(0, (l - debut + 1) // 7)) AS week FROM debuts)
SELECT region, CAST(date_trunc('month', debut) AS DATE) AS cohort_month, CAST(week AS INTEGER) AS week, count(*) AS tracks,
       count(*) FILTER (WHERE charted) AS charting, count(*) FILTER (WHERE charted) / count(*) AS share
FROM (SELECT due.*, EXISTS (SELECT 1 FROM days WHERE days.region = due.region AND days.track_url = due.track_url
                            AND (days.day - due.debut) // 7 = due.week) AS charted FROM due)
GROUP BY ALL
""")


def debut_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the tracks that entered a market's top chart in a month, the share still charting in each later week."""
    return overlap.debut_retention(with_day(_top_rows(spark, data_dir)))


MARKET_CHART_SIMILARITY_SQL = with_clean(_MARKETS + """
, t AS (SELECT DISTINCT region, track_url FROM tops),
n AS (SELECT region, count(*) AS n FROM t GROUP BY region)
SELECT a.region AS market_a, b.region AS market_b, any_value(na.n) AS tracks_a, any_value(nb.n) AS tracks_b,
       count(*) AS shared_tracks, count(*) / (any_value(na.n) + any_value(nb.n) - count(*)) AS similarity
FROM t a JOIN t b ON a.track_url = b.track_url AND a.region COLLATE "C" < b.region COLLATE "C"
JOIN n na ON na.region = a.region JOIN n nb ON nb.region = b.region
GROUP BY a.region, b.region
""")


def market_chart_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of markets, how many top-chart tracks they share."""
    return overlap.market_similarity(_top_rows(spark, data_dir))


ARTIST_COLLABORATIONS_SQL = with_clean("""
, named AS (SELECT row_number() OVER () AS id, string_split(artist, ', ') AS names, track_url, streams, day
            FROM dated WHERE artist IS NOT NULL AND track_url IS NOT NULL),
one AS (SELECT DISTINCT id, track_url, streams, day, name FROM (SELECT *, unnest(names) AS name FROM named) WHERE name <> '')
SELECT a.name AS artist_a, b.name AS artist_b, count(DISTINCT a.track_url) AS tracks,
       CAST(coalesce(sum(a.streams), 0) AS BIGINT) AS total_streams, min(a.day) AS first_day
FROM one a JOIN one b ON a.id = b.id AND a.name COLLATE "C" < b.name COLLATE "C"
GROUP BY a.name, b.name
""")


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of artists credited together, with their joint tracks, streams and first chart day."""
    return overlap.collaborations(clean_entries(spark, data_dir))


def song_version_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track with the song it records, so that songs can be counted and ranked as songs."""
    return versions.song_versions(clean_entries(spark, data_dir))
