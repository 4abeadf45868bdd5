"""Operators checked against brute force, properties and round trips."""

import random

from pyspark.sql import Window, functions as F

from hitparade.operators import corrections, ordering
from hitparade.operators.history import clean_history, clean_stored_history
from hitparade.plans import dashboard, delivery
from hitparade.plans.publishing import refreshed
from hitparade.sources.csv_file import read_csv, with_position
from hitparade.sources.series_source import normal_series
from tests.conftest import duck


def test_number_rows_matches_a_window(spark):
    rnd = random.Random(7)
    # made-up rows: two very large groups and many small ones
    rows = [(rnd.choice(["a", "b"]) if i % 3 else f"g{i % 50}", rnd.randint(0, 30), f"t{i}")
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, n int, t string").repartition(7)
    got = ordering.number_rows(df, ["k"], [F.col("n").desc(), F.col("t")])
    w = Window.partitionBy("k").orderBy(F.col("n").desc(), F.col("t"))
    want = df.withColumn("position", F.row_number().over(w))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_dense_position_follows_file_order(spark, tmp_path):
    path = tmp_path / "big.csv"
    path.write_text("v\n" + "\n".join(str(i) for i in range(50_000)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = with_position(read_csv(spark, str(path)))
        assert df.rdd.getNumPartitions() > 1
        assert df.where(F.col("pos") != F.col("v")).count() == 0
        assert df.count() == 50_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_normal_series_is_repeatable_and_standard(spark):
    a = normal_series(spark, 20_000, ["Alice", "Bob"]).repartition(5)
    b = normal_series(spark, 20_000, ["Bob"])
    joined = a.join(b.withColumnRenamed("Bob", "Bob2"), "pos")
    assert joined.where(F.col("Bob") != F.col("Bob2")).count() == 0
    stats = a.agg(F.avg("Alice").alias("m"), F.stddev("Alice").alias("s")).first()
    assert abs(stats["m"]) < 0.05 and abs(stats["s"] - 1) < 0.05


def test_corrections_merge_is_idempotent(spark, sf001):
    entries = spark.read.parquet(f"{sf001}/chart_entries.parquet")
    fixes = spark.read.parquet(f"{sf001}/chart_corrections.parquet")
    once = corrections.merge_corrections(entries, fixes).checkpoint()
    twice = corrections.merge_corrections(once, fixes)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_clean_history_does_not_depend_on_partitioning(spark, sf001):
    entries = spark.read.parquet(f"{sf001}/chart_entries.parquet")
    a = clean_history(entries).collect()
    b = clean_history(entries.repartition(11)).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_incremental_load_restart_and_rerun(spark, sf001, scratch_dir):
    files = spark.read.parquet(f"{sf001}/chart_files.parquet")
    lines = spark.read.parquet(f"{sf001}/chart_lines.parquet")
    want = duck(sf001, delivery.CHART_CSV_INCREMENTAL_LOAD_SQL)
    loader = delivery.IncrementalLoad(spark, f"{scratch_dir}/state")
    loader.run(files, lines, stop_before_commit=True)  # stopped before its commit
    assert loader.rows().count() == 0
    loader.run(files, lines)
    assert loader.run(files, lines) is None  # nothing new the second time
    got = loader.rows().toPandas()
    assert len(got) == len(want)
    assert not got.duplicated(["file_id", "line_no"]).any()
    unloaded = set(loader.unloaded_report().toPandas()["file_name"])
    assert unloaded == set(loader.unloaded(files, lines).toPandas()["file_name"])
    assert unloaded.isdisjoint(set(got["file_name"]))


def test_null_and_present_counts_add_up(spark, odd):
    from hitparade.operators.profiling import column_profile, null_counts
    entries = spark.read.parquet(f"{odd}/chart_entries.parquet")
    n = entries.count()
    both = column_profile(entries).join(null_counts(entries), "column_name")
    assert both.where(F.col("non_null") + F.col("n_null") != n).count() == 0


def test_refreshed_tiles_equal_whole_table(spark, sf001):
    tiles = {r["phase"]: r.asDict() for r in dashboard.dashboard_cache_refresh(spark, sf001).collect()}
    whole = dashboard.dashboard_overview(spark, sf001).first().asDict()
    assert {k: v for k, v in tiles["refreshed"].items() if k != "phase"} == whole


def test_corrections_merge_rerun_writes_same_table(spark, sf001, scratch_dir):
    from hitparade.plans import history
    first = history.chart_corrections_merge(spark, sf001, f"{scratch_dir}/table").collect()
    second = history.chart_corrections_merge(spark, sf001, f"{scratch_dir}/table").collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, second), key=repr)


def test_cluster_conf_sizes_partitions():
    from hitparade.session import cluster_conf
    conf = cluster_conf(100 * (1 << 40), cores=4000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409_600
    assert cluster_conf(1 << 20, cores=8)["spark.sql.shuffle.partitions"] == "16"


def test_materialized_table_follows_its_source(spark, sf001, scratch_dir):
    from hitparade.sources.materialized import fingerprint, materialize
    source = f"{scratch_dir}/source"
    entries = spark.read.parquet(f"{sf001}/chart_entries.parquet")
    entries.limit(100).write.parquet(source)

    def build():
        return spark.read.parquet(source).select("entry_id")

    first = materialize(spark, "ids", [source], build).count()
    again = materialize(spark, "ids", [source], build).count()
    before = fingerprint(spark, [source])
    entries.limit(50).write.mode("append").parquet(source)
    assert fingerprint(spark, [source]) != before
    after = materialize(spark, "ids", [source], build).count()
    assert (first, again, after) == (100, 100, 150)


def test_cleaning_a_stored_table_moves_only_rows_that_may_go(spark, scratch_dir):
    """Made-up rows: one is stored twice, and the chart-day of region r3 was loaded again from file 99."""
    rows = spark.range(0, 2000, 1, 4).selectExpr(
        "id AS entry_id", "'2023-01-01' AS chart_date", "'r' || id % 7 AS region", "IF(id % 11 = 0, NULL, 'top') AS chart",
        "IF(id = 1994, 99L, 1L) AS file_id", "timestamp_ntz '2023-01-02' + make_interval(0, 0, 0, 0, 0, 0, id) AS loaded_at")
    rows.unionByName(rows.where("entry_id = 5")).write.parquet(f"{scratch_dir}/rows")
    stored = spark.read.parquet(f"{scratch_dir}/rows")
    found = [tuple(r) for r in clean_stored_history(stored).collect()]
    assert sorted(found, key=repr) == sorted(map(tuple, clean_history(stored).collect()), key=repr)
    left = set(found)
    untouched = [r for r in map(tuple, stored.collect()) if r in left and r[0] != 5 and r[0] != 1994]
    assert [r for r in found if r[0] != 5 and r[0] != 1994][:1000] == untouched[:1000]


def test_publishing_moves_only_rows_that_may_be_replaced(spark, scratch_dir):
    """Made-up rows: a new delivery replaces one chart-day, and a correction deletes one position."""
    rows = spark.range(0, 2000, 1, 4).selectExpr(
        "id AS entry_id", "date_format(date_add(date '2023-01-01', CAST(id % 100 AS INT)), 'yyyy-MM-dd') AS chart_date", "'r' || id % 7 AS region",
        "'top' AS chart", "CAST(id AS INT) AS rank", "'t' AS title", "'a' AS artist", "'u' AS track_url", "'NEW_ENTRY' AS trend",
        "id AS streams", "1L AS file_id", "timestamp_ntz '2023-06-01' AS loaded_at")
    rows.write.parquet(f"{scratch_dir}/rows")
    stored = spark.read.parquet(f"{scratch_dir}/rows")
    new = rows.where("entry_id = 8").withColumn("entry_id", F.lit(None).cast("bigint"))
    fix = rows.where("entry_id = 5").drop("entry_id", "file_id").withColumnRenamed("loaded_at", "corrected_at").selectExpr(
        "*", "'delete' AS action", "1L AS correction_id")
    found = [r.entry_id for r in refreshed(stored, new, fix).collect()]
    gone = {r.entry_id for r in rows.where("entry_id % 100 = 8 AND entry_id % 7 = 1 OR entry_id = 5").collect()}
    left = [r.entry_id for r in stored.collect() if r.entry_id not in gone]
    assert found[:1000] == left[:1000] and sorted(found, key=str) == sorted([*left, None], key=str)
