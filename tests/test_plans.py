"""Physical plans: pushdown, single scans, no Python in hot paths, no single-task windows."""

from hitparade.operators.tracks import with_prev_rank
from hitparade.plans import charts, dashboard, delivery, exploration, history, series


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_reach_the_scan(spark, sf01):
    text = plan(exploration.streams_above_threshold(spark, sf01))
    assert "GreaterThan(streams,2000000)" in text
    text = plan(dashboard.dashboard_overview(spark, sf01))
    schema = text.split("ReadSchema: struct<")[1].split(">")[0]
    assert sorted(f.split(":")[0] for f in schema.split(",")) == [
        "artist", "region", "streams", "title"]


def test_profiles_scan_once(spark, sf01):
    for df in (exploration.column_profile(spark, sf01), exploration.null_counts(spark, sf01),
               dashboard.dashboard_overview(spark, sf01)):
        assert plan(df).count("FileScan parquet") == 1


def test_no_python_udfs_in_table_jobs(spark, sf01):
    jobs = [dashboard.daily_overview, charts.track_longest_streak, charts.daily_rank_movement,
            history.chart_corrections_merge, delivery.chart_line_quarantine_summary,
            series.series_rolling_mean, charts.artist_daily_positions]
    for job in jobs:
        text = plan(job(spark, sf01))
        assert "EvalPython" not in text and "PythonUDF" not in text, job.__name__


def test_spelling_variants_normalize_distinct_values_only(spark, sf01):
    text = plan(charts.title_spelling_variants(spark, sf01))
    assert "ArrowEvalPython" in text
    # the Python step runs after the per-title aggregation
    assert text.index("ArrowEvalPython") < text.rindex("HashAggregate")


def test_rolling_mean_has_no_single_partition_window(spark, sf01):
    text = plan(series.series_rolling_mean(spark, sf01))
    assert "SinglePartition" not in text


def test_aggregations_run_in_generated_code(spark, sf01):
    df = dashboard.dashboard_overview(spark, sf01)
    df.collect()
    assert "codegen id" in df_formatted(df)


def df_formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_distinct_values_are_counted_one_column_at_a_time(spark, sf01):
    assert "Expand" not in plan(exploration.distinct_counts(spark, sf01))


def test_best_ranks_of_the_day_before_are_shuffled_once(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/chart_entries.parquet")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert plan(with_prev_rank(rows)).count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
