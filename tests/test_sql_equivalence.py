"""Every job with an exact definition, compared with its DuckDB statement.

Runs on the sf0.01 tables and on the small ``odd`` tables (nulls, repeated
rows and keys).
"""

import pytest

from hitparade.plans import charts, dashboard, delivery, exploration, history, overlap, publishing, series
from tests.conftest import duck
from tests.rowcompare import assert_same

CASES = [
    (dashboard.dashboard_overview, dashboard.DASHBOARD_OVERVIEW_SQL),
    (dashboard.region_overview, dashboard.REGION_OVERVIEW_SQL),
    (dashboard.daily_overview, dashboard.DAILY_OVERVIEW_SQL),
    (dashboard.canonical_dashboard_overview, dashboard.CANONICAL_DASHBOARD_OVERVIEW_SQL),
    (dashboard.dashboard_cache_refresh, dashboard.DASHBOARD_CACHE_REFRESH_SQL),
    (dashboard.approx_top_titles, dashboard.APPROX_TOP_TITLES_SQL),
    (dashboard.pro_dashboard_load, dashboard.PRO_DASHBOARD_LOAD_SQL),
    (charts.chart_day_table, charts.CHART_DAY_TABLE_SQL),
    (charts.track_peak_streams, charts.TRACK_PEAK_STREAMS_SQL),
    (charts.canonical_region_overview, charts.CANONICAL_REGION_OVERVIEW_SQL),
    (exploration.chart_shape, exploration.CHART_SHAPE_SQL),
    (exploration.column_profile, exploration.COLUMN_PROFILE_SQL),
    (exploration.null_counts, exploration.NULL_COUNTS_SQL),
    (exploration.distinct_counts, exploration.DISTINCT_COUNTS_SQL),
    (exploration.streams_above_threshold, exploration.STREAMS_ABOVE_THRESHOLD_SQL),
    (exploration.title_exact_match, exploration.TITLE_EXACT_MATCH_SQL),
    (exploration.title_counts_by_chart, exploration.TITLE_COUNTS_BY_CHART_SQL),
    (exploration.whole_row_counts_by_title, exploration.WHOLE_ROW_COUNTS_BY_TITLE_SQL),
    (exploration.chart_head, exploration.CHART_HEAD_SQL),
    (exploration.chart_tail, exploration.CHART_TAIL_SQL),
    (history.chart_entries_dedup, history.CHART_ENTRIES_DEDUP_SQL),
    (history.chart_history_as_of, history.CHART_HISTORY_AS_OF_SQL),
    (history.reloaded_chart_days, history.RELOADED_CHART_DAYS_SQL),
    (history.duplicate_entry_report, history.DUPLICATE_ENTRY_REPORT_SQL),
    (history.late_entry_report, history.LATE_ENTRY_REPORT_SQL),
    (history.bad_chart_dates, history.BAD_CHART_DATES_SQL),
    (history.chart_corrections_merge, history.CHART_CORRECTIONS_MERGE_SQL),
    (history.region_streams_after_corrections, history.REGION_STREAMS_AFTER_CORRECTIONS_SQL),
    (delivery.chart_csv_load, delivery.CHART_CSV_LOAD_SQL),
    (delivery.chart_line_quarantine_summary, delivery.CHART_LINE_QUARANTINE_SUMMARY_SQL),
    (delivery.chart_csv_schema_inference, delivery.CHART_CSV_SCHEMA_INFERENCE_SQL),
    (delivery.chart_delivery_reconciliation, delivery.CHART_DELIVERY_RECONCILIATION_SQL),
    (delivery.chart_csv_incremental_load, delivery.CHART_CSV_INCREMENTAL_LOAD_SQL),
    (publishing.chart_history_publish, publishing.CHART_HISTORY_PUBLISH_SQL),
    (delivery.chart_redelivery_changes, delivery.CHART_REDELIVERY_CHANGES_SQL),
    (overlap.debut_cohort_retention, overlap.DEBUT_COHORT_RETENTION_SQL),
    (overlap.market_chart_similarity, overlap.MARKET_CHART_SIMILARITY_SQL),
    (overlap.artist_collaborations, overlap.ARTIST_COLLABORATIONS_SQL),
    (series.series_rolling_mean, series.SERIES_ROLLING_MEAN_SQL),
    (series.series_long_form, series.SERIES_LONG_FORM_SQL),
    (series.series_missing_counts, series.SERIES_MISSING_COUNTS_SQL),
    (series.missing_cell_mask, series.MISSING_CELL_MASK_SQL),
    (series.drop_incomplete_rows, series.DROP_INCOMPLETE_ROWS_SQL),
    (series.series_smoothing_view, series.SERIES_SMOOTHING_VIEW_SQL),
    (series.smoothed_series_view, series.SMOOTHED_SERIES_VIEW_SQL),
] + [(getattr(charts, name), getattr(charts, name.upper() + "_SQL")) for name in (
    "top_titles_by_streams", "artist_stream_share_by_region", "track_chart_runs",
    "track_longest_streak", "new_entries_per_day", "top10_stream_concentration",
    "rank_stream_curve", "monthly_distinct_titles", "title_spelling_variants",
    "region_spelling_variants", "track_identity_conflicts", "streams_rank_order_violations",
    "region_coverage_gaps", "missing_streams_report", "chart_day_completeness",
    "daily_rank_movement", "biggest_climbers", "trend_consistency_check", "number_one_days",
    "track_debuts", "region_daily_streams_smoothed", "track_rolling_streams",
    "weekly_streams_change", "track_region_spread", "viral_to_top_lag",
    "artist_first_chart_day", "one_hit_artists", "artist_daily_positions",
    "trend_mix_by_month", "artist_song_counts")]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01).toPandas(), duck(sf01, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd).toPandas(), duck(odd, sql))
