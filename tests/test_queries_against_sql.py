"""Compare every query expressible in SQL against DuckDB, using the sample tables plus edge-case rows."""

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.odd_rows import write_empty_tables
from zonecast.plans import (
    audits,
    audits_sql,
    backtests,
    backtests_sql,
    datasets,
    datasets_sql,
    features,
    features_sql,
    market,
    market_sql,
    panels,
    panels_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    weather,
    weather_sql,
)

REFERENCE_SQL = {
    panels.build_zone_panel: panels_sql.ZONE_PANEL,
    panels.trips_standardized: panels_sql.STANDARDIZED_TRIPS,
    panels.trip_file_inventory: panels_sql.FILE_INVENTORY,
    panels.trip_quality_report: panels_sql.QUALITY_REPORT,
    panels.validated_zone_panel: panels_sql.VALIDATED_PANEL,
    panels.panel_supply_by_arrival: panels_sql.PANEL_BY_ARRIVAL,
    panels.panel_bin_widths: panels_sql.PANELS_BY_WIDTH,
    panels.panel_monthly_upsert: panels_sql.PANEL_WITH_DELIVERIES,
    panels.panel_file_withdrawal: panels_sql.WITHDRAWAL_CHANGES,
    features.zone_features: features_sql.ZONE_FEATURES,
    features.features_time_offsets: features_sql.TIME_OFFSET_FEATURES,
    features.dense_panel_features: features_sql.DENSE_FEATURES,
    features.rolling_demand_features: features_sql.TRAILING_DEMAND,
    features.features_incremental_refresh: features_sql.REFRESHED_FEATURES,
    features.neighbour_pressure: features_sql.NEIGHBOUR_PRESSURE,
    features.event_overlap: features_sql.EVENT_COUNTS,
    features.event_proximity: features_sql.EVENT_DISTANCES,
    features.inbound_drivers: features_sql.INBOUND_DRIVERS,
    features.waiting_riders: features_sql.WAITING_RIDERS,
    datasets.build_training_tables: datasets_sql.TRAINING_TABLES,
    datasets.resume_training_tables: datasets_sql.TRAINING_TABLES_BY_ZONE,
    datasets.design_matrix: datasets_sql.DESIGN_MATRIX,
    datasets.purged_time_split: datasets_sql.PURGED_SPLIT,
    datasets.split_summary: datasets_sql.SPLIT_SIZES,
    datasets.walk_forward_folds: datasets_sql.FOLD_MEMBERS,
    weather.build_city_weather: weather_sql.CITY_SERIES,
    weather.weather_response_audit: weather_sql.RESPONSE_AUDIT,
    weather.weather_samples: weather_sql.TIMED_SAMPLES,
    weather.weather_archive_upsert: weather_sql.HOURLY_ARCHIVE,
    weather.weather_resample: weather_sql.FILLED_SERIES,
    weather.weather_coverage_gaps: weather_sql.COVERAGE_GAPS,
    weather.panel_weather_local_time: weather_sql.PANEL_WITH_LOCAL_WEATHER,
    weather.panel_weather_by_zone: weather_sql.PANEL_WITH_ZONE_WEATHER,
    weather.rain_effect: weather_sql.RAIN_EFFECT,
    scoring.request_features: scoring_sql.REQUEST_FEATURES,
    scoring.request_range_check: scoring_sql.RANGE_FLAGS,
    scoring.score_form_entries: scoring_sql.FORM_SCORES,
    scoring.scenario_scores: scoring_sql.SCENARIO_SCORES,
    backtests.heuristic_panel_scores: backtests_sql.FORMULA_SCORES,
    backtests.heuristic_backtest: backtests_sql.FORMULA_ERRORS,
    backtests.surge_level_confusion: backtests_sql.LEVEL_CONFUSION,
    backtests.surge_onset_warnings: backtests_sql.ONSET_WARNINGS,
    backtests.key_factor_outcomes: backtests_sql.FACTOR_OUTCOMES,
    backtests.baseline_forecast_errors: backtests_sql.BASELINE_ERRORS,
    backtests.der_autocorrelation: backtests_sql.AUTOCORRELATION,
    backtests.feature_drift: backtests_sql.FEATURE_DRIFT,
    backtests.wait_and_fare_by_level: backtests_sql.WAITS_AND_FARES,
    audits.request_market_features: audits_sql.MARKET_AT_REQUEST,
    audits.request_input_skew: audits_sql.INPUT_SKEW,
    audits.target_gap_profile: audits_sql.TARGET_GAPS,
    audits.supply_timing_levels: audits_sql.SUPPLY_TIMING,
    audits.weather_alignment_error: audits_sql.WEATHER_ALIGNMENT,
    market.zone_week_profile: market_sql.WEEK_PROFILE,
    market.district_rollup: market_sql.DISTRICT_ROLLUP,
    market.top_shortage_zones: market_sql.TOP_SHORTAGES,
    market.surge_episodes: market_sql.SURGE_EPISODES,
    market.demand_spikes: market_sql.DEMAND_SPIKES,
    market.surge_level_outlook: market_sql.LEVEL_OUTLOOK,
    market.event_demand_uplift: market_sql.EVENT_UPLIFT,
    market.zone_flows: market_sql.HOURLY_FLOWS,
    market.approx_busiest_routes: market_sql.BUSIEST_ROUTES,
    streams.stream_zone_panel: panels_sql.ZONE_PANEL,
    streams.stream_closed_bins: streams_sql.ON_TIME_PANEL,
    streams.stream_sliding_demand: streams_sql.SLIDING_WINDOWS,
    streams.stream_zone_state: streams_sql.LATEST_ZONE_FEATURES,
    streams.stream_surge_alerts: streams_sql.SURGE_ALERTS,
    streams.stream_request_scores: streams_sql.REQUEST_SCORES,
    streams.stream_request_health: streams_sql.HOURLY_HEALTH,
    streams.stream_request_outcomes: streams_sql.REQUEST_OUTCOMES,
}

# Reports that return a fixed set of rows, and jobs that must handle empty writes.
EMPTY_INPUT_QUERIES = [
    panels.trip_quality_report,
    panels.panel_monthly_upsert,
    features.features_incremental_refresh,
    datasets.design_matrix,
    backtests.key_factor_outcomes,
    backtests.baseline_forecast_errors,
    backtests.der_autocorrelation,
    backtests.feature_drift,
    streams.stream_request_outcomes,
]


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, odd_dir, query):
    expected = run_sql(odd_dir, REFERENCE_SQL[query])
    assert expected.num_rows > 0
    assert_same_rows(query(spark, odd_dir), expected)


@pytest.mark.parametrize("query", EMPTY_INPUT_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql_on_empty_tables(spark, sample_dir, tmp_path, query):
    write_empty_tables(sample_dir, tmp_path)
    assert_same_rows(
        query(spark, str(tmp_path)), run_sql(str(tmp_path), REFERENCE_SQL[query])
    )
