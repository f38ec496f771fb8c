"""DuckDB SQL for the results of the queries in ``streams`` after all input has been processed."""

from zonecast.plans.inputs_sql import (
    FEATURES_CTE,
    PANEL_CTE,
    TRIPS_CTE,
    advice,
    build_features_sql,
    surge_level_sql,
    build_panel_sql,
)
from zonecast.plans.scoring_sql import REQUESTS_CTE

ON_TIME_PANEL = f"""WITH {TRIPS_CTE}, on_time AS (SELECT * FROM trips WHERE strftime(pickup_ts, '%Y-%m') = file_month)
SELECT * EXCLUDE (supply_elasticity) FROM ({build_panel_sql("on_time")})"""

SLIDING_WINDOWS = f"""WITH {TRIPS_CTE}, shifted AS (
    SELECT pickup_zone, dropoff_zone, pickup_ts - to_minutes(unnest([0, 15, 30, 45])) AS pickup_ts FROM trips)
SELECT zone, time_bin AS span_start, time_bin + INTERVAL 1 HOUR AS span_end, demand, supply, der
FROM ({build_panel_sql("shifted")})"""

LATEST_ZONE_FEATURES = f"""WITH {PANEL_CTE}, so_far AS (SELECT * FROM panel WHERE time_bin < '2025-04-01')
SELECT * EXCLUDE (target_der) FROM ({build_features_sql("so_far")}) WHERE target_der IS NULL"""

SURGE_ALERTS = f"""WITH {FEATURES_CTE}
SELECT zone, time_bin, IF(der >= 1.5, 'raise', 'clear') AS alert, der, lag_der_1 AS previous_der
FROM features WHERE (der >= 1.5) <> (coalesce(lag_der_1, 0) >= 1.5)"""

REQUEST_SCORES = f"""WITH {REQUESTS_CTE}
SELECT request_id, received_at, prediction, {surge_level_sql("prediction")} AS surge_level, {advice("prediction")} AS advice
FROM accepted"""

HOURLY_HEALTH = f"""WITH {REQUESTS_CTE}
SELECT date_trunc('hour', log.received_at) AS hour_start, count(*) AS deliveries,
       count(DISTINCT request_id) AS requests, count(DISTINCT request_id) FILTER (flagged IS NULL) AS invalid_requests,
       count(DISTINCT request_id) FILTER (len(flagged) > 0) AS out_of_range_requests
FROM api_requests log LEFT JOIN accepted USING (request_id) GROUP BY 1"""

REQUEST_OUTCOMES = f"""WITH {PANEL_CTE}, {REQUESTS_CTE}, asked AS (
    SELECT request_id, zone_id AS zone,
           time_bucket(INTERVAL 15 MINUTE, received_at) + INTERVAL 15 MINUTE AS forecast_bin, prediction
    FROM accepted WHERE zone_id IS NOT NULL)
SELECT asked.*, der AS actual_der, abs(der - prediction) AS abs_error
FROM asked LEFT JOIN panel ON panel.zone = asked.zone AND time_bin = forecast_bin"""
