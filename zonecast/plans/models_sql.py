"""DuckDB SQL for the training and scoring inputs of the queries in ``models``."""

from zonecast.plans.features_sql import CLOCK_OFFSET_SELECT, ACTIVE_EVENTS_SELECT
from zonecast.plans.inputs_sql import (
    CITY_WEATHER_CTE,
    FEATURES_CTE,
    SESSIONS_CTE,
    TRIPS_CTE,
    build_panel_sql,
)
from zonecast.plans.weather_sql import HOURLY_WEATHER_CTE, UTC_HOURS_CTE

EXTENDED_ROWS = f"""WITH {TRIPS_CTE}, panel AS ({build_panel_sql("trips", supply_ts="dropoff_ts")}),
{HOURLY_WEATHER_CTE}, {UTC_HOURS_CTE}, {SESSIONS_CTE}
SELECT zone, time_bin, supply_elasticity, lag_der_1, lag_der_2, demand_velocity, lag_demand_velocity_1, temp, precip,
       sin(2 * pi() * hour(time_bin) / 24) AS hour_sin, cos(2 * pi() * hour(time_bin) / 24) AS hour_cos,
       lag_demand_1, lag_demand_2, event_count, target_der
FROM local_weather JOIN ({CLOCK_OFFSET_SELECT}) USING (zone, time_bin) JOIN ({ACTIVE_EVENTS_SELECT}) USING (zone, time_bin)
WHERE lag_der_1 + lag_der_2 + temp + precip + target_der IS NOT NULL"""

LATEST_SCORABLE_ROWS = f"""WITH {FEATURES_CTE}, {CITY_WEATHER_CTE}
SELECT zone, max(time_bin) AS time_bin, max(time_bin) + INTERVAL 15 MINUTE AS forecast_bin, max_by(der, time_bin) AS der
FROM features JOIN city_weather USING (time_bin) WHERE lag_der_2 + temp + precip IS NOT NULL GROUP BY zone"""
