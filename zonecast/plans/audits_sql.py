"""DuckDB SQL for the queries in ``audits``."""

from zonecast.plans.inputs_sql import (
    CITY_WEATHER_CTE,
    FEATURES_CTE,
    PANEL_CTE,
    surge_level_sql,
    build_panel_sql,
)
from zonecast.plans.scoring_sql import REQUESTS_CTE
from zonecast.plans.weather_sql import HOURLY_WEATHER_CTE, UTC_HOURS_CTE

_MARKET_FEATURES = [
    "supply_elasticity",
    "lag_der_1",
    "lag_der_2",
    "demand_velocity",
    "lag_demand_velocity_1",
]
_CLOSED_BIN_JOIN = (
    "features f ON zone = zone_id AND received_at >= time_bin + INTERVAL 15 MINUTE"
)

MARKET_AT_REQUEST = f"""WITH {FEATURES_CTE}
SELECT DISTINCT request_id, received_at, zone_id AS zone, time_bin, {", ".join(_MARKET_FEATURES)}
FROM api_requests ASOF LEFT JOIN {_CLOSED_BIN_JOIN} WHERE zone_id IS NOT NULL"""

INPUT_SKEW = f"""WITH {FEATURES_CTE}, {REQUESTS_CTE}, compared AS (
    SELECT unnest({_MARKET_FEATURES}) AS feature, unnest([{", ".join(f"a.{name}" for name in _MARKET_FEATURES)}]) AS claimed,
           unnest([{", ".join(f"f.{name}" for name in _MARKET_FEATURES)}]) AS actual
    FROM accepted a ASOF JOIN {_CLOSED_BIN_JOIN})
SELECT feature, count(*) AS requests, avg(claimed) AS mean_claimed, avg(actual) AS mean_actual,
       avg(abs(claimed - actual)) AS mae, count(*) FILTER (claimed > actual) / count(*) AS overstated_share
FROM compared WHERE actual IS NOT NULL GROUP BY feature"""

TARGET_GAPS = f"""WITH {PANEL_CTE}, gaps AS (
    SELECT zone, date_diff('minute', time_bin, lead(time_bin) OVER (PARTITION BY zone ORDER BY time_bin)) AS gap
    FROM panel QUALIFY gap IS NOT NULL)
SELECT zone, count(*) AS labelled_rows, count(*) FILTER (gap = 15) / count(*) AS next_bin_share,
       count(*) FILTER (gap > 60) / count(*) AS over_an_hour_share, max(gap)::DOUBLE AS longest_gap_minutes
FROM gaps GROUP BY zone"""

SUPPLY_TIMING = f"""WITH {PANEL_CTE}, by_arrival AS ({build_panel_sql("trips", supply_ts="dropoff_ts")})
SELECT {surge_level_sql("p.der")} AS level_by_pickup, {surge_level_sql("a.der")} AS level_by_arrival,
       count(*) AS panel_rows, sum(p.demand)::BIGINT AS demand
FROM panel p JOIN by_arrival a USING (zone, time_bin) WHERE p.demand > 0 GROUP BY ALL"""

WEATHER_ALIGNMENT = f"""WITH {PANEL_CTE}, {HOURLY_WEATHER_CTE}, {UTC_HOURS_CTE}, {CITY_WEATHER_CTE}
SELECT time_bin::DATE AS "day", count(*) AS panel_rows, avg(abs(g.temp - t.temp)) AS temp_mae,
       avg(abs(g.precip - t.precip)) AS precip_mae,
       count(*) FILTER (t.precip > 1 AND g.precip <= 1) AS missed_rain_rows,
       count(*) FILTER (t.precip <= 1 AND g.precip > 1) AS false_rain_rows
FROM local_weather t JOIN city_weather g USING (time_bin)
WHERE t.temp + t.precip + g.temp + g.precip IS NOT NULL GROUP BY ALL"""
