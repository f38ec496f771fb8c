"""Shared DuckDB CTEs and SQL builders for the other ``*_sql`` modules.

The SQL implements the definitions directly (two counts and a full join, range joins, recursion) and
shares no code or constants with the Spark operators, so it can validate them independently.
"""


def der_sql(demand: str = "demand", supply: str = "supply") -> str:
    return f"CASE WHEN {supply} = 0 THEN 1 ELSE ({demand})::DOUBLE / {supply} END"


def case_by_level_sql(ratio: str, *values: str) -> str:
    when_clauses = " ".join(
        f"WHEN {ratio} < {threshold}::DOUBLE THEN '{value}'"
        for threshold, value in zip((0.8, 1.2, 1.5, 2), values)
    )
    return f"CASE {when_clauses} ELSE '{values[-1]}' END"


def surge_level_sql(ratio: str) -> str:
    return case_by_level_sql(
        ratio, "Low Demand", "Normal", "Moderate Surge", "High Surge", "Extreme Surge"
    )


def advice(ratio: str) -> str:
    codes = (
        "reduce_drivers",
        "normal_operations",
        "activate_drivers",
        "surge_pricing",
        "max_surge_pricing",
    )
    return case_by_level_sql(ratio, *codes)


def formula_sql(
    elasticity: str = "supply_elasticity", velocity: str = "demand_velocity"
) -> str:
    return f"""0.4::DOUBLE * lag_der_1 + 0.2::DOUBLE * lag_der_2 + 0.3::DOUBLE * {elasticity}
        + 0.1::DOUBLE * ({velocity} / 10::DOUBLE)"""


def build_panel_sql(
    trips_table: str, supply_ts: str = "pickup_ts", minutes: int = 15
) -> str:
    return f"""
    SELECT *, CASE WHEN demand = 0 THEN 0 ELSE supply::DOUBLE / demand END AS supply_elasticity, {der_sql()} AS der
    FROM (
        SELECT zone, time_bin, coalesce(d.n, 0) AS demand, coalesce(s.n, 0) AS supply
        FROM (SELECT pickup_zone AS zone, time_bucket(INTERVAL {minutes} MINUTE, pickup_ts) AS time_bin, count(*) AS n
              FROM {trips_table} GROUP BY ALL) d
        FULL JOIN (SELECT dropoff_zone AS zone, time_bucket(INTERVAL {minutes} MINUTE, {supply_ts}) AS time_bin,
                          count(*) AS n
                   FROM {trips_table} GROUP BY ALL) s USING (zone, time_bin)
    ) WHERE zone IS NOT NULL AND time_bin IS NOT NULL"""


def build_features_sql(panel_table: str) -> str:
    return f"""
    SELECT *, lag(demand_velocity) OVER (PARTITION BY zone ORDER BY time_bin) AS lag_demand_velocity_1
    FROM (
        SELECT *, lead(der) OVER w AS target_der, lag(der) OVER w AS lag_der_1, lag(der, 2) OVER w AS lag_der_2,
               demand - lag(demand) OVER w AS demand_velocity
        FROM {panel_table} WINDOW w AS (PARTITION BY zone ORDER BY time_bin))"""


def present(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value}::DOUBLE END"


TRIPS_CTE = """trips AS (
    SELECT 'yellow' AS feed, file_month, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
           pulocationid AS pickup_zone, dolocationid AS dropoff_zone
    FROM yellow_trips
    UNION ALL
    SELECT 'fhvhv', file_month, pickup_datetime, dropoff_datetime, pulocationid, dolocationid FROM fhvhv_trips)"""

PANEL_CTE = f"{TRIPS_CTE}, panel AS ({build_panel_sql('trips')})"

FEATURES_CTE = f"""{PANEL_CTE}, features AS (
    SELECT *, IF(time_bin < '2025-02-15', 'train', 'test') AS split FROM ({build_features_sql("panel")}))"""

CITY_WEATHER_CTE = f"""city_values AS (
    SELECT generate_subscripts(precipitation, 1) - 1 AS i, unnest(temperature_2m) AS t, unnest(precipitation) AS p
    FROM (SELECT * FROM weather_responses
          WHERE location_id = 'city' AND start_epoch_s = 1735689600 AND end_epoch_s = 1743465600
            AND len(temperature_2m) = 2160 AND len(precipitation) = 2160
          ORDER BY response_id LIMIT 1)
), city_weather AS (
    SELECT TIMESTAMP '2025-01-01' + to_minutes(15 * k) AS time_bin, {present("t")} AS temp, {present("p")} AS precip
    FROM range(8641) bins(k) JOIN city_values ON i = k * 2159 // 8640)"""

DESIGN_CTE = f"""{FEATURES_CTE}, {CITY_WEATHER_CTE}, design AS (
    SELECT zone, time_bin, split, supply_elasticity, lag_der_1, lag_der_2, demand_velocity, lag_demand_velocity_1,
           temp, precip, sin(2 * pi() * hour(time_bin) / 24) AS hour_sin,
           cos(2 * pi() * hour(time_bin) / 24) AS hour_cos, target_der
    FROM features JOIN city_weather USING (time_bin)
    WHERE lag_der_2 IS NOT NULL AND target_der IS NOT NULL AND temp IS NOT NULL AND precip IS NOT NULL)"""

NEIGHBOURS_CTE = """neighbours AS (
    SELECT zone_id AS zone, neighbour_id AS neighbour FROM zone_borders WHERE zone_id <> neighbour_id
    UNION SELECT neighbour_id, zone_id FROM zone_borders WHERE zone_id <> neighbour_id)"""

SESSIONS_CTE = """sessions AS (
    SELECT DISTINCT event_id, zone_id AS zone, start_ts, end_ts FROM scheduled_events
    WHERE zone_id IS NOT NULL AND end_ts > start_ts)"""
