"""DuckDB SQL for the queries in ``features``."""

from zonecast.plans.inputs_sql import (
    FEATURES_CTE,
    NEIGHBOURS_CTE,
    PANEL_CTE,
    SESSIONS_CTE,
    TRIPS_CTE,
    der_sql,
    build_features_sql,
    build_panel_sql,
)

ZONE_FEATURES = f"""WITH {FEATURES_CTE}
SELECT * EXCLUDE (split), lag(demand) OVER w AS lag_demand_1, lag(demand, 2) OVER w AS lag_demand_2
FROM features WINDOW w AS (PARTITION BY zone ORDER BY time_bin)"""

CLOCK_OFFSET_SELECT = """
SELECT p.zone, p.time_bin, p.demand, p.der, n.der AS target_der, a.der AS lag_der_1, b.der AS lag_der_2,
       p.demand - a.demand AS demand_velocity, a.demand - b.demand AS lag_demand_velocity_1,
       a.demand AS lag_demand_1, b.demand AS lag_demand_2
FROM panel p
LEFT JOIN panel n ON n.zone = p.zone AND n.time_bin = p.time_bin + INTERVAL 15 MINUTE
LEFT JOIN panel a ON a.zone = p.zone AND a.time_bin = p.time_bin - INTERVAL 15 MINUTE
LEFT JOIN panel b ON b.zone = p.zone AND b.time_bin = p.time_bin - INTERVAL 30 MINUTE"""

TIME_OFFSET_FEATURES = f"WITH {PANEL_CTE} {CLOCK_OFFSET_SELECT}"

DENSE_FEATURES = f"""WITH {PANEL_CTE}, grid AS (
    SELECT zone, unnest(range(TIMESTAMP '2025-01-01', TIMESTAMP '2025-04-01', INTERVAL 15 MINUTE)) AS time_bin
    FROM (SELECT DISTINCT zone FROM panel WHERE time_bin >= '2025-01-01' AND time_bin < '2025-04-01')
), filled AS (
    SELECT zone, time_bin, p.demand IS NOT NULL AS observed, coalesce(p.demand, 0) AS demand,
           coalesce(p.supply, 0) AS supply, coalesce(p.supply_elasticity, 0) AS supply_elasticity,
           coalesce(p.der, 1) AS der
    FROM grid LEFT JOIN panel p USING (zone, time_bin))
{build_features_sql("filled")}"""

TRAILING_DEMAND = f"""WITH {PANEL_CTE}
SELECT zone, time_bin, demand, (sum(demand) OVER h)::BIGINT AS demand_1h, (sum(demand) OVER d)::BIGINT AS demand_24h,
       (sum(demand) OVER w)::BIGINT AS demand_7d, (sum(supply) OVER h)::BIGINT AS supply_1h,
       {der_sql("demand_1h", "supply_1h")} AS der_1h, max(demand) OVER d AS peak_demand_24h
FROM panel
WINDOW h AS (PARTITION BY zone ORDER BY time_bin RANGE INTERVAL 59 MINUTE PRECEDING),
       d AS (PARTITION BY zone ORDER BY time_bin RANGE INTERVAL 1439 MINUTE PRECEDING),
       w AS (PARTITION BY zone ORDER BY time_bin RANGE INTERVAL 10079 MINUTE PRECEDING)"""

REFRESHED_FEATURES = f"""WITH {PANEL_CTE},
old_trips AS (SELECT * FROM trips WHERE file_month < (SELECT max(file_month) FROM trips)),
old_panel AS ({build_panel_sql("old_trips")}),
changed AS (({build_features_sql("panel")}) EXCEPT ({build_features_sql("old_panel")}))
SELECT zone, time_bin, IF(o.der IS NULL, 'insert', 'update') AS action, c.* EXCLUDE (zone, time_bin)
FROM changed c LEFT JOIN old_panel o USING (zone, time_bin)"""

NEIGHBOUR_PRESSURE = f"""WITH {PANEL_CTE}, {NEIGHBOURS_CTE}
SELECT p.zone, p.time_bin, p.der, count(q.zone) AS active_neighbours,
       coalesce(sum(q.demand), 0)::BIGINT AS neighbour_demand, coalesce(sum(q.supply), 0)::BIGINT AS neighbour_supply,
       count(*) FILTER (q.der >= 1.2::DOUBLE) AS surging_neighbours,
       {der_sql("neighbour_demand", "neighbour_supply")} AS neighbour_der
FROM panel p
LEFT JOIN neighbours n ON n.zone = p.zone
LEFT JOIN panel q ON q.zone = n.neighbour AND q.time_bin = p.time_bin
GROUP BY p.zone, p.time_bin, p.der"""

ACTIVE_EVENTS_SELECT = """
SELECT p.zone, time_bin, demand, supply, der, count(DISTINCT event_id) AS event_count
FROM panel p LEFT JOIN sessions s
  ON s.zone = p.zone AND start_ts < time_bin + INTERVAL 15 MINUTE AND end_ts > time_bin
GROUP BY ALL"""

EVENT_COUNTS = f"WITH {PANEL_CTE}, {SESSIONS_CTE} {ACTIVE_EVENTS_SELECT}"

EVENT_DISTANCES = f"""WITH {PANEL_CTE}, {SESSIONS_CTE}
SELECT p.zone, time_bin, demand,
       (epoch_us(coming.start_ts) - epoch_us(time_bin)) / 6e7 AS minutes_to_start,
       (epoch_us(time_bin) - epoch_us(past.end_ts)) / 6e7 AS minutes_since_end
FROM panel p
ASOF LEFT JOIN sessions coming ON coming.zone = p.zone AND time_bin <= coming.start_ts
ASOF LEFT JOIN sessions past ON past.zone = p.zone AND time_bin >= past.end_ts"""

INBOUND_DRIVERS = f"""WITH {TRIPS_CTE}, instants AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 15 MINUTE, pickup_ts), dropoff_ts, INTERVAL 15 MINUTE)) AS time_bin
    FROM trips
    WHERE dropoff_zone IS NOT NULL AND dropoff_ts > pickup_ts AND dropoff_ts <= pickup_ts + INTERVAL 6 HOUR)
SELECT dropoff_zone AS zone, time_bin, count(*) AS inbound,
       count(*) FILTER (dropoff_ts < time_bin + INTERVAL 15 MINUTE) AS arriving_soon
FROM instants WHERE pickup_ts <= time_bin GROUP BY ALL"""

WAITING_RIDERS = """WITH instants AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 15 MINUTE, request_datetime), pickup_datetime, INTERVAL 15 MINUTE))
              AS time_bin
    FROM fhvhv_trips
    WHERE pulocationid IS NOT NULL AND request_datetime < pickup_datetime)
SELECT pulocationid AS zone, time_bin, count(*) AS waiting,
       count(*) FILTER (pickup_datetime < time_bin + INTERVAL 15 MINUTE) AS picked_up_soon,
       count(*) FILTER (pickup_datetime > request_datetime + INTERVAL 2 HOUR) AS long_waits
FROM instants WHERE request_datetime <= time_bin GROUP BY ALL"""
