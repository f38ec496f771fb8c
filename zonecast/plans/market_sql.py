"""DuckDB SQL for the queries in ``market`` that have a unique expected result."""

from zonecast.plans.inputs_sql import (
    PANEL_CTE,
    SESSIONS_CTE,
    TRIPS_CTE,
    der_sql,
    surge_level_sql,
)
from zonecast.plans.weather_sql import HOURLY_WEATHER_CTE, UTC_HOURS_CTE

WEEK_PROFILE = f"""WITH {PANEL_CTE}
SELECT zone, isodow(time_bin)::INT AS weekday, hour(time_bin)::INT AS hour_of_day, count(*) AS panel_rows,
       sum(demand)::BIGINT AS demand, sum(supply)::BIGINT AS supply, avg(der) AS mean_der, median(der) AS median_der,
       count(*) FILTER (der >= 1.2::DOUBLE) / count(*) AS surge_share
FROM panel GROUP BY ALL"""

DISTRICT_ROLLUP = f"""WITH {TRIPS_CTE}, sides AS (
    SELECT coalesce(district, 'Unknown') AS area, pickup_ts, kind
    FROM (SELECT pickup_zone AS zone, pickup_ts, feed AS kind FROM trips
          UNION ALL SELECT dropoff_zone, pickup_ts, 'supply' FROM trips)
    LEFT JOIN zones ON zone_id = zone WHERE zone IS NOT NULL AND pickup_ts IS NOT NULL)
""" + " UNION ALL ".join(
    f"""
SELECT '{geo_grain}_{time_grain}' AS grain, {district_expr} AS district, strftime(pickup_ts, '{date_format}') AS period,
       count(*) FILTER (kind = 'yellow') AS yellow_demand, count(*) FILTER (kind = 'fhvhv') AS fhvhv_demand,
       count(*) FILTER (kind = 'supply') AS supply, {der_sql("yellow_demand + fhvhv_demand")} AS der
FROM sides GROUP BY 1, 2, 3"""
    for geo_grain, district_expr in (("district", "area"), ("city", "'All'"))
    for time_grain, date_format in (("day", "%Y-%m-%d"), ("month", "%Y-%m"))
)

TOP_SHORTAGES = f"""WITH {PANEL_CTE}
SELECT time_bin,
       (row_number() OVER (PARTITION BY time_bin ORDER BY supply - demand, -demand, zone))::INT AS shortage_rank,
       zone, demand, supply, demand - supply AS shortage, der
FROM panel WHERE demand > supply QUALIFY shortage_rank <= 5"""

SURGE_EPISODES = f"""WITH {PANEL_CTE}, surging AS (
    SELECT *, lag(time_bin) OVER (PARTITION BY zone ORDER BY time_bin)
              IS DISTINCT FROM time_bin - INTERVAL 15 MINUTE AS begins
    FROM panel WHERE der >= 1.2::DOUBLE
), spells AS (
    SELECT *, max(IF(begins, time_bin, NULL)) OVER (PARTITION BY zone ORDER BY time_bin) AS start_bin FROM surging)
SELECT zone, start_bin, max(time_bin) + INTERVAL 15 MINUTE AS end_ts, count(*) AS bin_count, max(der) AS peak_der,
       first(time_bin ORDER BY der DESC, time_bin) AS peak_bin, sum(demand - supply)::BIGINT AS shortage
FROM spells GROUP BY zone, start_bin"""

DEMAND_SPIKES = f"""WITH {PANEL_CTE}, {HOURLY_WEATHER_CTE}, {UTC_HOURS_CTE}, {SESSIONS_CTE}, earlier AS (
    SELECT *, time_bin + to_days(unnest([7, 14, 21, 28])) AS later FROM panel
), usual AS (SELECT zone, later AS time_bin, sum(demand) AS total FROM earlier GROUP BY ALL),
history AS (SELECT later::DATE AS later_day, count(DISTINCT time_bin::DATE) AS weeks FROM earlier GROUP BY ALL)
SELECT zone, time_bin, demand, der, coalesce(weeks, 0) AS earlier_weeks, coalesce(total, 0) / weeks AS usual_demand,
       (demand - usual_demand) / sqrt(usual_demand + 1) AS score, IF(weeks IS NULL, 'no_history', 'spike') AS status,
       CASE WHEN weeks IS NULL THEN NULL
            WHEN EXISTS (SELECT 1 FROM sessions s WHERE s.zone = w.zone AND end_ts <= w.time_bin
                                                    AND w.time_bin < end_ts + INTERVAL 1 HOUR) THEN 'event'
            WHEN precip > 1 THEN 'rain' ELSE 'unexplained' END AS likely_cause
FROM local_weather w LEFT JOIN usual USING (zone, time_bin) LEFT JOIN history ON later_day = w.time_bin::DATE
WHERE score >= 3 OR weeks IS NULL AND demand > 0"""

LEVEL_OUTLOOK = f"""WITH RECURSIVE {PANEL_CTE}, levels AS (SELECT zone, time_bin, {surge_level_sql("der")} AS name FROM panel),
moves AS (
    SELECT a.zone, a.name AS from_level, b.name AS to_level,
           count(*) / sum(count(*)) OVER (PARTITION BY a.zone, a.name) AS probability
    FROM levels a JOIN levels b ON b.zone = a.zone AND b.time_bin = a.time_bin + INTERVAL 15 MINUTE
    GROUP BY a.zone, a.name, b.name
), step AS (
    SELECT zone, from_level, coalesce(to_level, from_level) AS to_level, coalesce(probability, 1) AS probability
    FROM (SELECT DISTINCT zone, name AS from_level FROM levels) LEFT JOIN moves USING (zone, from_level)
), paths AS (
    SELECT zone, from_level, 15 AS minutes_ahead, to_level, probability FROM step
    UNION ALL
    SELECT p.zone, p.from_level, minutes_ahead + 15, s.to_level, p.probability * s.probability
    FROM paths p JOIN step s ON s.zone = p.zone AND s.from_level = p.to_level WHERE minutes_ahead < 60)
SELECT zone, from_level, minutes_ahead, to_level, sum(probability) AS probability FROM paths GROUP BY ALL"""


def _hourly_trip_count_sql(column_prefix: str, window_start: str) -> str:
    return f"""(SELECT count(*) FROM trips WHERE {column_prefix}_zone = zone
        AND {column_prefix}_ts >= {window_start} AND {column_prefix}_ts < {window_start} + INTERVAL 1 HOUR)"""


EVENT_UPLIFT = f"""WITH {TRIPS_CTE}, {SESSIONS_CTE}, counted AS (
    SELECT *, {_hourly_trip_count_sql("dropoff", "start_ts - INTERVAL 1 HOUR")} AS arrivals_before,
              {_hourly_trip_count_sql("dropoff", "start_ts - INTERVAL 169 HOUR")} AS usual_arrivals,
              {_hourly_trip_count_sql("pickup", "end_ts")} AS pickups_after,
              {_hourly_trip_count_sql("pickup", "end_ts - INTERVAL 168 HOUR")} AS usual_pickups
    FROM sessions)
SELECT *, pickups_after / nullif(usual_pickups, 0) AS uplift FROM counted"""

HOURLY_FLOWS = f"""WITH {TRIPS_CTE}, flows AS (
    SELECT hour(pickup_ts)::INT AS hour_of_day, pickup_zone, dropoff_zone, count(*) AS trips
    FROM trips WHERE pickup_ts IS NOT NULL AND pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL GROUP BY ALL)
SELECT f.*, f.trips / sum(f.trips) OVER (PARTITION BY f.hour_of_day, f.pickup_zone) AS origin_share,
       f.trips - coalesce(back.trips, 0) AS net_trips
FROM flows f LEFT JOIN flows back
  ON back.hour_of_day = f.hour_of_day AND back.pickup_zone = f.dropoff_zone AND back.dropoff_zone = f.pickup_zone"""

BUSIEST_ROUTES = f"""WITH {TRIPS_CTE}
SELECT pickup_zone, dropoff_zone, (sum(count(*)) OVER ())::BIGINT AS total_trips, count(*) AS estimated_trips
FROM trips WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
GROUP BY pickup_zone, dropoff_zone QUALIFY estimated_trips >= 0.001 * total_trips"""
