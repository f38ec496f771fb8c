"""DuckDB SQL for the queries in ``panels``."""

from zonecast.plans.inputs_sql import PANEL_CTE, TRIPS_CTE, build_panel_sql

STANDARDIZED_TRIPS = f"WITH {TRIPS_CTE} SELECT * FROM trips"

FILE_INVENTORY = f"""WITH {TRIPS_CTE}
SELECT feed, file_month, feed || '_tripdata_' || file_month || '.parquet' AS file_name, count(*) AS row_count,
       min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup,
       count(*) FILTER (strftime(pickup_ts, '%Y-%m') < file_month) AS late_rows,
       count(*) FILTER (strftime(pickup_ts, '%Y-%m') > file_month) AS early_rows,
       count(*) - count(pickup_ts) AS undated_rows
FROM trips GROUP BY feed, file_month"""

QUALITY_REPORT = f"WITH {TRIPS_CTE} " + " UNION ALL ".join(f"""
SELECT '{feed}' AS feed, count(*) AS row_count,
       count(*) - count(pickup_ts) AS null_pickup_time, count(*) - count(dropoff_ts) AS null_dropoff_time,
       count(*) - count(pickup_zone) AS null_pickup_zone, count(*) - count(dropoff_zone) AS null_dropoff_zone,
       count(*) FILTER (pickup_zone IS NOT NULL AND pickup_zone NOT IN (SELECT zone_id FROM zones)
                     OR dropoff_zone IS NOT NULL AND dropoff_zone NOT IN (SELECT zone_id FROM zones)) AS unknown_zone,
       count(*) FILTER (pickup_ts < '2025-01-01' OR pickup_ts >= '2025-04-01') AS outside_period,
       count(*) FILTER (dropoff_ts < pickup_ts) AS reversed_times,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_month) FROM {feed}_trips)) AS repeated_rows
FROM trips WHERE feed = '{feed}'""" for feed in ("yellow", "fhvhv"))

ZONE_PANEL = f"WITH {PANEL_CTE} SELECT * FROM panel"

VALIDATED_PANEL = f"""WITH once (pickup_ts, dropoff_ts, pickup_zone, dropoff_zone) AS (
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
    FROM (SELECT DISTINCT * EXCLUDE (file_month) FROM yellow_trips)
    UNION ALL
    SELECT pickup_datetime, dropoff_datetime, pulocationid, dolocationid
    FROM (SELECT DISTINCT * EXCLUDE (file_month) FROM fhvhv_trips)
), accepted AS (
    SELECT * FROM once
    WHERE pickup_ts >= '2025-01-01' AND pickup_ts < '2025-04-01' AND dropoff_ts >= pickup_ts
      AND pickup_zone IN (SELECT zone_id FROM zones) AND dropoff_zone IN (SELECT zone_id FROM zones))
{build_panel_sql("accepted")}"""

PANEL_BY_ARRIVAL = (
    f"WITH {TRIPS_CTE} {build_panel_sql('trips', supply_ts='dropoff_ts')}"
)

PANELS_BY_WIDTH = f"WITH {TRIPS_CTE} " + " UNION ALL ".join(f"""
SELECT {width} AS bin_minutes, zone, time_bin, demand, supply, der,
       lead(der) OVER (PARTITION BY zone ORDER BY time_bin) AS target_der
FROM ({build_panel_sql("trips", minutes=width)})""" for width in (5, 15, 30, 60))

PANEL_WITH_DELIVERIES = f"""WITH {PANEL_CTE}, delivered AS (
    SELECT zone, time_bucket(INTERVAL 15 MINUTE, pickup_ts) AS time_bin,
           min(file_month) AS first_delivery, max(file_month) AS last_delivery
    FROM (SELECT unnest([pickup_zone, dropoff_zone]) AS zone, * FROM trips) GROUP BY ALL)
SELECT * FROM panel JOIN delivered USING (zone, time_bin)"""

WITHDRAWAL_CHANGES = f"""WITH {PANEL_CTE},
kept AS (SELECT * FROM trips WHERE NOT (feed = 'yellow' AND file_month = '2025-02')),
remaining AS ({build_panel_sql("kept")})
SELECT zone, time_bin, IF(r.der IS NULL, 'delete', 'update') AS action, p.demand AS old_demand,
       p.supply AS old_supply, coalesce(r.demand, 0) AS demand, coalesce(r.supply, 0) AS supply, r.der
FROM panel p LEFT JOIN remaining r USING (zone, time_bin)
WHERE p.demand IS DISTINCT FROM r.demand OR p.supply IS DISTINCT FROM r.supply"""
