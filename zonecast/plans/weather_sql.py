"""DuckDB SQL for the queries in ``weather``."""

from zonecast.plans.inputs_sql import CITY_WEATHER_CTE, PANEL_CTE, present

_SAMPLES_CTE = f"""samples AS (
    SELECT *, make_timestamp((start_epoch_s + 3600 * i) * 1000000) AS obs_ts,
           {present("t")} AS temp, {present("p")} AS precip
    FROM (SELECT * EXCLUDE (temperature_2m, precipitation), len(precipitation) AS n,
                 generate_subscripts(precipitation, 1) - 1 AS i, unnest(temperature_2m) AS t, unnest(precipitation) AS p
          FROM weather_responses WHERE len(temperature_2m) = len(precipitation)))"""

HOURLY_WEATHER_CTE = f"""{_SAMPLES_CTE}, hourly AS (
    SELECT location_id, obs_ts, temp, precip, response_id, count(*) OVER (PARTITION BY location_id, obs_ts) AS versions
    FROM samples WHERE start_epoch_s % 3600 = 0 AND n * 3600 = end_epoch_s - start_epoch_s
    QUALIFY row_number() OVER (PARTITION BY location_id, obs_ts ORDER BY fetched_at DESC, response_id DESC) = 1)"""

# New York is UTC-4 or UTC-5. Use the earliest UTC timestamp that converts back to the local time bin.
UTC_HOURS_CTE = """utc_hours AS (
    SELECT time_bin, min(date_trunc('hour', instant)) AS obs_ts
    FROM (SELECT time_bin, time_bin + to_hours(unnest([4, 5])) AS instant FROM (SELECT DISTINCT time_bin FROM panel))
    WHERE timezone('America/New_York', timezone('UTC', instant)) = time_bin GROUP BY time_bin
), local_weather AS (
    SELECT panel.*, hourly.obs_ts AS weather_ts, temp, precip
    FROM panel LEFT JOIN utc_hours USING (time_bin)
    LEFT JOIN hourly ON hourly.obs_ts = utc_hours.obs_ts AND location_id = 'city')"""

CITY_SERIES = f"WITH {CITY_WEATHER_CTE} SELECT * FROM city_weather"

RESPONSE_AUDIT = """
SELECT response_id, location_id,
       CASE WHEN t = 0 OR p = 0 THEN 'no_data' WHEN t <> p THEN 'uneven'
            WHEN t * 3600 <> end_epoch_s - start_epoch_s THEN 'wrong_span' ELSE 'ok' END AS status,
       t::INT AS temp_values, p::INT AS precip_values,
       (t - coalesce(len([x FOR x IN temperature_2m IF NOT isnan(x)]), 0))::INT AS missing_temp,
       (p - coalesce(len([x FOR x IN precipitation IF NOT isnan(x)]), 0))::INT AS missing_precip,
       nullif(min(response_id) OVER (PARTITION BY location_id, start_epoch_s, end_epoch_s), response_id) AS repeat_of
FROM (SELECT *, coalesce(len(temperature_2m), 0) AS t, coalesce(len(precipitation), 0) AS p FROM weather_responses)"""

TIMED_SAMPLES = f"""WITH {_SAMPLES_CTE}, spread AS (
    SELECT *, i::HUGEINT * (end_epoch_s - start_epoch_s) * 1000000 AS scaled, greatest(n - 1, 1) AS steps FROM samples)
SELECT response_id, i::INT AS sample_index, location_id, obs_ts AS hourly_ts,
       make_timestamp(start_epoch_s * 1000000 + (scaled // steps - (scaled % steps < 0)::INT)::BIGINT) AS stretched_ts,
       temp, precip
FROM spread"""

HOURLY_ARCHIVE = f"WITH {HOURLY_WEATHER_CTE} SELECT * FROM hourly"

FILLED_SERIES = f"""WITH {HOURLY_WEATHER_CTE}, grid AS (
    SELECT location_id, unnest(generate_series(min(obs_ts), max(obs_ts), INTERVAL 15 MINUTE)) AS time_bin
    FROM hourly GROUP BY location_id)
SELECT grid.*, temp, precip, date_diff('minute', obs_ts, time_bin) AS age_minutes
FROM grid ASOF JOIN hourly ON grid.location_id = hourly.location_id AND time_bin >= obs_ts"""

COVERAGE_GAPS = f"""WITH {HOURLY_WEATHER_CTE}, missing AS (
    SELECT location_id, unnest(generate_series(min(obs_ts), max(obs_ts), INTERVAL 1 HOUR)) AS ts
    FROM hourly GROUP BY location_id
    EXCEPT SELECT location_id, obs_ts FROM hourly WHERE temp IS NOT NULL AND precip IS NOT NULL)
SELECT location_id, min(ts) AS gap_start, max(ts) + INTERVAL 1 HOUR AS gap_end, count(*) AS missing_hours
FROM (SELECT *, ts - to_hours(row_number() OVER (PARTITION BY location_id ORDER BY ts)) AS run FROM missing)
GROUP BY location_id, run"""

PANEL_WITH_LOCAL_WEATHER = f"""WITH {PANEL_CTE}, {HOURLY_WEATHER_CTE}, {UTC_HOURS_CTE}
SELECT zone, time_bin, der, weather_ts, temp, precip FROM local_weather"""

PANEL_WITH_ZONE_WEATHER = f"""WITH {PANEL_CTE}, {HOURLY_WEATHER_CTE}, {UTC_HOURS_CTE},
sound AS (SELECT * FROM hourly WHERE temp IS NOT NULL AND precip IS NOT NULL)
SELECT zone, time_bin, demand, supply, coalesce(own.location_id, city.location_id) AS location_id,
       coalesce(own.temp, city.temp) AS temp, coalesce(own.precip, city.precip) AS precip
FROM panel LEFT JOIN utc_hours u USING (time_bin) LEFT JOIN zones ON zone_id = zone
LEFT JOIN sound own ON own.obs_ts = u.obs_ts AND own.location_id = zones.location_id
LEFT JOIN sound city ON city.obs_ts = u.obs_ts AND city.location_id = 'city'"""

RAIN_EFFECT = f"""WITH {PANEL_CTE}, {HOURLY_WEATHER_CTE}, {UTC_HOURS_CTE}
SELECT CASE WHEN precip > 1 THEN 'rain' WHEN precip > 0 THEN 'light' WHEN precip <= 0 THEN 'dry'
            ELSE 'unknown' END AS rain_class,
       hour(time_bin)::INT AS hour_of_day, count(*) AS panel_rows, avg(demand) AS mean_demand, avg(der) AS mean_der,
       count(*) FILTER (der >= 1.2::DOUBLE) / count(*) AS surge_share
FROM local_weather GROUP BY ALL"""
