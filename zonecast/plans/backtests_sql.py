"""DuckDB SQL for the queries in ``backtests``."""

from zonecast.plans.inputs_sql import (
    CITY_WEATHER_CTE,
    DESIGN_CTE,
    FEATURES_CTE,
    PANEL_CTE,
    advice,
    formula_sql,
    surge_level_sql,
)

_SCORED_CTE = f"{FEATURES_CTE}, scored AS (SELECT *, {formula_sql()} AS score FROM features WHERE lag_der_2 IS NOT NULL)"


def _corr(left: str, right: str) -> str:
    return f"IF(count(DISTINCT {left}) > 1 AND count(DISTINCT {right}) > 1, corr({left}, {right}), NULL)"


FORMULA_SCORES = f"""WITH {_SCORED_CTE}
SELECT zone, time_bin, score AS heuristic_score, {surge_level_sql("score")} AS surge_level, {advice("score")} AS advice
FROM scored"""

FORMULA_ERRORS = f"""WITH {_SCORED_CTE}
SELECT split, count(*) AS scored_rows, avg(abs(score - target_der)) AS mae,
       sqrt(avg((score - target_der) ** 2)) AS rmse, avg(score - target_der) AS bias
FROM scored WHERE target_der IS NOT NULL GROUP BY split"""

LEVEL_CONFUSION = f"""WITH {_SCORED_CTE}, pairs AS (
    SELECT {surge_level_sql("target_der")} AS actual_level, {surge_level_sql("score")} AS predicted_level, count(*) AS row_count
    FROM scored WHERE target_der IS NOT NULL AND split = 'test' GROUP BY ALL)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY actual_level) AS share FROM pairs"""

ONSET_WARNINGS = f"""WITH {_SCORED_CTE}, calm AS (
    SELECT *, unnest([0.8, 1, 1.2, 1.5]::DOUBLE[]) AS threshold
    FROM scored s SEMI JOIN panel p ON p.zone = s.zone AND p.time_bin = s.time_bin + INTERVAL 15 MINUTE
    WHERE split = 'test' AND der < 1.2::DOUBLE)
SELECT threshold, count(*) AS calm_rows, count(*) FILTER (target_der >= 1.2::DOUBLE) AS onsets,
       count(*) FILTER (score >= threshold) AS warnings,
       count(*) FILTER (score >= threshold AND target_der >= 1.2::DOUBLE) AS hits,
       hits / nullif(onsets, 0) AS hit_rate, (warnings - hits) / nullif(warnings, 0) AS false_alarm_share
FROM calm GROUP BY threshold"""

FACTOR_OUTCOMES = f"""WITH {FEATURES_CTE}, {CITY_WEATHER_CTE}, outcomes AS (
    SELECT * FROM features LEFT JOIN city_weather USING (time_bin) WHERE target_der IS NOT NULL)
""" + " UNION ALL ".join(
    f"SELECT '{factor}' AS factor, count(*) AS row_count, avg(target_der) AS mean_target FROM outcomes WHERE {condition}"
    for factor, condition in {
        "Rain Impact": "precip > 1",
        "Morning Rush": "hour(time_bin) IN (7, 8, 9)",
        "Evening Rush": "hour(time_bin) IN (17, 18, 19)",
        "High Velocity": "demand_velocity > 20",
        "Low Supply": "2 * supply < demand OR demand = 0",
    }.items()
)

BASELINE_ERRORS = f"""WITH {FEATURES_CTE},
train AS (SELECT * FROM features WHERE split = 'train'),
guesses AS (
    SELECT f.target_der, f.der AS "last_value", (SELECT avg(target_der) FROM train) AS train_mean,
           coalesce(h.mean, (SELECT avg(target_der) FROM train)) AS zone_hour_mean,
           coalesce(w.target_der, f.der) AS last_week
    FROM features f
    LEFT JOIN (SELECT zone, hour(time_bin) AS of_day, avg(target_der) AS mean FROM train GROUP BY ALL) h
      ON h.zone = f.zone AND h.of_day = hour(f.time_bin)
    LEFT JOIN features w ON w.zone = f.zone AND w.time_bin = f.time_bin - INTERVAL 7 DAY
    WHERE f.split = 'test' AND f.target_der IS NOT NULL)
""" + " UNION ALL ".join(
    f"""SELECT '{method}' AS method, count(*) AS test_rows, avg(abs("{method}" - target_der)) AS mae FROM guesses"""
    for method in ("last_value", "train_mean", "zone_hour_mean", "last_week")
)

AUTOCORRELATION = f"""WITH {PANEL_CTE}, lags AS (SELECT unnest([15, 30, 45, 60, 120, 1440, 10080]) AS lag_minutes),
pairs AS (
    SELECT lag_minutes, a.der AS der_a, b.der AS der_b, a.demand AS demand_a, b.demand AS demand_b
    FROM (SELECT *, unnest((SELECT list(lag_minutes) FROM lags)) AS lag_minutes FROM panel) a
    JOIN panel b ON b.zone = a.zone AND b.time_bin = a.time_bin + to_minutes(lag_minutes))
SELECT lag_minutes, count(der_a) AS pair_count, {_corr("der_a", "der_b")} AS der_corr,
       {_corr("demand_a", "demand_b")} AS demand_corr
FROM lags LEFT JOIN pairs USING (lag_minutes) GROUP BY lag_minutes"""

_MODEL_FEATURES = (
    """supply_elasticity lag_der_1 lag_der_2 demand_velocity lag_demand_velocity_1
    temp precip hour_sin hour_cos""".split()
)

FEATURE_DRIFT = f"""WITH {DESIGN_CTE}, observed AS (
    SELECT *, IF(split = 'train', x, NULL) AS train, IF(split = 'test', x, NULL) AS test,
           IF(split = 'train', target_der, NULL) AS target
    FROM (SELECT split, target_der, unnest({_MODEL_FEATURES}) AS feature,
                 unnest([{", ".join(_MODEL_FEATURES)}]) AS x FROM design)
), gaps AS (
    SELECT *, count(train) OVER up_to / nullif(count(train) OVER whole, 0)
            - count(test) OVER up_to / nullif(count(test) OVER whole, 0) AS gap
    FROM observed WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY round(x, 9)))
SELECT feature, avg(train) AS train_mean, avg(test) AS test_mean, stddev_pop(train) AS train_stddev,
       stddev_pop(test) AS test_stddev, {_corr("train", "target")} AS target_corr, max(abs(gap)) AS ks_distance
FROM (SELECT unnest({_MODEL_FEATURES}) AS feature) LEFT JOIN gaps USING (feature) GROUP BY feature"""

WAITS_AND_FARES = f"""WITH {PANEL_CTE}, rides AS (
    SELECT *, (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 AS wait_s
    FROM fhvhv_trips JOIN panel ON zone = pulocationid AND time_bin = time_bucket(INTERVAL 15 MINUTE, pickup_datetime))
SELECT {surge_level_sql("der")} AS surge_level, count(*) AS trips, avg(wait_s) FILTER (wait_s >= 0) AS mean_wait_s,
       median(wait_s) FILTER (wait_s >= 0) AS median_wait_s,
       median(base_passenger_fare / trip_miles) FILTER (
           base_passenger_fare > 0 AND trip_miles > 0 AND isfinite(base_passenger_fare) AND isfinite(trip_miles)
       ) AS median_fare_per_mile
FROM rides GROUP BY ALL"""
