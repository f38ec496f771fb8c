"""DuckDB SQL for the queries in ``scoring``."""

from zonecast.plans.inputs_sql import (
    advice,
    case_by_level_sql,
    formula_sql,
    surge_level_sql,
)

_FIELDS = {
    "supply_elasticity": ("supplyElasticity", "0 AND 2"),
    "lag_der_1": ("lagDER15", "0.5 AND 3"),
    "lag_der_2": ("lagDER30", "0.5 AND 3"),
    "demand_velocity": ("demandVelocity", "-50 AND 50"),
    "lag_demand_velocity_1": ("lagDemandVelocity15", "-50 AND 50"),
    "temp": ("temp", "-20 AND 40"),
    "precip": ("precip", "0 AND 20"),
    "hour": ("hour", "0 AND 23"),
}
_NUMERIC_FIELD_EXPRS = ", ".join(
    f"""CASE WHEN json_type(doc, '$.{json_key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN try_cast(doc ->> '$.{json_key}' AS DOUBLE) END AS "{column}\""""
    for column, (json_key, _) in _FIELDS.items()
)
_RANGE_FLAG_EXPRS = ", ".join(
    f"IF({column} BETWEEN {bounds}, NULL, '{json_key}')"
    for column, (json_key, bounds) in _FIELDS.items()
)

# DuckDB's parser is more lenient than the JSON spec and keeps the first value of a duplicate key, so
# this SQL is only accurate for bodies without duplicate keys, trailing commas or NaN.
REQUESTS_CTE = f"""documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM (SELECT DISTINCT * FROM api_requests)
), requests AS (
    SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                   WHEN {" AND ".join(f"isfinite({column})" for column in _FIELDS)} THEN 'valid'
                   ELSE 'incomplete' END AS status
    FROM (SELECT *, {_NUMERIC_FIELD_EXPRS} FROM documents)
), accepted AS (
    SELECT *, [flag FOR flag IN [{_RANGE_FLAG_EXPRS}] IF flag IS NOT NULL] AS flagged, {formula_sql()} AS prediction
    FROM requests WHERE status = 'valid')"""

_HOUR_OF_DAY = "(a.hour % 24 + IF(a.hour % 24 < 0, 24, 0))"
REQUEST_FEATURES = f"""WITH {REQUESTS_CTE}
SELECT request_id, r.status, {", ".join(f"a.{column}" for column in list(_FIELDS)[:-1])},
       sin(2 * pi() * {_HOUR_OF_DAY} / 24) AS hour_sin, cos(2 * pi() * {_HOUR_OF_DAY} / 24) AS hour_cos
FROM requests r LEFT JOIN accepted a USING (request_id)"""

RANGE_FLAGS = f"""WITH {REQUESTS_CTE}
SELECT request_id, len(flagged) = 0 AS in_range, len(flagged)::INT AS flagged_count,
       coalesce(array_to_string(flagged, ', '), '') AS flagged_fields
FROM accepted"""

# Preset values for each form field, in scenario order: default, morning, evening, rainy.
_PRESETS = {
    "elasticity": [0.8, 0.6, 0.4, 0.3],
    "lag_der_1": [1.2, 1.8, 2.2, 2.5],
    "lag_der_2": [1.1, 1.6, 2.0, 2.3],
    "velocity": [5, 15, 25, 30],
    "lag_velocity": [3, 12, 20, 28],
    "temp": [15, 10, 18, 12],
    "precip": [0, 0, 0, 5.2],
    "hour": [12, 8, 18, 17],
}


def _parse_form_field_sql(field: str) -> str:
    number_pattern = (
        r"^[\t-\r\x{85}\x{FEFF}\p{Z}]*([-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?)"
    )
    return f"coalesce(try_cast(regexp_extract({field}_text, '{number_pattern}', 1) AS DOUBLE), 0)"


_PRESET_OVERRIDE_EXPRS = ", ".join(
    f'IF({field}_text IS NULL, ({values}::DOUBLE[])[choice], {_parse_form_field_sql(field)}) AS "{field}"'
    for field, values in _PRESETS.items()
)

# printf rounds half to even. Only odd multiples of 1/8 are exact ties, so add an offset to round them up.
FORM_SCORES = f"""WITH typed AS (
    SELECT entry_id, {", ".join(f'{_parse_form_field_sql(field)} AS "{field}"' for field in _PRESETS)} FROM form_entries)
SELECT entry_id, {formula_sql("elasticity", "velocity")} AS prediction, {surge_level_sql("prediction")} AS surge_level,
       {case_by_level_sql("prediction", "#4ade80", "#60a5fa", "#fbbf24", "#f97316", "#ef4444")} AS colour,
       {advice("prediction")} AS advice,
       concat_ws(', ', IF(precip > 1, 'Rain Impact', NULL), IF(hour BETWEEN 7 AND 9, 'Morning Rush', NULL),
                 IF(hour BETWEEN 17 AND 19, 'Evening Rush', NULL), IF(velocity > 20, 'High Velocity', NULL),
                 IF(elasticity < 0.5, 'Low Supply', NULL)) AS factors,
       printf('%s%.2fx', IF(prediction < 0, '-', ''),
              abs(prediction) + IF(abs(prediction) % 0.25 = 0.125, 0.001, 0)) AS label
FROM typed"""

SCENARIO_SCORES = f"""WITH chosen AS (
    SELECT *, coalesce(list_position(['morning', 'evening', 'rainy'], preset), 0) + 1 AS choice FROM form_entries
), entered AS (
    SELECT entry_id, IF(choice = 1, 'default', preset) AS scenario, {_PRESET_OVERRIDE_EXPRS} FROM chosen)
SELECT *, {formula_sql("elasticity", "velocity")} AS prediction, {surge_level_sql("prediction")} AS surge_level FROM entered"""
