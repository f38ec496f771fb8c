"""Rules that map a demand ratio to a surge level, advice and an explanation."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, expr, get, lit


class SurgeLevel(NamedTuple):
    name: str
    floor: float
    colour: str
    advice: str


SURGE_DER = 1.2
HIGH_SURGE_DER = 1.5

# Each surge level with its inclusive lower bound on the ratio, display colour and advice code.
SURGE_LEVELS = (
    SurgeLevel("Low Demand", float("-inf"), "#4ade80", "reduce_drivers"),
    SurgeLevel("Normal", 0.8, "#60a5fa", "normal_operations"),
    SurgeLevel("Moderate Surge", SURGE_DER, "#fbbf24", "activate_drivers"),
    SurgeLevel("High Surge", HIGH_SURGE_DER, "#f97316", "surge_pricing"),
    SurgeLevel("Extreme Surge", 2.0, "#ef4444", "max_surge_pricing"),
)
NULL_LEVEL_COLOUR = "#9ca3af"

# Key factors in display order, each with the SQL predicate that triggers it.
KEY_FACTORS = {
    "Rain Impact": "precip > 1",
    "Morning Rush": "hour BETWEEN 7 AND 9",
    "Evening Rush": "hour BETWEEN 17 AND 19",
    "High Velocity": "demand_velocity > 20",
    "Low Supply": "supply_elasticity < 0.5",
}

# Terms of the heuristic score and their weights, in summation order.
FORMULA_WEIGHTS = {
    "lag_der_1": 0.4,
    "lag_der_2": 0.2,
    "supply_elasticity": 0.3,
    "demand_velocity / 10": 0.1,
}


def heuristic_score() -> Column:
    """Estimate the next ratio as a fixed weighted sum. No model is used, and the result is not clamped."""
    return expr(
        " + ".join(f"{weight}D * ({term})" for term, weight in FORMULA_WEIGHTS.items())
    )


def _map_by_level(ratio_col: str, values: list) -> Column:
    branches = [
        f"WHEN {ratio_col} >= double('{level.floor}') THEN {value!r}"
        for level, value in zip(SURGE_LEVELS, values)
    ]
    return expr(f"CASE {' '.join(reversed(branches))} END")


def level_index(ratio_col: str) -> Column:
    """Return the index of the ratio's level in ``SURGE_LEVELS``."""
    return _map_by_level(ratio_col, list(range(len(SURGE_LEVELS))))


def level_name(index_col: str) -> Column:
    """Look up a surge level's name by its index."""
    return get(lit([level.name for level in SURGE_LEVELS]), index_col)


def surge_level(ratio_col: str) -> Column:
    """Return the name of the ratio's surge level, or null if the ratio is null."""
    return _map_by_level(ratio_col, [level.name for level in SURGE_LEVELS])


def surge_advice(ratio_col: str) -> Column:
    """Return the operational advice code for the ratio's surge level."""
    return _map_by_level(ratio_col, [level.advice for level in SURGE_LEVELS])


def surge_colour(ratio_col: str) -> Column:
    """Return the display colour of the ratio's surge level, or grey if the ratio is null."""
    return coalesce(
        _map_by_level(ratio_col, [level.colour for level in SURGE_LEVELS]),
        lit(NULL_LEVEL_COLOUR),
    )


def surge_share(ratio_col: str) -> Column:
    """Return an aggregate expression for the fraction of rows at Moderate Surge or above."""
    return expr(f"avg(int({ratio_col} >= {SURGE_DER}D))")


def key_factors() -> Column:
    """Return the comma-separated names of the key factors that apply to each row."""
    factor_exprs = [
        expr(f"IF({condition}, '{name}', NULL)")
        for name, condition in KEY_FACTORS.items()
    ]
    return concat_ws(", ", *factor_exprs)
