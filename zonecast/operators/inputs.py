"""Parse the eight scoring inputs from JSON requests and what-if form entries."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    nvl2,
    octet_length,
    struct,
    when,
)

from zonecast.functions import oversized_json, surge, text
from zonecast.functions.clock import encode_cyclical_hour


class InputField(NamedTuple):
    column: str
    json_name: str
    form_name: str
    low: float
    high: float


# Each input's column name, JSON name, form name and documented range (inclusive).
INPUT_FIELDS = (
    InputField("supply_elasticity", "supplyElasticity", "elasticity", 0, 2),
    InputField("lag_der_1", "lagDER15", "lag_der_1", 0.5, 3),
    InputField("lag_der_2", "lagDER30", "lag_der_2", 0.5, 3),
    InputField("demand_velocity", "demandVelocity", "velocity", -50, 50),
    InputField("lag_demand_velocity_1", "lagDemandVelocity15", "lag_velocity", -50, 50),
    InputField("temp", "temp", "temp", -20, 40),
    InputField("precip", "precip", "precip", 0, 20),
    InputField("hour", "hour", "hour", 0, 23),
)

# The form's preset scenarios, with values in INPUT_FIELDS order.
SCENARIOS = {
    "default": (0.8, 1.2, 1.1, 5, 3, 15, 0, 12),
    "morning": (0.6, 1.8, 1.6, 15, 12, 10, 0, 8),
    "evening": (0.4, 2.2, 2.0, 25, 20, 18, 0, 18),
    "rainy": (0.3, 2.5, 2.3, 30, 28, 12, 5.2, 17),
}

VALID_REQUEST_FILTER = "status = 'valid'"


def get_scenario_inputs(name: str) -> dict[str, float]:
    """Return a scenario's input values keyed by column name."""
    return {
        field.column: float(value)
        for field, value in zip(INPUT_FIELDS, SCENARIOS[name])
    }


def parse_requests(request_log: DataFrame) -> DataFrame:
    """Add ``status`` and the eight inputs, which are all null unless the request is 'valid'.

    A body is 'malformed' unless it is a single JSON object, and 'incomplete' unless it contains a
    finite number for every input. ``body`` is retained only for those two statuses.
    """
    input_columns = [field.column for field in INPUT_FIELDS]
    json_names = [field.json_name for field in INPUT_FIELDS]
    # Wrap in a generator so the body is parsed only once, regardless of downstream filters and projections.
    fields = explode(array(text.parse_json_object("body", json_names)))
    numbers = struct(
        *(text.parse_json_number(f"fields.{name}").alias(name) for name in json_names)
    )
    oversized_body = when(
        isnull("numbers")
        & (octet_length("body") > oversized_json.MIN_OVERSIZED_LENGTH),
        col("body"),
    )
    numbers_with_fallback = coalesce(
        "numbers", oversized_json.parse_numeric_fields(oversized_body, json_names)
    )
    status = f"""CASE WHEN numbers IS NULL THEN 'malformed'
        WHEN {" OR ".join(f"{name} IS NULL" for name in input_columns)} THEN 'incomplete' ELSE 'valid' END"""
    return (
        request_log.withColumn("fields", fields)
        .withColumn("numbers", explode(array(when(isnotnull("fields"), numbers))))
        .withColumn("numbers", explode(array(numbers_with_fallback)))
        .withColumns(
            {field.column: col("numbers")[field.json_name] for field in INPUT_FIELDS}
        )
        .selectExpr("*", f"{status} AS status")
        .selectExpr(
            *(name for name in request_log.columns if name != "body"),
            "status",
            f"IF({VALID_REQUEST_FILTER}, NULL, body) AS body",
            *(
                f"IF({VALID_REQUEST_FILTER}, {name}, NULL) AS {name}"
                for name in input_columns
            ),
        )
    )


def deduplicate_requests(request_log: DataFrame) -> DataFrame:
    """Parse and deduplicate requests, returning the nine model features and a ``deliveries`` count for each.

    Duplicates match on every column, so partial aggregation merges them before the shuffle. Valid
    request bodies, which can be large, are never shuffled.
    """
    parsed = parse_requests(request_log)
    return (
        parsed.groupBy(*parsed.columns)
        .agg(expr("count(*) AS deliveries"))
        .withColumns(encode_cyclical_hour("hour"))
    )


def out_of_range_fields() -> Column:
    """Return an array column with the JSON names of a parsed request's inputs outside their documented ranges."""
    flags = [
        f"IF({f.column} < {f.low} OR {f.column} > {f.high}, '{f.json_name}', NULL)"
        for f in INPUT_FIELDS
    ]
    return expr(f"array_compact(array({', '.join(flags)}))")


def flag_out_of_range_inputs(requests: DataFrame) -> DataFrame:
    """Flag the out-of-range inputs of each valid request. Flagged requests are not dropped."""
    return (
        requests.filter(VALID_REQUEST_FILTER)
        .withColumn("flagged", out_of_range_fields())
        .selectExpr(
            "request_id",
            "size(flagged) = 0 AS in_range",
            "size(flagged) AS flagged_count",
            "array_join(flagged, ', ') AS flagged_fields",
        )
    )


def score_entries(entries: DataFrame) -> DataFrame:
    """Score form entries with the heuristic formula and add columns that explain each score."""
    parsed_inputs = {
        field.column: text.parse_leading_number(f"{field.form_name}_text")
        for field in INPUT_FIELDS
    }
    return (
        entries.withColumns(parsed_inputs)
        .withColumn("prediction", surge.heuristic_score())
        .select(
            "entry_id",
            "prediction",
            surge.surge_level("prediction").alias("surge_level"),
            surge.surge_colour("prediction").alias("colour"),
            surge.surge_advice("prediction").alias("advice"),
            surge.key_factors().alias("factors"),
            text.format_ratio(col("prediction")).alias("label"),
        )
    )


def score_scenarios(entries: DataFrame) -> DataFrame:
    """Score form entries based on a preset scenario. Null fields default to the scenario's values."""

    def resolve_input(field: InputField) -> Column:
        preset_cases = " ".join(
            f"WHEN '{name}' THEN {get_scenario_inputs(name)[field.column]}D"
            for name in SCENARIOS
        )
        text_column = f"{field.form_name}_text"
        return nvl2(
            text_column,
            text.parse_leading_number(text_column),
            expr(f"CASE scenario {preset_cases} END"),
        )

    preset = col("preset")
    return (
        entries.withColumn(
            "scenario", when(preset.isin(*SCENARIOS), preset).otherwise("default")
        )
        .withColumns({field.column: resolve_input(field) for field in INPUT_FIELDS})
        .withColumn("prediction", surge.heuristic_score())
        .selectExpr(
            "entry_id",
            "scenario",
            *(f"{f.column} AS {f.form_name}" for f in INPUT_FIELDS),
            "prediction",
        )
        .withColumn("surge_level", surge.surge_level("prediction"))
    )
