"""Boundary tests for surge levels, key factors, and number parsing and formatting."""

import json
import math
import random
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import array, col

from tests.compare import collect_sorted_rows
from tests.odd_rows import REQUEST_BODIES, make_request_body
from zonecast.functions import surge, text
from zonecast.functions.clock import encode_cyclical_hour
from zonecast.operators.inputs import (
    INPUT_FIELDS,
    SCENARIOS,
    parse_requests,
    get_scenario_inputs,
)
from zonecast.session import create_local_dataframe

INPUT_COLUMNS = ", ".join(f"{field.column} DOUBLE" for field in INPUT_FIELDS)


def evaluate_column(spark, data_type, values, column) -> list:
    return [
        row[0]
        for row in create_local_dataframe(
            spark, [(v,) for v in values], f"x {data_type}"
        )
        .select(column)
        .collect()
    ]


def test_surge_level_lower_bounds_are_inclusive(spark):
    levels = {
        -3.0: "Low Demand",
        0.79: "Low Demand",
        0.8: "Normal",
        1.2: "Moderate Surge",
        1.5: "High Surge",
    }
    levels |= {math.nextafter(2.0, 0): "High Surge", 2.0: "Extreme Surge", None: None}
    assert evaluate_column(spark, "DOUBLE", levels, surge.surge_level("x")) == list(
        levels.values()
    )
    assert evaluate_column(spark, "DOUBLE", [2.0, None], surge.surge_colour("x")) == [
        "#ef4444",
        "#9ca3af",
    ]
    assert evaluate_column(spark, "DOUBLE", [1.2, None], surge.surge_advice("x")) == [
        "activate_drivers",
        None,
    ]


def test_scenario_scores_match_hand_calculated_values(spark):
    inputs_df = create_local_dataframe(
        spark, [get_scenario_inputs(name).values() for name in SCENARIOS], INPUT_COLUMNS
    )
    scores, factors = zip(
        *inputs_df.select(surge.heuristic_score(), surge.key_factors()).collect()
    )
    assert scores == pytest.approx((0.99, 1.37, 1.65, 1.85), abs=1e-12)
    evening_factors = "Evening Rush, High Velocity, Low Supply"
    assert factors == (
        "",
        "Morning Rush",
        evening_factors,
        f"Rain Impact, {evening_factors}",
    )


def test_factor_boundaries(spark):
    factors_by_hour = {
        6.0: "",
        7.0: "Morning Rush",
        9.0: "Morning Rush",
        9.5: "",
        17.0: "Evening Rush",
        19.0: "Evening Rush",
    }
    inputs_df = create_local_dataframe(
        spark,
        [(0.5, 1.0, 1.0, 20.0, 0.0, 0.0, 1.0, hour) for hour in factors_by_hour],
        INPUT_COLUMNS,
    )
    assert [row[0] for row in inputs_df.select(surge.key_factors()).collect()] == list(
        factors_by_hour.values()
    )


def test_cyclical_hour_encoding(spark):
    points = evaluate_column(
        spark, "INT", [0, 6, 12, 18], array(*encode_cyclical_hour("x").values())
    )
    assert sum(points, []) == pytest.approx([0, 1, 1, 0, 0, -1, -1, 0], abs=1e-12)


def test_parse_leading_number(spark):
    cases = {
        "12abc": 12,
        " -1.5e1x": -15,
        ".5": 0.5,
        "5.e1": 50,
        "1e": 1,
        "1.2.3": 1.2,
        "1,5": 1,
        "1e999": math.inf,
    }
    cases |= {
        "\N{IDEOGRAPHIC SPACE}\n7": 7,
        "": 0,
        "abc": 0,
        "NaN": 0,
        "- 1": 0,
        None: 0,
    }
    cases |= {"\N{ARABIC-INDIC DIGIT ONE}": 0, "\N{MINUS SIGN}1": 0}
    assert evaluate_column(
        spark, "STRING", cases, text.parse_leading_number("x")
    ) == list(cases.values())


def test_format_ratio_rounds_exact_binary_value(spark):
    cases = {
        1.005: "1.00x",
        0.005: "0.01x",
        0.125: "0.13x",
        -0.125: "-0.13x",
        -0.001: "-0.00x",
        -0.0: "0.00x",
    }
    cases |= {-math.inf: "-Infinityx", math.nan: "NaNx", None: None}
    for value in [n / 200 for n in range(1, 600)] + [
        9.999,
        2.0**52 - 0.5,
        9.9e17,
        1e18,
        1e23,
        1.7e308,
        5e-324,
    ]:
        cases.setdefault(
            value,
            f"{Decimal(value).quantize(Decimal('0.01'), ROUND_HALF_UP, Context(prec=400))}x",
        )
    assert evaluate_column(spark, "DOUBLE", cases, text.format_ratio(col("x"))) == list(
        cases.values()
    )


def parse_in_python(body: str | None) -> tuple:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        fields = json.loads(body, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        fields = None
    if not isinstance(fields, dict):
        return "malformed", *[None] * len(INPUT_FIELDS)
    values = [fields.get(field.json_name) for field in INPUT_FIELDS]
    if all(isinstance(value, float) and math.isfinite(value) for value in values):
        return "valid", *values
    return "incomplete", *[None] * len(INPUT_FIELDS)


def test_request_parsing_matches_strict_json_parser(spark):
    # These request bodies are synthetic, and most are intentionally corrupted.
    valid_body = make_request_body(client={"tags": ["a", 1.5e3], "hour": None})
    hours = [
        "NaN",
        "1e999",
        "01",
        "+1",
        "1.",
        "-0",
        "1E+1",
        "9" * 60,
        "0." + "3" * 60,
        "true",
        '"1"',
        "[1,,2]",
        "'1'",
    ]
    hours += [
        '1, "hour": 2',
        '1, "hour": "x"',
        '"x", "hour": 2',
        '1, "hour": null',
        '{"a": 1, "a": 2}',
        "1,",
        "1 /**/",
    ]
    hours += [
        '1, "x": {"a": 1, "a": 2}',
        '{"a": 1, "a": 2}, "hour": 3',
        '1, "end_of_body": 1',
        '1, "\\u0068our": 4',
    ]
    bodies = [
        *REQUEST_BODIES,
        *(make_request_body(hour="?").replace('"?"', hour) for hour in hours),
    ]
    bodies += [
        valid_body + suffix
        for suffix in ("}", "]", ",", ",{}", ',{"end_of_body":0}]', " ")
    ] + ["5", '"text"', "[]"]
    rng = random.Random(7)
    for _ in range(3000):
        pos = rng.randrange(len(valid_body))
        bodies.append(
            valid_body[:pos]
            + rng.choice([*'{}[],:"\\ \n.e-0x', ""])
            + valid_body[pos + rng.randrange(3) :]
        )
    # Repeat the bodies with a number too long for Spark's parser to exercise the fallback parser.
    bodies += [
        body.replace("{", f'{{"serial": {"7" * 1200}, ', 1) for body in bodies if body
    ]

    parsed_df = parse_requests(
        create_local_dataframe(spark, enumerate(bodies), "request_id INT, body STRING")
    )
    results = parsed_df.orderBy("request_id").drop("request_id", "body").collect()
    assert [
        (body, row)
        for body, row in zip(bodies, results, strict=True)
        if tuple(row) != parse_in_python(body)
    ] == []


def test_very_long_numbers_and_deep_nesting_are_valid(spark):
    # These request bodies are synthetic; the last one is missing a closing bracket.
    values = [
        "2." + "5" + "0" * 1200,
        f'3, "x": {"[" * 1200}{"]" * 1200}',
        f'4, "x": {"[" * 10**5}{"]" * 10**5}',
    ]
    values += ["9" * 1200, f'5, "x": {"[" * 1200}{"]" * 1199}']
    bodies = [make_request_body(hour="?").replace('"?"', value) for value in values]
    parsed_df = parse_requests(
        create_local_dataframe(spark, enumerate(bodies), "request_id INT, body STRING")
    )
    expected = [
        ("valid", 2.5),
        ("valid", 3),
        ("valid", 4),
        ("incomplete", None),
        ("malformed", None),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(parsed_df, "request_id", "status", "hour")
    ] == expected
