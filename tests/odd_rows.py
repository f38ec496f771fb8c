"""Edge-case rows for every input table. All values, including the malformed strings, are synthetic test data."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
HUGE_ZONE = 2**62


def parse_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def to_epoch_seconds(text: str) -> int:
    return int(parse_timestamp(text).replace(tzinfo=UTC).timestamp())


def make_request_body(**overrides) -> str:
    fields = {
        "supplyElasticity": 0.8,
        "lagDER15": 1.2,
        "lagDER30": 1.1,
        "demandVelocity": 5,
    }
    return json.dumps(
        fields
        | {"lagDemandVelocity15": 3, "temp": 15, "precip": 0, "hour": 12}
        | overrides
    )


# Pickup time, dropoff time, pickup zone, dropoff zone and file month.
TRIPS = [
    (None, None, None, None, "2025-01"),
    (None, None, None, None, "2025-03"),
    (None, "2025-02-01 10:00:00", 4, 4, "2025-02"),
    ("2025-02-01 10:00:00", None, None, 4, "2025-02"),
    ("1969-12-31 23:52:00", "1970-01-01 00:20:00", 4, -7, "2025-03"),
    ("2100-01-01 00:00:00", "2100-01-01 00:15:00", -7, HUGE_ZONE, "2025-01"),
    ("2025-03-09 02:20:00", "2025-03-09 03:05:00", 4, 700, "2025-03"),
    ("2025-03-09 01:59:59.999999", "2025-03-09 02:00:00.000001", 4, 701, "2025-03"),
    ("2025-11-02 01:30:00", "2025-11-02 01:10:00", 700, 701, "2025-03"),
    ("2025-02-14 23:59:59.999999", "2025-02-15 05:59:59.999999", 700, 701, "2025-02"),
    ("2025-02-15 00:00:00", "2025-02-15 06:00:00.000001", 700, 701, "2025-02"),
    ("2025-01-01 00:00:00", "2025-01-01 00:00:00", 700, 700, "2025-01"),
    ("2025-01-01 00:00:00", "2025-01-01 00:00:00", 700, 700, "2025-03"),
    ("2025-04-01 00:00:00", "2025-04-01 00:30:00", 701, HUGE_ZONE, "2025-03"),
    ("2025-03-31 23:45:00", "2025-03-31 23:50:00", 701, 700, "2025-03"),
    *[("2025-02-20 08:00:00", "2025-02-20 08:30:00", 700, 701, "2025-02")] * 30,
]
FARES = [
    (NAN, 10.0),
    (2.0, INF),
    (0.0, 5.0),
    (-0.0, 5.0),
    (1e-9, 3.0),
    (None, None),
    (2.5, 10.0),
]

# Location ID, fetch time, start time, end time, temperatures and precipitation.
RESPONSES = [
    (
        "city",
        "2025-11-05",
        "2025-11-02 04:00",
        "2025-11-02 08:00",
        [1, 2, 3, 4],
        [0, 1, 1.5, -1],
    ),
    ("City", "2025-12-01", "2025-02-20 12:00", "2025-02-20 14:00", [30, 31], [9, 9]),
    (
        "tied",
        "2025-01-05",
        "2025-01-01 00:00",
        "2025-01-01 03:00",
        [1, 2, 3],
        [0, 0, 0],
    ),
    (
        "tied",
        "2025-01-05",
        "2025-01-01 00:00",
        "2025-01-01 03:00",
        [None, 5, 6],
        [0, 0, NAN],
    ),
    (
        "tied",
        "2024-12-31",
        "2025-01-01 02:00",
        "2025-01-01 05:00",
        [7, 8, None],
        [1, 1, 1],
    ),
    ("far", "2025-01-05", "2023-06-01 00:00", "2023-06-01 01:00", [1], [0]),
    ("far", "2025-01-05", "2025-01-01 00:00", "2025-01-01 01:00", [2], [0]),
    (
        "blank",
        "2025-01-05",
        "1969-12-31 22:00",
        "1970-01-01 01:00",
        [NAN, None, NAN],
        [0, 0, 0],
    ),
    ("broken", "2025-01-05", "2025-01-01 00:30", "2025-01-01 02:30", [1, 2], [0, 0]),
    ("broken", "2025-01-05", "2025-01-01 01:00", "2025-01-01 00:00", [1] * 8, [0] * 8),
    ("broken", "2025-01-05", "2025-01-01 00:00", "2025-01-01 00:00", [], []),
    ("broken", "2025-01-05", "2025-01-01 00:00", "2025-01-01 01:00", None, [0]),
    ("broken", "2025-01-05", "2025-01-01 00:00", "2025-01-01 01:00", None, None),
]

REQUEST_BODIES = [
    None,
    "",
    "null",
    "{}",
    f"[{make_request_body()}]",
    make_request_body() + " and more",
    make_request_body() * 2,
    make_request_body()[:-1],
    f"\n {make_request_body(hour=23.5, temp=-20, precip=20.000001)}\t",
    make_request_body(hour="12"),
    make_request_body(hour=[12]),
    make_request_body(extra={"hour": 99}, lagDER15=1e300),
    make_request_body().replace("temp", "Temp"),
    *(make_request_body(hour=hour) for hour in (1e308, -1e308, 25.5, -1)),
]

TEXTS = [
    None,
    "",
    "12abc",
    " -1.5e1x",
    ".5",
    "5.",
    "1e",
    "+-1",
    "1,5",
    "\N{NO-BREAK SPACE}\N{EM SPACE}3",
    "-0",
    "-0.001",
    "Infinity",
    "0x1F",
    "\N{FULLWIDTH DIGIT ONE}",
    "0.3125",
    "2.5125",
    "1e40",
    "9",
    "9.5",
    "19",
    "20.0001",
]

# Event ID, zone ID, start time and end time.
SESSIONS = [
    (-1, 700, "2001-01-01 00:00:00", "2090-01-01 00:00:00"),
    (-2, 700, "2025-02-20 07:00:00", "2025-02-20 08:00:00"),
    (-2, 700, "2025-02-20 07:30:00", "2025-02-20 08:00:00.000001"),
    (-2, 700, "2025-02-20 08:05:00", "2025-02-20 08:06:00"),
    (-3, 701, "2025-02-20 08:15:00", "2025-02-20 09:00:00"),
    (-3, 701, "2025-02-20 09:30:00", "2025-02-20 09:45:00"),
    (-4, 701, "2025-02-20 08:00:00", "2025-02-20 08:00:00"),
    (-5, 700, "2025-02-27 06:00:00", "2025-02-27 07:00:00.000001"),
    (-6, None, "2025-02-20 08:00:00", None),
]


def _build_edge_case_rows() -> dict[str, list[dict]]:
    def make_trip_rows(prefix: str, rows: list[tuple]) -> list[dict]:
        columns = (
            f"{prefix}pickup_datetime",
            f"{prefix}dropoff_datetime",
            "pulocationid",
            "dolocationid",
            "file_month",
        )
        return [
            dict(zip(columns, (parse_timestamp(start), parse_timestamp(end), *rest)))
            for start, end, *rest in rows
        ]

    base_trip = make_trip_rows("", TRIPS)[-1] | {
        "request_datetime": parse_timestamp("2025-02-20 07:59:59.25")
    }
    form_fields = (
        "elasticity",
        "lag_der_1",
        "lag_der_2",
        "velocity",
        "lag_velocity",
        "temp",
        "precip",
        "hour",
    )
    form_inputs = [
        {f"{field}_text": text for field in fields}
        for text in TEXTS
        for fields in (form_fields, ["lag_der_1"])
    ]
    return {
        "yellow_trips": make_trip_rows(
            "tpep_", [*TRIPS, ("2024-12-31 23:00:00", None, 4, 4, "2024-12")]
        ),
        "fhvhv_trips": make_trip_rows("", TRIPS)
        + [
            base_trip | {"trip_miles": miles, "base_passenger_fare": fare}
            for miles, fare in FARES * 2
        ],
        "weather_responses": [
            {
                "response_id": 10**6 + i,
                "location_id": location,
                "latitude": 0.0,
                "longitude": 0.0,
                "fetched_at": parse_timestamp(fetched_at),
                "start_epoch_s": to_epoch_seconds(start),
                "end_epoch_s": to_epoch_seconds(end),
                "temperature_2m": temps,
                "precipitation": precips,
            }
            for i, (location, fetched_at, start, end, temps, precips) in enumerate(
                RESPONSES
            )
        ],
        "api_requests": [
            {
                "request_id": f"odd-{i}",
                "received_at": parse_timestamp("2025-03-09 02:14:59.999"),
                "zone_id": 4,
                "body": body,
            }
            for i, body in [*enumerate(REQUEST_BODIES)] * 2
        ],
        "form_entries": [
            {
                "entry_id": -i,
                "submitted_at": parse_timestamp("2025-01-01"),
                "preset": ("rainy", "default", "")[i % 3],
            }
            | row
            for i, row in enumerate(form_inputs, 1)
        ],
        "scheduled_events": [
            {
                "event_id": event_id,
                "zone_id": zone_id,
                "start_ts": parse_timestamp(start),
                "end_ts": parse_timestamp(end),
            }
            for event_id, zone_id, start, end in SESSIONS * 2
        ],
        "zones": [
            {"zone_id": 700, "district": "All", "location_id": "City"},
            {"zone_id": 701, "district": "Unknown", "location_id": "nowhere"},
        ],
        "zone_borders": [
            {"zone_id": a, "neighbour_id": b}
            for a, b in [(700, 700), (701, 700), (4, -7), (-7, 4)]
        ],
    }


def write_sample_with_edge_cases(sample_dir: str, output_dir: Path) -> None:
    for table_name, rows in _build_edge_case_rows().items():
        sample = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        edge_cases = pa.Table.from_pylist(rows, sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{table_name}.parquet"
        )


def write_empty_tables(sample_dir: str, output_dir: Path) -> None:
    for table_name in _build_edge_case_rows():
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table_name}.parquet").empty_table(),
            output_dir / f"{table_name}.parquet",
        )
