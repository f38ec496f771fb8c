"""Builders for the small DataFrames and Parquet files used in hand-checked test cases."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from zonecast.operators.panel import with_ratios
from zonecast.session import create_local_dataframe

TRIP_COLUMNS = "pickup_ts TIMESTAMP_NTZ, dropoff_ts TIMESTAMP_NTZ, pickup_zone BIGINT, dropoff_zone BIGINT"


def night(time_of_day: str | None) -> datetime | None:
    """Return a timestamp around the default cutoff: February 14 for times from noon onward, otherwise the 15th."""
    return time_of_day and datetime.fromisoformat(
        f"2025-02-{14 if time_of_day >= '12' else 15} {time_of_day}"
    )


def bin_timestamp(bin_index: int) -> datetime:
    return datetime(2025, 1, 1) + timedelta(minutes=15 * bin_index)


def _build_trip_rows(*rows: tuple) -> list[tuple]:
    return [(night(pickup), night(dropoff), *zones) for pickup, dropoff, *zones in rows]


YELLOW_TRIP_ROWS = _build_trip_rows(
    ("23:00:00", "23:10", 1, 2),
    ("23:14:59", "23:20", 1, 2),
    ("23:31", "23:44", 2, 1),
    ("23:46", "23:55", 1, 1),
    ("00:00", "00:09", 1, 1),
    ("00:30", "00:41", 1, 2),
    (None, "00:35", 2, 1),
)
FHVHV_TRIP_ROWS = _build_trip_rows(
    ("23:05", "23:12", 2, 1),
    ("23:15", "23:40", 1, 3),
    ("23:15", "23:40", 1, 3),
    ("23:50", "00:05", 1, 2),
    ("23:59", "00:10", 1, None),
    ("00:10", "00:25", 2, 1),
)


def make_trips_df(spark, rows=(*YELLOW_TRIP_ROWS, *FHVHV_TRIP_ROWS)):
    return create_local_dataframe(spark, rows, TRIP_COLUMNS)


def make_counts_df(spark, counts: dict[tuple[int, int], tuple[int, int]]):
    """Build a counts DataFrame from ``{(zone, bin_index): (demand, supply)}``."""
    rows = [
        (zone, bin_timestamp(bin_index), *demand_supply)
        for (zone, bin_index), demand_supply in counts.items()
    ]
    return create_local_dataframe(
        spark, rows, "zone BIGINT, time_bin TIMESTAMP_NTZ, demand BIGINT, supply BIGINT"
    )


def make_panel_df(spark, counts: dict[tuple[int, int], tuple[int, int]]):
    return with_ratios(make_counts_df(spark, counts))


def make_adjacency_df(spark, pairs):
    return create_local_dataframe(spark, pairs, "zone_id BIGINT, neighbour_id BIGINT")


def write_trip_file(
    path: Path, rows: list[tuple], zone_type=pa.int64(), without: tuple[str, ...] = ()
) -> None:
    """Write trips in the raw feed schema: source column names, an extra column and no ``file_month``."""
    prefix = "tpep_" if "yellow_tripdata" in str(path) else ""
    names = [
        f"{prefix}pickup_datetime",
        f"{prefix}dropoff_datetime",
        "PULocationID",
        "DOLocationID",
    ]
    types = [pa.timestamp("us"), pa.timestamp("us"), zone_type, zone_type]
    table = pa.table(
        [pa.array(column, dtype) for column, dtype in zip(zip(*rows), types)], names
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table.append_column("tips", pa.array([1.5] * len(rows))).drop_columns(
            list(without)
        ),
        path,
    )


def write_sample_trip_files(output_dir: Path) -> str:
    write_trip_file(
        output_dir / "yellow_tripdata_2025-02.parquet", YELLOW_TRIP_ROWS, pa.int32()
    )
    write_trip_file(output_dir / "fhvhv_tripdata_2025-02.parquet", FHVHV_TRIP_ROWS)
    return str(output_dir)
