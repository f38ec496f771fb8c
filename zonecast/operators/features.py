"""Per-zone time series features: the target, lags, velocities and trailing totals.

Windows are partitioned by zone. They run on the panel, which has at most 35,136 rows per zone
per year regardless of trip volume, so busy zones cannot cause partition skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour

from zonecast.defaults import BIN_MINUTES
from zonecast.functions import clock
from zonecast.functions.ratios import demand_excess_ratio
from zonecast.schemas import DEMAND_LAGS, PANEL_KEY

_ZONE_BIN_WINDOW = "PARTITION BY zone ORDER BY bin_number"


def rows_back(column: str, count: int) -> str:
    """Return SQL that lags ``column`` by ``count`` rows per zone, ignoring time gaps. A negative count leads."""
    return f"lag({column}, {count}) OVER (PARTITION BY zone ORDER BY time_bin)"


def bins_back(column: str, count: int) -> str:
    """Return SQL that lags ``column`` by exactly ``count`` bins (null if missing). Requires ``with_bin_number``."""
    bound = f"{count} PRECEDING" if count > 0 else f"{-count} FOLLOWING"
    return f"max({column}) OVER ({_ZONE_BIN_WINDOW} RANGE BETWEEN {bound} AND {bound})"


def with_bin_number(panel: DataFrame) -> DataFrame:
    return panel.withColumn("bin_number", clock.to_bin_index("time_bin"))


def with_history(panel: DataFrame, offsets: str = "rows") -> DataFrame:
    """Add the next demand excess ratio (DER) as the target, two lags each of DER and demand, and the velocities.

    With ``offsets="rows"``, offsets refer to the zone's adjacent rows, which can be hours apart in a sparse
    zone. With ``offsets="time"``, they are exactly 15 and 30 minutes, and yield null if that bin is empty.
    """
    if offsets not in ("rows", "time"):
        raise ValueError(f"offsets must be 'rows' or 'time', not {offsets!r}")
    lag_sql, df = (
        (rows_back, panel) if offsets == "rows" else (bins_back, with_bin_number(panel))
    )
    return df.selectExpr(
        *panel.columns,
        f"{lag_sql('time_bin', -1)} AS target_bin",
        f"{lag_sql('der', -1)} AS target_der",
        f"{lag_sql('der', 1)} AS lag_der_1",
        f"{lag_sql('der', 2)} AS lag_der_2",
        f"{lag_sql('demand', 1)} AS lag_demand_1",
        f"{lag_sql('demand', 2)} AS lag_demand_2",
    ).selectExpr(
        "*",
        "demand - lag_demand_1 AS demand_velocity",
        "lag_demand_1 - lag_demand_2 AS lag_demand_velocity_1",
    )


def with_hour_cycle(df: DataFrame) -> DataFrame:
    """Add ``hour_sin`` and ``hour_cos`` of the bin's hour. Minutes are ignored."""
    return df.withColumns(clock.encode_cyclical_hour(hour("time_bin")))


def with_forecast_bin(df: DataFrame) -> DataFrame:
    """Add ``forecast_bin``, the bin being predicted, which is one bin after ``time_bin``."""
    return df.withColumn(
        "forecast_bin", col("time_bin") + clock.minute_interval(BIN_MINUTES)
    )


def get_market_feature_names(df: DataFrame) -> list[str]:
    """Return the elasticity, lag and velocity columns used by the model, in DataFrame column order."""
    keywords = ("elasticity", "lag", "velocity")
    return [
        name
        for name in df.columns
        if name not in DEMAND_LAGS and any(keyword in name for keyword in keywords)
    ]


def compute_trailing_demand(panel: DataFrame) -> DataFrame:
    """Compute each zone's demand over the trailing hour, day and week, including the current bin."""

    def build_trailing_sum(column: str, num_bins: int) -> str:
        # Subtract two running totals: they are computed incrementally, while a sliding frame is recomputed per row.
        sum_prefix = f"sum({column}) OVER ({_ZONE_BIN_WINDOW} RANGE BETWEEN UNBOUNDED PRECEDING AND"
        return f"{sum_prefix} CURRENT ROW) - coalesce({sum_prefix} {num_bins} PRECEDING), 0)"

    totals = with_bin_number(panel).selectExpr(
        *PANEL_KEY,
        "demand",
        f"{build_trailing_sum('demand', clock.BINS_PER_HOUR)} AS demand_1h",
        f"{build_trailing_sum('demand', clock.BINS_PER_DAY)} AS demand_24h",
        f"{build_trailing_sum('demand', clock.BINS_PER_WEEK)} AS demand_7d",
        f"{build_trailing_sum('supply', clock.BINS_PER_HOUR)} AS supply_1h",
        f"max(demand) OVER ({_ZONE_BIN_WINDOW} RANGE {clock.BINS_PER_DAY - 1} PRECEDING) AS peak_demand_24h",
    )
    *leading_columns, peak_column = totals.columns
    return totals.select(
        *leading_columns,
        demand_excess_ratio("demand_1h", "supply_1h").alias("der_1h"),
        peak_column,
    )
