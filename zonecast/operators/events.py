"""Panel features and demand uplift derived from scheduled events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide

from zonecast.functions import clock
from zonecast.operators.ordered import with_running_totals

SESSION_KEY = ["event_id", "zone", "start_ts", "end_ts"]

# One-hour windows around a session: output column -> (whether it counts arrivals, window start expression).
_UPLIFT_HOURS = {
    "arrivals_before": (True, "start_ts - INTERVAL 1 HOUR"),
    "usual_arrivals": (True, "start_ts - INTERVAL 1 HOUR - INTERVAL 7 DAYS"),
    "pickups_after": (False, "end_ts"),
    "usual_pickups": (False, "end_ts - INTERVAL 7 DAYS"),
}


def get_valid_sessions(events: DataFrame) -> DataFrame:
    """Return the distinct sessions that have a zone and end after they start."""
    valid_events = events.filter("zone_id IS NOT NULL AND start_ts < end_ts")
    return (
        valid_events.withColumnRenamed("zone_id", "zone")
        .selectExpr(*SESSION_KEY)
        .distinct()
    )


def _union_panel_and_markers(panel: DataFrame, markers: DataFrame) -> DataFrame:
    """Union panel rows with event markers so that a window function can replace a range join."""
    return panel.selectExpr("*", "true AS in_panel").unionByName(
        markers, allowMissingColumns=True
    )


def with_event_count(panel: DataFrame, events: DataFrame) -> DataFrame:
    """Add the number of distinct events with a session in the zone that overlaps the bin.

    Each session emits +1 at its first bin and -1 after its last, so its cost is independent of its
    duration. Bins already covered by an earlier session of the same event are excluded.
    """
    preceding_window = "PARTITION BY zone, event_id ORDER BY opens, closes ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    markers = (
        get_valid_sessions(events)
        .withColumns(
            {
                "opens": clock.to_bin_index("start_ts"),
                "closes": clock.ceil_bin_index("end_ts"),
            }
        )
        .withColumn(
            "opens", expr(f"greatest(opens, max(closes) OVER ({preceding_window}))")
        )
        .filter("opens < closes")
        .selectExpr("zone", "stack(2, opens, 1, closes, -1) AS (number, step)")
        .select(
            "zone", clock.bin_index_to_timestamp("number").alias("time_bin"), "step"
        )
    )
    return (
        _union_panel_and_markers(panel, markers)
        .selectExpr(
            "*",
            "coalesce(sum(step) OVER (PARTITION BY zone ORDER BY time_bin), 0) AS event_count",
        )
        .filter("in_panel")
        .drop("in_panel", "step")
    )


def with_event_proximity(panel: DataFrame, events: DataFrame) -> DataFrame:
    """Add the minutes until the zone's next session starts and since its last one ended."""
    markers = get_valid_sessions(events).selectExpr(
        "zone",
        "stack(2, start_ts, start_ts, NULL, end_ts, NULL, end_ts) AS (time_bin, starts, ends)",
    )
    next_start = expr("min(starts) OVER (PARTITION BY zone ORDER BY time_bin DESC)")
    last_end = expr("max(ends) OVER (PARTITION BY zone ORDER BY time_bin)")
    proximity_columns = {
        "minutes_to_start": clock.minutes_between("time_bin", next_start),
        "minutes_since_end": clock.minutes_between(last_end, "time_bin"),
    }
    return (
        _union_panel_and_markers(panel, markers)
        .withColumns(proximity_columns)
        .filter("in_panel")
        .drop("in_panel", "starts", "ends")
    )


def _with_running_trip_count(markers: DataFrame, trips: DataFrame) -> DataFrame:
    """Add ``trips_before``, a running count of the zone's pickups or arrivals before each marker's ``ts``.

    Only clock hours containing a marker are counted, which is sufficient for markers at most an hour apart.
    """
    group_key = ["zone", "arriving"]
    trip_endpoints = trips.selectExpr(
        "*", "explode(array(true, false)) AS arriving"
    ).selectExpr(
        "IF(arriving, dropoff_zone, pickup_zone) AS zone",
        "arriving",
        "IF(arriving, dropoff_ts, pickup_ts) AS ts",
    )
    clock_hour = clock.bin_start("ts", 60).alias("clock_hour")
    counts_by_ts = (
        trip_endpoints.select("*", clock_hour)
        .join(
            markers.select(*group_key, clock_hour).distinct(),
            [*group_key, "clock_hour"],
            "left_semi",
        )
        .selectExpr(*group_key, "ts", "1 AS n")
        .union(markers.selectExpr(*group_key, "ts", "0"))
        .groupBy(*group_key, "ts")
        .agg(expr("sum(n) AS n"))
    )
    running_counts = with_running_totals(
        counts_by_ts, group_key, "ts", ["n"]
    ).selectExpr(*group_key, "ts", "n_running - n AS trips_before")
    return markers.join(running_counts, [*group_key, "ts"])


def compute_demand_uplift(trips: DataFrame, events: DataFrame) -> DataFrame:
    """Compare arrivals in the hour before each session and pickups in the hour after with the previous week.

    Each hourly count is the difference between the running counts at the window's end and start. This avoids
    a many-to-many join between trips and sessions in the same zone and hour.
    """
    stack_args = ", ".join(
        f"'{name}', {is_arrival}, {start_expr}, -1, '{name}', {is_arrival}, {start_expr} + INTERVAL 1 HOUR, 1"
        for name, (is_arrival, start_expr) in _UPLIFT_HOURS.items()
    )
    markers = get_valid_sessions(events).selectExpr(
        "*",
        f"stack({2 * len(_UPLIFT_HOURS)}, {stack_args}) AS (span, arriving, ts, sign)",
    )
    return (
        _with_running_trip_count(markers, trips)
        .groupBy(*SESSION_KEY)
        .pivot("span", list(_UPLIFT_HOURS))
        .agg(expr("sum(sign * trips_before)"))
        .withColumn("uplift", try_divide("pickups_after", "usual_pickups"))
    )
