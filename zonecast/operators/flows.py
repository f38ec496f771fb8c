"""Origin-destination flows: hourly routes, inbound drivers and the fleet's stationary distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, hour

from zonecast.functions import clock
from zonecast.session import checkpoint

ROUTE_KEY = ["pickup_zone", "dropoff_zone"]

_STEPS_PER_CHECKPOINT = 8


def count_trips_by_route(trips: DataFrame, *by: str) -> DataFrame:
    """Count trips per origin-destination pair and any ``by`` columns, skipping rows with a null key."""
    return (
        trips.dropna(subset=[*by, *ROUTE_KEY])
        .groupBy(*by, *ROUTE_KEY)
        .agg(expr("count(*) AS trips"))
    )


def compute_hourly_flows(trips: DataFrame) -> DataFrame:
    """Compute each route's share of its origin's trips and its net flow against the reverse route, by hour of day."""
    origin_window = "PARTITION BY hour_of_day, pickup_zone"
    zone_pair_window = "PARTITION BY hour_of_day, least(pickup_zone, dropoff_zone), greatest(pickup_zone, dropoff_zone)"
    return count_trips_by_route(
        trips.withColumn("hour_of_day", hour("pickup_ts")), "hour_of_day"
    ).selectExpr(
        "*",
        f"trips / sum(trips) OVER ({origin_window}) AS origin_share",
        f"IF(pickup_zone = dropoff_zone, 0, 2 * trips - sum(trips) OVER ({zone_pair_window})) AS net_trips",
    )


def _count_open_intervals(intervals: DataFrame) -> DataFrame:
    """Count ``open`` intervals per zone and bin boundary, and how many are ``closing`` within the bin or ``long``.

    ``intervals`` has the columns ``zone``, ``opens``, ``closes`` and ``is_long``. Each interval emits a +1 marker
    at the first boundary it crosses and a -1 marker after the last, so its cost is independent of its duration.
    """
    count_columns = ("open", "closing", "long")
    bins_per_week = clock.BINS_PER_WEEK
    markers_expr = """stack(3,
        first_crossed, n, 0L, n_long,
        after - 1, 0L, n_closing, 0L,
        after, -n, -n_closing, -n_long) AS (number, open, closing, long)"""
    zone_window = "OVER (PARTITION BY zone ORDER BY number)"
    return (
        intervals.filter("zone IS NOT NULL AND opens < closes")
        .withColumns(
            {
                "first_crossed": clock.ceil_bin_index("opens"),
                "after": clock.ceil_bin_index("closes"),
            }
        )
        .groupBy("zone", "first_crossed", "after")
        .agg(
            expr("count(*) AS n"),
            count_if(clock.to_bin_index("closes") < col("after")).alias("n_closing"),
            expr("count_if(is_long) AS n_long"),
        )
        .filter("first_crossed < after")
        .selectExpr("zone", markers_expr)
        .groupBy("zone", "number")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .selectExpr(
            "zone",
            "number",
            f"lead(number) {zone_window} - 1 AS until",
            *(f"sum({name}) {zone_window} AS {name}" for name in count_columns),
        )
        .filter("open > 0")
        .selectExpr(
            "*", f"explode(sequence(number, until, {bins_per_week})) AS week_start"
        )
        .selectExpr(
            "*",
            f"explode(sequence(week_start, least(week_start + {bins_per_week - 1}, until))) AS crossed",
        )
        .select(
            "zone",
            clock.bin_index_to_timestamp("crossed").alias("time_bin"),
            *count_columns,
        )
    )


def count_inbound_drivers(trips: DataFrame, max_trip_hours: int = 6) -> DataFrame:
    """Count the drivers en route to each zone at every bin boundary, and those arriving within the bin.

    Trips longer than ``max_trip_hours`` are treated as meter faults and excluded.
    """
    intervals = trips.selectExpr(
        "dropoff_zone AS zone",
        "pickup_ts AS opens",
        "dropoff_ts AS closes",
        "false AS is_long",
    )
    counts = _count_open_intervals(
        intervals.filter(f"closes - opens <= INTERVAL {max_trip_hours} HOURS")
    )
    return counts.drop("long").toDF("zone", "time_bin", "inbound", "arriving_soon")


def count_waiting_riders(rides: DataFrame, long_wait_hours: int = 2) -> DataFrame:
    """Count all riders waiting in each zone at every bin boundary, and those picked up within the bin.

    ``rides`` is the app-dispatched feed. ``long_waits`` counts the waiting riders whose total wait
    exceeds ``long_wait_hours``, whether they booked ahead or found no driver.
    """
    intervals = rides.selectExpr(
        "pulocationid AS zone", "request_datetime AS opens", "pickup_datetime AS closes"
    )
    is_long = f"closes - opens > INTERVAL {long_wait_hours} HOURS AS is_long"
    counts = _count_open_intervals(intervals.selectExpr("*", is_long))
    return counts.toDF("zone", "time_bin", "waiting", "picked_up_soon", "long_waits")


def compute_flow_equilibrium(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each zone's stationary share of drivers (PageRank by power iteration) and its share of demand.

    A driver takes a random outbound trip with probability ``damping``, and otherwise teleports to a
    random zone. Teleports pass through an auxiliary state, the null zone, which needs two transitions
    per zone instead of one per pair of zones and preserves the zones' relative shares.
    """
    routes = checkpoint(count_trips_by_route(trips))
    zones = checkpoint(
        routes.selectExpr(
            "stack(2, pickup_zone, trips, dropoff_zone, 0L) AS (zone, pickups)"
        )
        .groupBy("zone")
        .agg(expr("sum(pickups) AS pickups"))
    )
    zone_count, total_pickups = zones.selectExpr(
        "greatest(count(*), 1)", "coalesce(sum(pickups), 1)"
    ).first()
    trip_transitions = routes.selectExpr(
        "pickup_zone AS source",
        "dropoff_zone AS target",
        f"{damping}D * trips / sum(trips) OVER (PARTITION BY pickup_zone) AS chance",
    )
    # Every state, including the auxiliary one, moves to the auxiliary state with probability at least 1 - damping.
    # Each iteration therefore multiplies the distance from the stationary distribution by at most `damping`.
    teleport_transitions = zones.selectExpr(f"""stack(3,
        zone, NULL, IF(pickups = 0, 1, 1 - {damping}D),
        NULL, zone, {damping}D / {zone_count},
        NULL, NULL, (1 - {damping}D) / {zone_count})""")
    transitions = checkpoint(trip_transitions.union(teleport_transitions))

    def apply_transitions(shares: DataFrame) -> DataFrame:
        by_target = shares.join(transitions, expr("zone <=> source")).groupBy(
            col("target").alias("zone")
        )
        return by_target.agg(
            expr("sum(share * chance) AS share"),
            expr("sum(previous * chance) AS previous"),
        )

    # `previous` lags `share` by one iteration, so their difference bounds the remaining error.
    shares = transitions.filter("source IS NULL").selectExpr(
        "target AS zone",
        "chance AS share",
        f"IF(target IS NULL, 1 / {zone_count}, 0) AS previous",
    )
    error_bound = 2.0
    while error_bound > tolerance:
        for _ in range(_STEPS_PER_CHECKPOINT):
            shares = apply_transitions(shares)
        shares = checkpoint(shares)
        residual, total_zone_share = shares.selectExpr(
            "sum(abs(share - previous))", "sum(IF(zone IS NULL, 0, share))"
        ).first()
        error_bound = min(
            error_bound * damping**_STEPS_PER_CHECKPOINT,
            (residual or 0.0) * damping / (1 - damping),
        )
    return zones.join(shares, "zone").select(
        "zone",
        (col("share") / total_zone_share).alias("driver_share"),
        (col("pickups") / total_pickups).alias("demand_share"),
    )
