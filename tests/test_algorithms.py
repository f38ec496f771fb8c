"""Check queries that have no SQL reference against brute-force implementations and error bounds."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.builders import make_adjacency_df, night, make_panel_df, make_trips_df
from tests.compare import collect_sorted_rows, run_sql
from zonecast.defaults import CUTOFF
from zonecast.model import clusters
from zonecast.operators import flows, regions, sketches
from zonecast.operators.ordered import compute_weighted_summary
from zonecast.operators.rebalancing import best_moves
from zonecast.plans import backtests, market
from zonecast.plans.inputs_sql import NEIGHBOURS_CTE
from zonecast.plans.panels_sql import STANDARDIZED_TRIPS, ZONE_PANEL
from zonecast.session import create_local_dataframe

STEP = timedelta(minutes=15)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def fetch_sorted_rows(data_dir: str, sql: str, columns: str = "*") -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(
            data_dir, f"SELECT {columns} FROM ({sql}) ORDER BY ALL"
        ).to_pylist()
    ]


@pytest.fixture(scope="module")
def trips(odd_dir):
    return fetch_sorted_rows(
        odd_dir, STANDARDIZED_TRIPS, "pickup_ts, dropoff_ts, pickup_zone, dropoff_zone"
    )


@pytest.fixture(scope="module")
def histories(odd_dir):
    """Return panel rows grouped by zone and sorted by time."""
    return group_by_key(
        (row["zone"], row)
        for row in run_sql(odd_dir, f"{ZONE_PANEL} ORDER BY ALL").to_pylist()
    )


@pytest.fixture(scope="module")
def neighbours(odd_dir):
    return group_by_key(
        fetch_sorted_rows(odd_dir, f"WITH {NEIGHBOURS_CTE} SELECT * FROM neighbours")
    )


def flood_fill(cells: dict, neighbours: dict) -> list[tuple]:
    rows, unvisited = [], set(cells)
    while unvisited:
        region = [unvisited.pop()]
        for time, zone in region:
            adjacent = unvisited & {
                (time - STEP, zone),
                (time + STEP, zone),
                *((time, n) for n in neighbours[zone]),
            }
            unvisited -= adjacent
            region.extend(adjacent)
        summary = (*min(region), len(region), len({zone for _, zone in region}))
        rows += [(zone, time, cells[time, zone], *summary) for time, zone in region]
    return sorted(rows)


def test_surge_regions_match_flood_fill(spark, odd_dir, histories, neighbours):
    cells = {
        (r["time_bin"], zone): r["der"]
        for zone, rows in histories.items()
        for r in rows
        if r["der"] >= 1.5
    }
    assert collect_sorted_rows(market.surge_regions(spark, odd_dir)) == flood_fill(
        cells, neighbours
    )


def test_surge_regions_merge_across_time_partitions_of_all_sizes(spark):
    rng = random.Random(5)
    borders = [(zone, zone + 1) for zone in range(-3, 5)]
    surge_cells = {
        (zone, n) for zone in range(1, 6) for n in range(150) if rng.random() < 0.62
    }
    # Add two long-running surges that connect only in their last time bin.
    surge_cells |= (
        {(-3, n) for n in range(5, 150)} | {(-1, n) for n in range(150)} | {(-2, 149)}
    )
    panel_df = make_panel_df(spark, dict.fromkeys(surge_cells, (3, 2)))

    cells = {
        (time, zone): der
        for time, zone, der in collect_sorted_rows(panel_df, "time_bin", "zone", "der")
    }
    expected = flood_fill(
        cells, group_by_key([*borders, *(pair[::-1] for pair in borders)])
    )
    assert (
        collect_sorted_rows(
            regions.find_surge_regions(
                panel_df, make_adjacency_df(spark, borders), slab_bins=2
            )
        )
        == expected
    )


def brute_force_min_cut(surplus: dict, shortage: dict, adjacency: dict) -> int:
    """Return the maximum number of movable drivers by finding the minimum cut over all sender subsets."""
    senders = [sender for sender in surplus if shortage.keys() & adjacency[sender]]
    subsets = (
        subset
        for size in range(len(senders) + 1)
        for subset in itertools.combinations(senders, size)
    )
    return min(
        sum(surplus[s] for s in senders if s not in subset)
        + sum(shortage.get(r, 0) for r in {r for s in subset for r in adjacency[s]})
        for subset in subsets
    )


def assert_feasible(
    moves: list, surplus: dict, shortage: dict, adjacency: dict
) -> None:
    flow_by_zone = Counter()
    for sender, receiver, drivers in moves:
        assert (
            drivers > 0
            and sender in surplus
            and receiver in shortage
            and receiver in adjacency[sender]
        )
        flow_by_zone.update({sender: drivers, receiver: drivers})
    assert flow_by_zone <= Counter(surplus | shortage)


def test_best_moves_total_flow_equals_min_cut():
    rng = random.Random(11)
    for _ in range(500):
        max_capacity = rng.choice([3, 10**12])
        surplus, shortage = (
            {zone: rng.randint(1, max_capacity) for zone in zones}
            for zones in (range(6), range(6, 12))
        )
        adjacency = {
            sender: rng.sample(list(shortage), rng.randint(1, 3)) for sender in surplus
        }
        moves = best_moves(
            [[s, r, surplus[s], shortage[r]] for s in surplus for r in adjacency[s]]
        )
        assert_feasible(moves, surplus, shortage, adjacency)
        assert sum(drivers for *_, drivers in moves) == brute_force_min_cut(
            surplus, shortage, adjacency
        )


def test_saved_rebalancing_plan_is_feasible_and_optimal_in_every_bin(
    spark, odd_dir, histories, neighbours, tmp_path
):
    actual = collect_sorted_rows(
        market.driver_rebalancing(spark, odd_dir, str(tmp_path))
    )
    moves_by_bin = group_by_key(
        (time, move)
        for time, *move in collect_sorted_rows(spark.read.parquet(f"{tmp_path}/moves"))
    )
    expected = []
    for time, rows in sorted(
        group_by_key(
            (r["time_bin"], r) for rows in histories.values() for r in rows
        ).items()
    ):
        net_supply = Counter({r["zone"]: r["supply"] - r["demand"] for r in rows})
        surplus, shortage = +net_supply, -net_supply
        assert_feasible(moves_by_bin[time], surplus, shortage, neighbours)
        expected.append(
            (
                time,
                surplus.total(),
                shortage.total(),
                brute_force_min_cut(surplus, shortage, neighbours),
            )
        )
    assert actual == expected


def solve_reference_equilibrium(trips: list[tuple]) -> tuple[list, np.ndarray]:
    routes = Counter((a, b) for *_, a, b in trips if None not in (a, b))
    zones = sorted({zone for route in routes for zone in route})
    counts = np.array([[routes[a, b] for b in zones] for a in zones])
    num_zones = len(zones)
    outflow = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        outflow > 0,
        0.85 * counts / np.maximum(outflow, 1) + 0.15 / num_zones,
        1 / num_zones,
    )
    stationary_distribution = np.linalg.solve(
        np.eye(num_zones) - transition_matrix.T + 1, np.ones(num_zones)
    )
    return zones, np.column_stack([stationary_distribution, outflow / outflow.sum()])


def test_flow_equilibrium_matches_stationary_distribution(spark, odd_dir, trips):
    dangling_node_trips = [(None, None, 0, zone) for zone in range(1, 4)]
    for rows, result_df in [
        (trips, market.driver_flow_equilibrium(spark, odd_dir)),
        (
            dangling_node_trips,
            flows.compute_flow_equilibrium(make_trips_df(spark, dangling_node_trips)),
        ),
    ]:
        (zones, shares), actual = solve_reference_equilibrium(
            rows
        ), collect_sorted_rows(result_df)
        assert [row[0] for row in actual] == zones
        np.testing.assert_allclose(
            [row[1:] for row in actual], shares, atol=1e-10, rtol=0
        )


def mean_or_none(values: list):
    return statistics.fmean(values) if len(values) else None


def test_exponential_smoothing_matches_reference_recurrence(spark, odd_dir, histories):
    expected = []
    for (zone, rows), alpha_percent in itertools.product(
        histories.items(), (10, 30, 50, 70)
    ):
        alpha = alpha_percent / 100
        smoothed = list(
            itertools.accumulate(
                (r["der"] for r in rows),
                lambda acc, der: alpha * der + (1 - alpha) * acc,
            )
        )
        errors = group_by_key(
            (r["time_bin"] < CUTOFF, abs(forecast - next_row["der"]))
            for r, forecast, next_row in zip(rows, smoothed, rows[1:])
        )
        expected.append(
            (
                zone,
                alpha_percent,
                mean_or_none(errors[True]),
                mean_or_none(errors[False]),
                smoothed[-1],
            )
        )
    assert collect_sorted_rows(backtests.smoothed_der_forecast(spark, odd_dir)) == [
        pytest.approx(r, abs=1e-11) for r in expected
    ]


def test_zone_weights_match_ridge_regression_solution(spark, odd_dir, histories):
    expected = []
    for zone, rows in histories.items():
        samples = defaultdict(list)
        for lag_2, lag_1, current, lead_1 in zip(rows, rows[1:], rows[2:], rows[3:]):
            features = [
                1,
                lag_1["der"],
                lag_2["der"],
                current["supply_elasticity"],
                (current["demand"] - lag_1["demand"]) / 10,
            ]
            samples[current["time_bin"] < CUTOFF].append([*features, lead_1["der"]])
        train, test = (
            np.reshape(samples[is_train], (-1, 6)) for is_train in (True, False)
        )
        if len(train):
            augmented = np.vstack([train, np.eye(5, 6)])
            weights = np.linalg.lstsq(augmented[:, :5], augmented[:, 5])[0]
            errors = abs(test[:, :5] @ weights - test[:, 5])
            expected.append(
                (zone, len(train), len(test), *weights, mean_or_none(errors))
            )
    assert collect_sorted_rows(backtests.zone_linear_models(spark, odd_dir)) == [
        pytest.approx(r, abs=1e-9) for r in expected
    ]


def test_each_zone_is_assigned_to_nearest_centroid(spark, odd_dir, trips):
    counts = defaultdict(lambda: np.zeros(48))
    for pickup, _, *zones in trips:
        for endpoint_index, zone in enumerate(zones):
            if pickup and zone is not None:
                counts[zone][24 * endpoint_index + pickup.hour] += 1
    zones, activity, cluster, distance = map(
        np.array,
        zip(*collect_sorted_rows(market.zone_profile_clusters(spark, odd_dir))),
    )
    count_matrix = np.array([counts[zone] for zone in sorted(counts)])

    assert (list(zones), list(activity)) == (
        sorted(counts),
        list(count_matrix.sum(axis=1)),
    )
    assert list(dict.fromkeys(cluster)) == [1, 2, 3, 4]
    centroids = np.array(
        [
            count_matrix[cluster == n].sum(axis=0) / activity[cluster == n].sum()
            for n in range(1, 5)
        ]
    )
    centroid_distances = np.linalg.norm(
        (count_matrix / activity[:, None])[:, None] - centroids, axis=2
    )
    np.testing.assert_allclose(
        distance, centroid_distances[np.arange(len(zones)), cluster - 1], atol=1e-9
    )
    np.testing.assert_allclose(distance, centroid_distances.min(axis=1), atol=1e-6)


def test_clustering_is_robust_to_low_activity_outliers(spark):
    rng = np.random.default_rng(4)
    base_profiles = rng.dirichlet(np.full(48, 3), size=4)
    high_activity_rows = [
        (
            zone,
            50_000,
            (rng.multinomial(50_000, base_profiles[zone % 4]) / 50_000).tolist(),
        )
        for zone in range(20)
    ]
    low_activity_rows = [(zone, 1, np.eye(48)[zone].tolist()) for zone in range(20, 30)]
    profiles_df = create_local_dataframe(
        spark,
        high_activity_rows + low_activity_rows,
        "zone BIGINT, activity BIGINT, profile ARRAY<DOUBLE>",
    )
    actual = collect_sorted_rows(
        clusters.cluster_profiles(profiles_df), "zone", "cluster"
    )
    assert actual[:20] == [(zone, zone % 4 + 1) for zone in range(20)]


def test_cluster_count_does_not_exceed_distinct_profile_count(spark):
    trips_df = make_trips_df(
        spark, [(night("23:00"), None, *route) for route in [(5, 2), (5, 2), (7, 1)]]
    )
    result_df = clusters.cluster_profiles(clusters.build_hourly_profiles(trips_df))
    assert collect_sorted_rows(result_df) == [
        (1, 1, 1, 0),
        (2, 2, 1, 0),
        (5, 2, 2, 0),
        (7, 1, 2, 0),
    ]


def assert_quantiles(actual: list[tuple], groups: dict) -> None:
    assert [row[:-4] for row in actual] == sorted(groups)
    for *key, count, p50, p90, p99 in actual:
        values = np.array(groups[tuple(key)])
        assert count == len(values) and p50 <= p90 <= p99
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert estimate in values
            assert (
                np.mean(values < estimate) <= quantile + 0.01
                and np.mean(values <= estimate) >= quantile - 0.01
            )


def test_der_quantiles_are_within_rank_error_bound(spark, odd_dir, histories):
    der_by_zone = {
        (zone,): [row["der"] for row in rows] for zone, rows in histories.items()
    }
    assert_quantiles(
        collect_sorted_rows(market.approx_der_quantiles(spark, odd_dir)), der_by_zone
    )


def test_trip_duration_quantiles_are_within_rank_error_bound(spark, odd_dir, trips):
    valid_trips = [
        trip
        for trip in trips
        if trip[0] and trip[1] and trip[0] <= trip[1] and trip[3] is not None
    ]
    trip_minutes = group_by_key(
        ((zone, start.hour), (end - start) / timedelta(minutes=1))
        for start, end, _, zone in valid_trips
    )
    assert_quantiles(
        collect_sorted_rows(market.approx_trip_minutes(spark, odd_dir)), trip_minutes
    )


def test_quantiles_stay_accurate_when_merged_across_partitions(spark):
    df = spark.range(200_000, numPartitions=24).selectExpr(
        "0 AS zone", "double(id * id % 100003) AS value"
    )
    estimates = collect_sorted_rows(
        sketches.estimate_quantiles(df, ["zone"], "value", "n")
    )
    assert_quantiles(estimates, {(0,): np.arange(200_000) ** 2 % 100003})


def test_distinct_route_counts_are_exact_within_sketch_capacity(spark, odd_dir, trips):
    dated_routes = [
        (str(pickup.date()), (a, b))
        for pickup, _, a, b in trips
        if None not in (pickup, a, b)
    ]
    routes_by_period = group_by_key(
        (period, route)
        for day, route in dated_routes
        for period in (day, day[:7], "all")
    )
    expected = sorted(
        (period, len(routes), len(set(routes)))
        for period, routes in routes_by_period.items()
    )
    assert (
        collect_sorted_rows(market.approx_distinct_routes(spark, odd_dir)) == expected
    )


def test_distinct_route_estimate_is_accurate_and_invariant_to_duplicates_and_order(
    spark,
):
    trips_df = spark.range(60_000).selectExpr(
        "TIMESTAMP_NTZ'2025-01-01' AS pickup_ts",
        "id div 250 AS pickup_zone",
        "id % 250 AS dropoff_zone",
    )
    estimates = {
        row.routes
        for variant_df in (
            trips_df.coalesce(1),
            trips_df.union(trips_df).repartition(5),
        )
        for row in sketches.estimate_distinct_routes(
            sketches.build_daily_route_sketches(variant_df)
        ).collect()
    }
    assert list(estimates) == [pytest.approx(60_000, rel=0.03)]


def test_medians_are_exact_when_group_spans_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(500) / 7 for _ in range(size)]
        for size in (1, 2, 1000, 2001)
    }
    rows = [
        (size, value, n)
        for size, values in groups.items()
        for value, n in Counter(values).items()
    ]
    summary_df = compute_weighted_summary(
        create_local_dataframe(spark, rows, "size INT, value DOUBLE, n BIGINT"),
        ["size"],
    )
    expected = [
        (size, size, statistics.fmean(values), statistics.median(values))
        for size, values in groups.items()
    ]
    assert collect_sorted_rows(summary_df) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]
