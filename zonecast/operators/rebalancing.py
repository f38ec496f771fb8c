"""Rebalance spare drivers to adjacent zones with a shortage.

Each time bin is an independent maximum-flow problem with at most one edge per border, so bins are
solved in parallel and the problem size does not depend on trip volume.
"""

import sys
from collections import Counter, defaultdict, deque

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, udf

from zonecast.operators.neighbours import build_neighbour_pairs

# Pickle the solver by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _find_augmenting_path(
    source: int, adjacency: dict, shortage: dict, inflow: dict
) -> list[tuple[int, int]] | None:
    """Return the forward edges of an augmenting path from ``source`` using BFS, or None if there is none."""
    paths = {source: []}
    queue = deque([source])
    while queue:
        sender = queue.popleft()
        for receiver in adjacency[sender]:
            path = [*paths[sender], (sender, receiver)]
            if shortage[receiver]:
                return path
            for next_sender, flow in inflow[receiver].items():
                if flow and next_sender not in paths:
                    paths[next_sender] = path
                    queue.append(next_sender)
    return None


def best_moves(lanes: list[list[int]]) -> list[list[int]]:
    """Return the driver moves of a maximum flow over ``[sender, receiver, spare, shortage]`` edges."""
    spare = {}
    shortage = {}
    adjacency = defaultdict(list)
    inflow = defaultdict(Counter)
    for sender, receiver, sender_spare, receiver_shortage in lanes:
        spare[sender], shortage[receiver] = sender_spare, receiver_shortage
        adjacency[sender].append(receiver)

    for source in spare:
        while spare[source] and (
            path := _find_augmenting_path(source, adjacency, shortage, inflow)
        ):
            reverse_edges = [
                (sender, receiver) for (_, receiver), (sender, _) in zip(path, path[1:])
            ]
            sink = path[-1][1]
            bottleneck = min(
                spare[source],
                shortage[sink],
                *(inflow[receiver][sender] for sender, receiver in reverse_edges),
            )
            spare[source] -= bottleneck
            shortage[sink] -= bottleneck
            for sender, receiver in path:
                inflow[receiver][sender] += bottleneck
            for sender, receiver in reverse_edges:
                inflow[receiver][sender] -= bottleneck
    return [
        [sender, receiver, n]
        for receiver, senders in inflow.items()
        for sender, n in senders.items()
        if n
    ]


def plan_moves(panel: DataFrame, borders: DataFrame) -> DataFrame:
    """Return an optimal plan per bin as rows of ``time_bin``, ``from_zone``, ``to_zone`` and ``drivers``."""
    senders = panel.selectExpr("time_bin", "zone", "supply - demand AS spare").filter(
        "spare > 0"
    )
    receivers = panel.selectExpr(
        "time_bin", "zone AS neighbour", "demand - supply AS shortage"
    ).filter("shortage > 0")
    max_flow_udf = udf(best_moves, "ARRAY<ARRAY<BIGINT>>", useArrow=True)
    # The edges are small but expensive to solve, so fix the partition count to prevent AQE coalescing.
    num_partitions = panel.sparkSession.sparkContext.defaultParallelism
    return (
        senders.join(build_neighbour_pairs(borders), "zone")
        .join(receivers, ["time_bin", "neighbour"])
        .repartition(num_partitions, "time_bin")
        .groupBy("time_bin")
        .agg(
            expr(
                "sort_array(collect_list(array(zone, neighbour, spare, shortage))) AS lanes"
            )
        )
        .select("time_bin", explode(max_flow_udf("lanes")).alias("move"))
        .selectExpr(
            "time_bin",
            "move[0] AS from_zone",
            "move[1] AS to_zone",
            "move[2] AS drivers",
        )
    )


def coverage(panel: DataFrame, moves: DataFrame) -> DataFrame:
    """Sum spare drivers, shortage and the shortage covered by ``moves`` for each bin."""
    imbalance = panel.selectExpr(
        "time_bin",
        "greatest(supply - demand, 0) AS spare",
        "greatest(demand - supply, 0) AS shortage",
        "0L AS covered",
    )
    combined = imbalance.union(moves.selectExpr("time_bin", "0L", "0L", "drivers"))
    return combined.groupBy("time_bin").agg(
        *(F.sum(name).alias(name) for name in ("spare", "shortage", "covered"))
    )
