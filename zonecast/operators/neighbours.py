"""Zone adjacency, and demand and supply aggregated over neighbouring zones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr

from zonecast.functions.ratios import demand_excess_ratio
from zonecast.functions.surge import SURGE_DER


def build_neighbour_pairs(borders: DataFrame) -> DataFrame:
    """Return a symmetric, deduplicated edge list of adjacent zones, excluding self-loops."""
    symmetric_pairs_expr = (
        "stack(2, zone_id, neighbour_id, neighbour_id, zone_id) AS (zone, neighbour)"
    )
    return (
        borders.filter("zone_id <> neighbour_id")
        .selectExpr(symmetric_pairs_expr)
        .distinct()
    )


def compute_neighbour_pressure(panel: DataFrame, borders: DataFrame) -> DataFrame:
    """Aggregate the demand and supply of neighbouring zones in the same bin for each panel row.

    Each row is exploded to its own zone and its neighbours, which avoids a self-join on the panel.
    """
    adjacency_lists = (
        build_neighbour_pairs(borders)
        .groupBy("zone")
        .agg(collect_list("neighbour").alias("neighbours"))
    )
    exploded_panel = panel.join(adjacency_lists, "zone", "left").selectExpr(
        "*", "explode(concat(array(zone), coalesce(neighbours, array()))) AS receiver"
    )
    return (
        exploded_panel.selectExpr(
            "receiver AS zone",
            "time_bin",
            "receiver <> zone AS nearby",
            "demand",
            "supply",
            "der",
        )
        .groupBy("zone", "time_bin")
        .agg(
            expr("max(der) FILTER (WHERE NOT nearby) AS der"),
            expr("count_if(nearby) AS active_neighbours"),
            expr("sum(IF(nearby, demand, 0)) AS neighbour_demand"),
            expr("sum(IF(nearby, supply, 0)) AS neighbour_supply"),
            expr(f"count_if(nearby AND der >= {SURGE_DER}D) AS surging_neighbours"),
        )
        .filter("der IS NOT NULL")
        .withColumn(
            "neighbour_der", demand_excess_ratio("neighbour_demand", "neighbour_supply")
        )
    )
