"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, xxhash64

from zonecast.llm.scratch import Scratch


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another by an edge ``(a, b)``.

    Each iteration contracts the graph: it relabels every node with the lowest-hash node among itself and its
    neighbours, then drops self-loops. Ordering by hash keeps long chains from taking one iteration per edge.
    A high-degree node costs only partial aggregates and joins that Spark can split. Each component is
    labelled with one of its node ids.
    """
    edges = scratch.table(_distinct_edges(edges))
    label_history = []
    while not label_history or not edges.isEmpty():
        endpoints = edges.selectExpr(
            "explode(array(a, b)) AS node",
            "if(xxhash64(a) < xxhash64(b), a, b) AS first",
        )
        labels = scratch.table(
            endpoints.groupBy("node").agg(
                min_by("first", xxhash64("first")).alias("component")
            )
        )
        relabelled = edges.join(labels.toDF("a", "new_a"), "a").join(
            labels.toDF("b", "new_b"), "b"
        )
        edges, prev_edges = (
            scratch.table(
                _distinct_edges(relabelled.selectExpr("new_a AS a", "new_b AS b"))
            ),
            edges,
        )
        scratch.drop(prev_edges)
        label_history.append(labels)

    components = label_history.pop()
    for labels in reversed(label_history):
        final_labels = components.toDF("component", "final")
        components = labels.join(final_labels, "component", "left").selectExpr(
            "node", "nvl(final, component) AS component"
        )
    return components
