"""Weighted source mixing, with token budgets allocated down a hierarchy such as domain, language, source.

Uses only DataFrame functions. Window functions run over tree nodes or a bounded number of hash buckets,
never over a leaf's documents, so mixing tolerates skew where one source holds most of the corpus.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from zonecast.llm.rows import unpack_row, text_or_empty, pack_row
from zonecast.llm.scratch import Scratch
from zonecast.session import broadcast_if_small

_BROADCAST_LEAVES = 200_000
# Radix selection finds the sampling cutoff from the order key's first one, two and three bytes, then the full key.
_REFINEMENT_SHIFTS = (56, 48, 40, 0)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column that assigns documents to nodes, and the relative sibling weights.

    Null names form a separate node. Null and unlisted names get the ``default`` weight.
    """

    node: str | Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("Weights must be finite and not negative")

    def name(self) -> Column:
        return (col(self.node) if isinstance(self.node, str) else self.node).cast(
            "string"
        )

    def weight(self, name: Column) -> Column:
        weight_map = create_map(
            *(
                lit(item)
                for key, weight in self.weights.items()
                for item in (key, float(weight))
            )
        )
        return coalesce(
            try_element_at(weight_map.cast("map<string, double>"), name),
            lit(float(self.default)),
        )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split ``parent_budget`` by ``weight`` in whole tokens, redistributing any excess over ``capacity`` to siblings."""
    sibling_window = Window.partitionBy("parent")
    saturation_order = sibling_window.orderBy(try_divide("capacity", "weight"), "path")
    cumulative_window = saturation_order.rowsBetween(Window.unboundedPreceding, 0)
    # Water-filling: if all preceding siblings are at capacity, the rest get this many tokens per unit of weight.
    tokens_per_weight = try_divide(
        col("parent_budget")
        - F.sum("capacity").over(cumulative_window)
        + col("capacity"),
        greatest(
            F.sum("weight").over(sibling_window)
            - F.sum("weight").over(cumulative_window)
            + col("weight"),
            "weight",
        ),
    )
    max_rate = coalesce(F.max("rate").over(sibling_window), lit(0.0))
    shares = nodes.withColumn("rate", tokens_per_weight).withColumn(
        "share", least(max_rate * col("weight"), "capacity")
    )
    floored_share = floor("share")
    remainder = col("parent_budget") - F.sum(floored_share).over(sibling_window)
    rounds_up = (
        row_number().over(sibling_window.orderBy(floored_share - col("share"), "path"))
        <= remainder
    )
    return shares.select(
        "path",
        "tokens",
        least(floored_share + rounds_up.cast("long"), "capacity").alias("budget"),
    )


def allocate_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int,
    max_epochs: float,
) -> DataFrame:
    """Add a token ``budget`` to each leaf, given its ``path`` (one name per level) and ``tokens`` count.

    A node's capacity is ``max_epochs`` passes over its leaves' tokens. A leaf's shortfall is redistributed to
    its siblings first, and to an ancestor's siblings only once that ancestor's whole subtree is at capacity.
    """
    path = col("path")
    has_positive_weight = (
        array_min(
            array(*(level.weight(path[depth]) for depth, level in enumerate(levels)))
        )
        > 0
    )
    leaves = leaves.withColumn(
        "capacity",
        when(has_positive_weight, floor(col("tokens") * max_epochs)).otherwise(0),
    )
    budgets = None
    for depth, level in enumerate(levels):
        nodes = leaves.groupBy(F.slice(path, 1, depth + 1).alias("path")).agg(
            F.sum("tokens").alias("tokens"), F.sum("capacity").alias("capacity")
        )
        nodes = nodes.withColumns(
            {"parent": F.slice(path, 1, depth), "weight": level.weight(path[depth])}
        )
        if budgets is None:
            nodes = nodes.withColumn("parent_budget", lit(total_tokens).cast("long"))
        else:
            nodes = nodes.join(
                budgets.selectExpr("path AS parent", "budget AS parent_budget"),
                "parent",
            )
        budgets = _allocate_sibling_budgets(nodes)
    return budgets


def _order_key(epoch_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), col(epoch_col).cast("long"), "identity")


def _with_sampling_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Compute each leaf's ``full_epochs`` and the inclusive ``last_key`` cutoff for its partial epoch, if any."""
    cutoffs = budgets.filter("budget > 0").selectExpr(
        "path",
        "budget",
        "budget DIV tokens AS full_epochs",
        "budget % tokens AS missing",
        "0L AS last_key",
    )
    order_key = _order_key("full_epochs", seed)
    in_cutoff_bucket = lit(True)
    for shift in _REFINEMENT_SHIFTS:
        cutoffs = broadcast_if_small(cutoffs, _BROADCAST_LEAVES)
        buckets = doc_sizes.join(cutoffs, "path").filter(in_cutoff_bucket)
        buckets = buckets.groupBy(
            "path", "missing", shiftright(order_key, shift).alias("last_key")
        )
        buckets = buckets.agg(F.sum("tokens").alias("tokens"))
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("path").orderBy("last_key")
        ) - col("tokens")
        cutoff_buckets = buckets.withColumn(
            "missing", col("missing") - preceding_tokens
        ).filter("missing BETWEEN 1 AND tokens")
        cutoffs = cutoffs.select("path", "budget", "full_epochs").join(
            cutoff_buckets.drop("tokens"), "path", "left"
        )
        in_cutoff_bucket = shiftright(order_key, shift) == col("last_key")
    return broadcast_if_small(cutoffs, _BROADCAST_LEAVES)


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None = None,
    max_epochs: float = 2.0,
    seed: int = 0,
    token_count: Column | None = None,
) -> DataFrame:
    """Sample ``total_tokens`` (default: the corpus size) from ``docs`` according to the level weights.

    Each leaf orders its documents by a new seeded hash every epoch and selects those that start within its
    budget. The result has one row per sampled occurrence, with ``path``, ``leaf_budget``, ``epoch`` (zero-based),
    ``order_key`` and ``n_tokens``. ``token_count`` gives a document's size and defaults to its word count.

    Documents are never truncated, so a leaf's last document may exceed its budget. Documents without tokens,
    such as null or empty texts, are never sampled. Rows with the same id (including null) and text are sampled
    together. If the corpus is too small, every leaf contributes ``max_epochs``. Empty input produces an empty result.
    """
    if not levels or not 0 < max_epochs < math.inf or (total_tokens or 0) < 0:
        raise ValueError(
            "Mixing needs a level, a positive number of epochs and a budget that is not negative"
        )
    doc_size = (
        regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))
        if token_count is None
        else token_count
    )
    candidates = docs.select(
        pack_row(),
        array(*(level.name() for level in levels)).alias("path"),
        xxhash64("doc_id", text_or_empty()).alias("identity"),
        # Wrap the size in a generator so it is evaluated once rather than again in each pushed-down filter.
        explode(array(doc_size.cast("long"))).alias("tokens"),
    ).filter("tokens > 0")

    with Scratch(docs.sparkSession) as scratch:
        doc_sizes = scratch.table(candidates.drop("row"))
        leaves = scratch.table(
            doc_sizes.groupBy("path").agg(F.sum("tokens").alias("tokens"))
        )
        if total_tokens is None:
            total_tokens = leaves.agg(F.sum("tokens")).first()[0] or 0
        cutoffs = _with_sampling_cutoffs(
            doc_sizes,
            allocate_leaf_budgets(leaves, levels, total_tokens, max_epochs),
            seed,
        )

    samples = candidates.join(cutoffs, "path").withColumn(
        "epoch", explode(sequence(lit(0), "full_epochs"))
    )
    samples = samples.withColumn("order_key", _order_key("epoch", seed))
    samples = samples.filter("epoch < full_epochs OR order_key <= last_key")
    column_mapping = {
        "path": "path",
        "leaf_budget": "budget",
        "epoch": "epoch",
        "order_key": "order_key",
        "n_tokens": "tokens",
    }
    return unpack_row(
        samples, {name: col(source) for name, source in column_mapping.items()}
    )
