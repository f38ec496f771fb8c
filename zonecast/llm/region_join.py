"""Task-local stage of the Voronoi join, which recursively partitions a region that fits in memory.

Every set has a bitmask, ``marks``. Pairs that share a bit are skipped: either both are replicas, which are
compared in their home cells, or they are already linked through a pivot. Each pair is thus considered at most once.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from zonecast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    lengths_to_segment_ids,
    unpack_binary,
)

NUM_PIVOTS = 8
# Sets further than this from every pivot form the outer cell.
CELL_RADIUS = 0.5
MAX_LEAF_SETS = 8
# Split a region only if that reduces its pairwise comparisons to at most this fraction.
PROGRESS_THRESHOLD = 0.9
# Each level uses two of the 63 mark bits: Spark levels first, then one level for tiles, then task-local levels.
SPARK_LEVELS, _ALL_LEVELS = 14, 31

_EPSILON = 1e-9
_MATRIX_CELLS = 2**22
_BATCH_LINKS = 2**18


class _Sets(NamedTuple):
    """Non-empty sets of 64-bit elements, stored as a flat array with offsets."""

    elements: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> "_Sets":
        sizes = self.sizes[rows]
        return _Sets(
            self.elements[concat_ranges(self.offsets[rows], sizes)],
            lengths_to_offsets(sizes),
        )

    def overlaps(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes between every set and each set indexed by ``rows``."""
        order = np.argsort(self.elements)
        set_ids = lengths_to_segment_ids(self.sizes)[order]
        counts = np.diff(run_offsets(self.elements[order]))
        set_ids = set_ids[np.repeat(counts > 1, counts)]
        counts = counts[counts > 1]
        offsets = lengths_to_offsets(counts)
        chunk_size = max(1, _MATRIX_CELLS // len(self.sizes))
        intersection = np.zeros((len(self.sizes), len(rows)), np.int32)
        for start in range(0, len(counts), chunk_size):
            chunk_counts = counts[start : start + chunk_size]
            incidence = np.zeros((len(self.sizes), len(chunk_counts)), np.float32)
            incidence[
                set_ids[offsets[start] : offsets[start + len(chunk_counts)]],
                lengths_to_segment_ids(chunk_counts),
            ] = 1
            intersection += (incidence @ incidence[rows].T).astype(np.int32)
        intersection[rows, np.arange(len(rows))] = self.sizes[rows]
        return intersection, self.sizes[:, None] + self.sizes[rows] - intersection


def _spanning_forest(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the (parent, child) edges of a spanning forest of a symmetric adjacency matrix."""
    parents = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        if parents[root] < 0:
            parents[root], stack = root, [root]
            while stack:
                node = stack.pop()
                neighbors = np.flatnonzero(adjacency[node] & (parents < 0))
                parents[neighbors] = node
                stack.extend(neighbors)
    children = np.flatnonzero(parents != np.arange(len(adjacency)))
    return parents[children], children


def _rebatch_by_region(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input sorted by region so that no region spans two batches."""
    remainder = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(remainder.to_batches() if remainder else []), batch]
        )
        if table.num_rows:
            last_region_start = run_offsets(table["region"].to_numpy())[-2]
            yield table[:last_region_start]
            remainder = table[last_region_start:]
    if remainder:
        yield remainder


class RegionJoin(NamedTuple):
    """Links the sets of a region whose Jaccard similarity is at least ``threshold``.

    With ``spanning``, it emits only enough edges to preserve the connected components.
    """

    threshold: Fraction
    spanning: bool

    @property
    def radius(self) -> float:
        return float(1 - self.threshold) + _EPSILON

    def reaches(self, intersection, union):
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def join_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the similarity edges within each region. The input must be sorted by region."""
        for table in _rebatch_by_region(batches):
            elements, offsets = unpack_binary(table["elements"], np.uint64)
            member_ids = table["member"].to_numpy()
            marks = table["marks"].to_numpy()
            region_offsets, edge_buffer, num_edges = (
                run_offsets(table["region"].to_numpy()),
                [],
                0,
            )
            for start, end in zip(region_offsets, region_offsets[1:]):
                sets = _Sets(
                    elements[offsets[start] : offsets[end]],
                    offsets[start : end + 1] - offsets[start],
                )
                for edges in self._join(
                    sets, member_ids[start:end], marks[start:end], SPARK_LEVELS + 1
                ):
                    edge_buffer.append(edges)
                    num_edges += len(edges[0])
                if edge_buffer and (num_edges > _BATCH_LINKS or end == table.num_rows):
                    yield pa.record_batch(
                        [np.concatenate(column) for column in zip(*edge_buffer)],
                        ["a", "b", "similarity"],
                    )
                    edge_buffer, num_edges = [], 0

    def _join(
        self, sets: _Sets, member_ids: np.ndarray, marks: np.ndarray, level: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Recursively join each cell with its window, or compare all pairs if the region is small or cannot be split."""
        if len(member_ids) < 2 or np.bitwise_and.reduce(marks):
            return
        if len(member_ids) > MAX_LEAF_SETS and level < _ALL_LEVELS:
            pivots = np.random.default_rng(level).choice(
                len(member_ids), min(NUM_PIVOTS, len(member_ids) // 4), replace=False
            )
            distances = np.insert(
                1 - np.divide(*sets.overlaps(pivots)), 0, CELL_RADIUS, axis=1
            )
            cells = np.arange(len(pivots) + 1)
            home_cells = distances.argmin(axis=1)
            in_window = (
                distances - distances.min(axis=1, keepdims=True)
                <= np.where(cells, 2, 1) * self.radius
            )
            membership = in_window & (cells <= home_cells[:, None])
            if (
                np.square(membership.sum(axis=0)).sum()
                <= PROGRESS_THRESHOLD * len(member_ids) ** 2
            ):
                for cell in cells:
                    rows = np.flatnonzero(membership[:, cell])
                    replica_marks = (home_cells[rows] != cell).astype(
                        np.int64
                    ) << 2 * level
                    yield from self._join(
                        sets.take(rows),
                        member_ids[rows],
                        marks[rows] | replica_marks,
                        level + 1,
                    )
                return
        intersection, union = sets.overlaps(np.arange(len(member_ids)))
        adjacency = self.reaches(intersection.astype(np.int64), union) & (
            marks[:, None] & marks == 0
        )
        a, b = (
            _spanning_forest(adjacency)
            if self.spanning
            else np.nonzero(np.triu(adjacency, 1))
        )
        yield member_ids[a], member_ids[b], intersection[a, b] / union[a, b]
