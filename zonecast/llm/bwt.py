"""Bounded longest common prefix (LCP) arrays, computed from the Burrows-Wheeler transform.

The interval expansion follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix
array based on the Burrows-Wheeler transform" (2013). The text is treated as cyclic, so it needs no sentinel.
"""

import numpy as np

from zonecast.llm.arrays import concat_ranges, run_start_mask


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``data``, sorted by at least the first ``depth`` bytes of each suffix."""
    ranks = data.astype(np.uint64)
    rank_bits = 8
    prefix_length = 1
    while True:
        num_parts = min(64 // rank_bits, -(-depth // prefix_length))
        keys = ranks
        for part in range(1, num_parts):
            keys = keys << rank_bits | np.roll(ranks, -part * prefix_length)
        order = np.argsort(keys)
        prefix_length *= num_parts
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(run_start_mask(keys[order])) - 1
        rank_bits = len(data).bit_length()


def bounded_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length in bytes of each sorted suffix and its predecessor, capped at ``limit``.

    Level ``k`` holds the suffix intervals of strings of ``k`` bytes. Extending them backwards by every
    byte that precedes them gives the next level; an interval end first reached there has LCP value ``k``.
    Only such intervals are extended again, and the search stops at ``limit`` regardless of repeat length.
    """
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable")
    same_symbol = ~run_start_mask(bwt[by_symbol])[1:]
    lf_mapping = np.empty(size, np.int32)
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    lf_mapping[by_symbol] = np.arange(size)
    prev_occurrence[by_symbol[1:]] = np.where(same_symbol, by_symbol[:-1], -1)
    next_occurrence[by_symbol[:-1]] = np.where(same_symbol, by_symbol[1:], size)

    lcp = np.full(size + 1, limit, np.int32)
    lcp[0] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(limit):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # A byte's first and last row in an interval map to the two ends of the extended interval.
        first_rows = rows.compress(prev_occurrence.take(rows) < starts.repeat(widths))
        last_rows = rows.compress(next_occurrence.take(rows) >= ends.repeat(widths))
        starts = np.sort(lf_mapping.take(first_rows))
        ends = np.sort(lf_mapping.take(last_rows)) + 1
        unvisited = lcp.take(ends) == limit
        starts = starts.compress(unvisited)
        ends = ends.compress(unvisited)
        lcp.put(ends, length)
        if not len(ends):
            break
    return lcp[:-1]


def min_owner_per_position(
    data: np.ndarray, owners: np.ndarray, length: int
) -> np.ndarray:
    """For each position, return the minimum owner over all positions that start with the same ``length`` bytes."""
    order = suffix_array(data, length)
    is_group_start = bounded_lcp_array(data[order - 1], length) < length
    group_min = np.minimum.reduceat(owners[order], np.flatnonzero(is_group_start))
    min_owners = np.empty_like(owners)
    min_owners[order] = group_min[np.cumsum(is_group_start) - 1]
    return min_owners
