"""Batched orthogonal range-sum queries within a task, without testing every point-box pair.

Points are sorted along the last axis, so each range is a contiguous slice and its total is the
difference of two prefix sums. Ranges on earlier axes are decomposed into aligned power-of-two
blocks of ranks, at most two of each size, with one sweep per block size (Bentley, 1980).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


class _RankedAxis(NamedTuple):
    """Point ranks among ``width`` distinct values, and each box's rank range ``[first, stop)``."""

    width: int
    ranks: np.ndarray
    first: np.ndarray
    stop: np.ndarray


class _PointRanges(NamedTuple):
    """Slices ``order[start:stop]`` whose points all lie in the corresponding ``box``."""

    order: np.ndarray
    box: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def _rank_axis(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> _RankedAxis:
    distinct, ranks = np.unique(values, return_inverse=True)
    return _RankedAxis(
        len(distinct),
        ranks,
        distinct.searchsorted(low),
        distinct.searchsorted(high, "right"),
    )


def _find_point_ranges(
    axes: Sequence[_RankedAxis],
    point_blocks: np.ndarray,
    box: np.ndarray,
    block: np.ndarray,
) -> Iterator[_PointRanges]:
    """Yield disjoint ranges covering the points of each ``block`` in its ``box`` on these axes."""
    (width, ranks, first, stop), *remaining_axes = axes
    first, stop = first[box], stop[box]
    if not remaining_axes:
        sort_keys = point_blocks * width + ranks
        order = np.argsort(sort_keys)
        start, stop = (
            sort_keys[order].searchsorted(block * width + end) for end in (first, stop)
        )
        if (non_empty := start < stop).any():
            yield _PointRanges(order, box[non_empty], start[non_empty], stop[non_empty])
        return
    while (active := first < stop).any():
        box, block, first, stop = (
            box[active],
            block[active],
            first[active],
            stop[active],
        )
        # An endpoint not aligned to the next block size contributes one block of the current size.
        side, query_idx = np.nonzero([first & 1, stop & 1])
        query_blocks = block[query_idx] * width + np.where(
            side, stop[query_idx] - 1, first[query_idx]
        )
        blocks, inner_point_blocks = np.unique(
            point_blocks * width + ranks, return_inverse=True
        )
        block_idx = blocks.searchsorted(query_blocks).clip(max=len(blocks) - 1)
        if (non_empty := blocks[block_idx] == query_blocks).any():
            yield from _find_point_ranges(
                remaining_axes,
                inner_point_blocks,
                box[query_idx][non_empty],
                block_idx[non_empty],
            )
        ranks, first, stop = ranks >> 1, (first + 1) >> 1, stop >> 1


def _merge_top_k(top_k: np.ndarray, ranks: np.ndarray, ranges: _PointRanges) -> None:
    """Merge each range's smallest ``ranks`` into its box's sorted row of ``top_k``, in place.

    The ranks must be unique.
    """
    order, box, start, stop = ranges
    minima = [ranks[order]]
    while (span := 1 << len(minima) - 1) * 2 <= (stop - start).max():
        minima.append(np.minimum(minima[-1], np.roll(minima[-1], -span)))
    minima = np.array(minima)
    position = np.empty(len(order), np.int64)
    position[minima[0]] = np.arange(len(order))

    # Split each range at its minimum; the next smallest rank is in one of the two subranges.
    for _ in range(top_k.shape[1]):
        level = np.frexp(stop - start)[1] - 1
        min_rank = np.minimum(minima[level, start], minima[level, stop - (1 << level)])
        is_candidate = min_rank < top_k[box, -1]
        box, start, stop, min_rank = (
            box[is_candidate],
            start[is_candidate],
            stop[is_candidate],
            min_rank[is_candidate],
        )
        start, stop = np.append(start, position[min_rank] + 1), np.append(
            position[min_rank], stop
        )
        for column in top_k.T:
            displaced = column[box]
            np.minimum.at(column, box, min_rank)
            min_rank = np.where(column[box] == min_rank, displaced, min_rank)
        box, start, stop = (
            values[start < stop] for values in (np.tile(box, 2), start, stop)
        )


def search_boxes(
    points: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    weights: np.ndarray,
    top_k_specs: Sequence[tuple[np.ndarray, int]] = (),
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum the ``weights`` rows of the points in each box, from ``low`` to ``high`` inclusive.

    For each ``(order, k)`` in ``top_k_specs``, also return one row per box with the indices of its
    first ``k`` points in that order, padded with -1 if it has fewer.
    """
    axes = sorted(map(_rank_axis, points.T, low.T, high.T), key=lambda axis: axis.width)
    n_points, boxes = len(points), np.arange(len(low))
    totals = np.zeros((len(boxes), weights.shape[1]), weights.dtype)
    rankings = [np.argsort(order) for order, _ in top_k_specs]
    top_k_ranks = [np.full((len(boxes), k), n_points) for _, k in top_k_specs]
    for ranges in _find_point_ranges(
        axes, np.zeros(n_points, np.int64), boxes, np.zeros_like(boxes)
    ):
        prefix_sums = np.vstack([0 * weights[:1], weights[ranges.order].cumsum(axis=0)])
        np.add.at(
            totals, ranges.box, prefix_sums[ranges.stop] - prefix_sums[ranges.start]
        )
        for top_k, ranks in zip(top_k_ranks, rankings):
            _merge_top_k(top_k, ranks, ranges)
    return totals, [
        np.append(order, -1)[top_k]
        for (order, _), top_k in zip(top_k_specs, top_k_ranks)
    ]
