"""Bin packing on a histogram of lengths: pair up the large items, then pack the rest by best-fit decreasing.

Items of equal length are interchangeable, and so are bins with the same contents. The plan therefore assigns whole
ranges of them at a time, and its size depends only on the capacity, not on the number of items.
"""

import bisect
import math
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of consecutive equal-length items to consecutive bins, ``per_bin`` each, starting at ``offset``.

    Items are numbered from 0 in descending order of length.
    """

    length: int
    first_item: int
    items: int
    per_bin: int
    first_bin: int
    offset: int


class _BinRange(NamedTuple):
    """Consecutive bins with the same remaining capacity (``gap``)."""

    gap: int
    first: int
    count: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign all items to bins, given the item count for each length from 1 to ``capacity``."""
    planner = _BinPlanner(histogram, capacity)
    lengths = sorted(histogram, reverse=True)
    planner.match([length for length in lengths if 3 * length > capacity])
    for length in lengths:
        planner.best_fit(length)
    return planner.placements


class _BinPlanner:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.left = dict(histogram)
        self.end_item, num_items = {}, 0
        for length in sorted(histogram, reverse=True):
            num_items += histogram[length]
            self.end_item[length] = num_items
        self.bin_count = 0
        self.gaps: list[_BinRange] = []
        self.placements: list[Placement] = []

    def match(self, large_lengths: list[int]) -> None:
        """Pair each large item, longest first, with the longest large item that fits, or put it in a bin alone."""
        for length in large_lengths:
            for paired_length in (
                other
                for other in large_lengths
                if other <= min(length, self.capacity - length)
            ):
                num_pairs = (
                    self.left[length] // 2
                    if paired_length == length
                    else min(self.left[length], self.left[paired_length])
                )
                if num_pairs:
                    self._offer(
                        self._put(
                            paired_length,
                            1,
                            self._put(length, 1, self._open(num_pairs)),
                        )
                    )
                if not self.left[length]:
                    break
            if self.left[length]:
                self._offer(self._put(length, 1, self._open(self.left[length])))

    def best_fit(self, length: int) -> None:
        """Put each remaining item of this length into the fullest bin that has room for it, or into a new bin."""
        while remaining := self.left[length]:
            index = bisect.bisect_left(self.gaps, (length,))
            if index < len(self.gaps):
                bins = self.gaps.pop(index)
            else:
                bins = self._open(math.ceil(remaining / (self.capacity // length)))
            # The chosen bin stays the best fit for the next item until it runs out of room.
            per_bin = min(bins.gap // length, remaining)
            num_used = min(bins.count, remaining // per_bin)
            self._offer(self._put(length, per_bin, bins._replace(count=num_used)))
            self._offer(
                _BinRange(bins.gap, bins.first + num_used, bins.count - num_used)
            )

    def _open(self, num_bins: int) -> _BinRange:
        self.bin_count += num_bins
        return _BinRange(self.capacity, self.bin_count - num_bins, num_bins)

    def _put(self, length: int, per_bin: int, bins: _BinRange) -> _BinRange:
        first_item = self.end_item[length] - self.left[length]
        num_items = per_bin * bins.count
        self.placements.append(
            Placement(
                length,
                first_item,
                num_items,
                per_bin,
                bins.first,
                self.capacity - bins.gap,
            )
        )
        self.left[length] -= num_items
        return bins._replace(gap=bins.gap - per_bin * length)

    def _offer(self, bins: _BinRange) -> None:
        if bins.gap and bins.count:
            bisect.insort(self.gaps, bins)
