"""Bin packing over a length histogram, so the cost depends on the capacity rather than the number of items.

A bin holds at most two items longer than a third of the capacity, so packing those is a matching problem. In
descending length order, each is paired with the longest item that fits, which yields a maximum matching. The smaller
items are then packed using best-fit decreasing.
"""

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Items of one ``length`` assigned to consecutive bins, ``per_bin`` in each, contiguous from ``offset``."""

    length: int
    first_bin: int
    bins: int
    per_bin: int
    offset: int


class _BinRange(NamedTuple):
    """Consecutive bins with the same remaining capacity."""

    gap: int
    first: int
    count: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign all items to bins, given the item count per length from 1 to ``capacity``. Bins are numbered from 0."""
    if any(length not in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    placements, open_bins, next_bin = [], [], 0
    large_counts = Counter(
        {length: count for length, count in histogram.items() if 3 * length > capacity}
    )
    for lengths, count in _match(large_counts, capacity):
        placements += [
            Placement(length, next_bin, count, 1, offset)
            for length, offset in zip(lengths, (0, lengths[0]))
        ]
        bisect.insort(open_bins, _BinRange(capacity - sum(lengths), next_bin, count))
        next_bin += count

    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        remaining = histogram[length]
        while remaining:
            best_fit = bisect.bisect_left(open_bins, (length,))
            if best_fit < len(open_bins):
                bins = open_bins.pop(best_fit)
            else:
                bins = _BinRange(
                    capacity, next_bin, -(-remaining // (capacity // length))
                )
                next_bin += bins.count
            # Adding an item makes a bin an even tighter fit, so fill it before moving on to the next.
            per_bin = min(bins.gap // length, remaining)
            bins_used = min(bins.count, remaining // per_bin)
            placements.append(
                Placement(length, bins.first, bins_used, per_bin, capacity - bins.gap)
            )
            remaining -= bins_used * per_bin
            bisect.insort(
                open_bins, _BinRange(bins.gap - per_bin * length, bins.first, bins_used)
            )
            if bins_used < bins.count:
                bisect.insort(
                    open_bins,
                    _BinRange(bins.gap, bins.first + bins_used, bins.count - bins_used),
                )
    return placements


def _match(remaining: Counter, capacity: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Greedily pair large items, yielding the lengths of each pair or unpaired item and its number of bins."""
    lengths = sorted(+remaining)
    while lengths:
        longest = lengths[-1]
        num_candidates = bisect.bisect_right(lengths, capacity - longest)
        if num_candidates == len(lengths) and remaining[longest] == 1:
            num_candidates -= 1
        bin_lengths = (
            (longest, lengths[num_candidates - 1]) if num_candidates else (longest,)
        )
        count = min(
            remaining[length] // bin_lengths.count(length) for length in bin_lengths
        )
        yield bin_lengths, count
        for length in bin_lengths:
            remaining[length] -= count
            if not remaining[length]:
                lengths.pop(bisect.bisect_left(lengths, length))
