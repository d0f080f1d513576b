"""Sort one bucket of suffixes by multikey quicksort (Bentley and Sedgewick, 1997)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from forecourt.llm import arrays


class SortedSuffixes:
    """Sort ranks of substrings of ``data``, with the longest common prefix (LCP) lengths of adjacent entries.

    Strings are zero-padded for comparison, so a common prefix may extend past the end of either string.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.lengths = lengths
        width = 8 * (lengths.max() // 8 + 1)
        padded = sliding_window_view(np.pad(data, (0, width)), width)[starts]
        padded *= np.arange(width) < lengths[:, None]
        order = multikey_quicksort(padded.view(">u8"))
        self.ranks = np.argsort(order)
        padded = padded[order]
        mismatches = padded[1:] != padded[:-1]
        mismatches[:, -1] = True
        self.shared = mismatches.argmax(axis=1)

    def classes(self, depth: int) -> np.ndarray:
        """Return an equivalence class id per string. Ids are equal if and only if the first ``depth`` bytes match."""
        return arrays.sizes_to_offsets(self.shared < depth)[self.ranks]

    def longest_matches(self) -> np.ndarray:
        """Return each string's maximum LCP length with any other string."""
        padded = np.pad(self.shared, 1)
        return np.minimum(np.maximum(padded[:-1], padded[1:])[self.ranks], self.lengths)

    def shared_with_ends(self) -> np.ndarray:
        """Return each string's maximum LCP length with the first or last string in sort order.

        This is an upper bound on its LCP length with any string that sorts before or after the whole bucket.
        """
        max_length = [self.lengths.max()]
        lcp_with_first = np.minimum.accumulate(
            np.concatenate([max_length, self.shared])
        )
        lcp_with_last = np.minimum.accumulate(
            np.concatenate([max_length, self.shared[::-1]])
        )[::-1]
        return np.minimum(
            np.maximum(lcp_with_first, lcp_with_last)[self.ranks], self.lengths
        )


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of ``keys`` lexicographically.

    Each range of rows is three-way partitioned around a pivot in one column, and only the equal partition advances to
    the next column. Each step is vectorized across all active ranges.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    columns = np.array([0])
    while (is_active := (sizes > 1) & (columns < keys.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        columns = columns[is_active]
        positions = arrays.concat_ranges(starts, sizes)
        range_ids = arrays.parent_indices(sizes)
        pivots = keys[order[starts + rng.integers(sizes)], columns][range_ids]
        values = keys[order[positions], columns[range_ids]]
        partition_ids = 3 * range_ids + (values >= pivots) + (values > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + np.cumsum(partition_sizes, axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        columns = (columns[:, None] + [0, 1, 0]).ravel()
    return order
