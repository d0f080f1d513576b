"""Content-defined suffix sampling for a sparse suffix array, using minimizers (Schleimer et al., 2003)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forecourt.llm import arrays

_WINDOW_BATCH_SIZE = 1 << 15


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's row index, byte offset, byte range covered by its windows, and token hash."""

    rows: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    tokens: np.ndarray


def anchor_token_length(window_size: int) -> int:
    """Return the anchor token length: long enough to be rare, short enough to leave many candidates per window."""
    return max(window_size // 4, 8)


def find_anchors(texts: pa.BinaryArray, window_size: int) -> Anchors:
    """Select an anchor for every window of ``window_size`` bytes: the leftmost token with the lowest prefix hash.

    Identical windows have their anchor at the same relative offset wherever they occur, and long runs of consecutive
    windows share one anchor.
    """
    data = arrays.flat_bytes(texts)
    offsets = arrays.sizes_to_offsets(arrays.lengths(texts))
    prefixes = arrays.sliding_uint64_view(data)
    token_length = anchor_token_length(window_size)
    num_windows = max(len(data) - window_size + 1, 0)
    run_starts, positions = _find_minimizer_runs(
        prefixes, num_windows, window_size - token_length + 1
    )
    row_indices = np.searchsorted(offsets, positions, "right") - 1
    starts = np.maximum(run_starts, offsets[row_indices])
    stops = np.minimum(
        np.append(run_starts, num_windows)[1:] - 1 + window_size,
        offsets[row_indices + 1],
    )
    # Windows that cross a text boundary are invalid, so drop anchors that have no valid window.
    is_valid = stops - starts >= window_size
    row_indices = row_indices[is_valid]
    positions = positions[is_valid]
    starts = starts[is_valid]
    stops = stops[is_valid]
    token_hashes = np.zeros(len(positions), np.uint64)
    for byte_offset in [*range(0, token_length - 8, 8), token_length - 8]:
        token_hashes = arrays.mix64(token_hashes + prefixes[positions + byte_offset])
    row_offsets = offsets[row_indices]
    return Anchors(
        row_indices,
        positions - row_offsets,
        starts - row_offsets,
        stops - row_offsets,
        token_hashes.view(np.int64),
    )


def _find_minimizer_runs(
    prefixes: np.ndarray, num_windows: int, num_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first window index and the minimizer position for each run of windows sharing a minimizer.

    A window's minimizer is the lowest of ``num_candidates`` consecutive hashes.
    """
    run_starts = [np.empty(0, np.int64)]
    positions = [np.empty(0, np.int64)]
    prev_position = -1
    for start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        batch = prefixes[
            start : min(start + _WINDOW_BATCH_SIZE, num_windows) + num_candidates - 1
        ]
        # Pack the position into the low 32 bits so that the minimum also gives the argmin.
        minima = arrays.mix64(batch) << 32 | np.arange(len(batch), dtype=np.uint64)
        span = 1
        while step := min(span, num_candidates - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        min_positions = (minima & 0xFFFFFFFF).view(np.int64) + start
        change_indices = np.flatnonzero(np.diff(min_positions, prepend=prev_position))
        run_starts.append(start + change_indices)
        positions.append(min_positions[change_indices])
        prev_position = min_positions[-1]
    return np.concatenate(run_starts), np.concatenate(positions)
