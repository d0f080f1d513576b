"""NumPy and Arrow helpers for executor-side code. Ragged arrays are stored as flat values plus offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``target_bytes`` bytes of ``text``.

    This limits memory use, since intermediate arrays are many times larger than the text.
    """
    for batch in batches:
        for start, stop in iter_run_bounds(
            sizes_to_offsets(lengths(batch["text"]))[:-1] // target_bytes
        ):
            yield batch.slice(start, stop - start)


def concat_partition_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one concatenated batch, or nothing if there are no batches. The caller must bound the partition size."""
    if buffered := list(batches):
        batch = pa.concat_batches(buffered)
        buffered.clear()
        yield batch


def iter_run_bounds(labels: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the start and stop indices of each run of equal labels."""
    if len(labels):
        boundaries = (np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist()
        yield from zip([0, *boundaries], [*boundaries, len(labels)])


def lengths(array: pa.Array) -> np.ndarray:
    """Return the element count of each list, or the byte length of each text."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(array.type) else pc.binary_length
    )
    return length_fn(array).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(sizes), np.result_type(values, np.int64))
    non_empty = sizes > 0
    sums[non_empty] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def filter_lists(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    """Filter the elements of each list using a boolean ``mask`` over the flattened values."""
    return to_list_array(lists.flatten().filter(mask), row_sums(mask, lengths(lists)))


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a two-dimensional array."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def find_indices(
    known_values: pa.Array | pa.ChunkedArray, lookup_values: pa.Array
) -> np.ndarray:
    """Return the index of each lookup value in ``known_values``, or -1 if it is missing.

    ``lookup_values`` must be distinct. The hash table is built only on that side, which is expected to be small.
    """
    matches = pc.index_in(known_values, lookup_values)
    indices = np.full(len(lookup_values), -1)
    indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    return indices


def flat_bytes(texts: pa.BinaryArray) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all texts."""
    _, offsets, data = texts.buffers()
    start, stop = np.frombuffer(offsets, np.int32)[
        [texts.offset, texts.offset + len(texts)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:stop]


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 at each byte offset except the last seven."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lower_ascii(texts: pa.BinaryArray) -> pa.BinaryArray:
    return pc.ascii_lower(texts.view(pa.string())).view(pa.binary())


def words(texts: pa.BinaryArray) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts.view(pa.string()))
    return filter_lists(tokens, lengths(tokens.flatten()) > 0)
