import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm import packing
from forecourt.llm.packing_plan import plan_packing
from forecourt.llm.queries import packed_pieces, load_packing_encoder
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, load_sample_rows
from tests.llm.test_tokens import BYTE_BPE, encode_token_ids, pack_token_ids
from tests.support import assert_rows, data_dir, collect_row_counts


def compute_reference_fills(lengths, capacity):
    """Pack the items one at a time and return the sorted bin fill levels."""
    large_items = sorted(length for length in lengths if 3 * length > capacity)
    fills = []
    while large_items:
        fills.append(large_items.pop())
        if candidate_items := [
            length for length in large_items if fills[-1] + length <= capacity
        ]:
            large_items.remove(candidate_items[-1])
            fills[-1] += candidate_items[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_fills := [fill for fill in fills if fill + length <= capacity]:
            fills[fills.index(max(candidate_fills))] += length
        else:
            fills.append(length)
    return sorted(fills)


def compute_contiguous_fills(placements):
    """Return sorted bin fill levels from (bin, offset, length) placements, asserting no gaps or overlaps."""
    fills = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == fills[bin_id]
        fills[bin_id] += length
    assert sorted(fills) == list(range(len(fills)))
    return sorted(fills.values())


def split_into_chunks(doc_id, text, capacity):
    token_ids = [*encode_token_ids(BYTE_BPE, text), 2]
    end_offsets = list(range(len(token_ids), 0, -capacity))[::-1]
    for chunk_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
        yield doc_id, chunk_index, start, end - start, pack_token_ids(
            token_ids[start:end]
        )


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=120)
        )
    )
)
def test_plan_matches_sequential_packing(case):
    capacity, lengths = case
    placements = [
        (first_bin + i, offset + slot * length, length)
        for length, first_bin, num_bins, items_per_bin, offset in plan_packing(
            Counter(lengths), capacity
        )
        for i in range(num_bins)
        for slot in range(items_per_bin)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert compute_contiguous_fills(placements) == compute_reference_fills(
        lengths, capacity
    )


def test_plan_size_is_bounded_and_oversized_items_are_rejected():
    assert (
        len(plan_packing({length: 10**12 // length for length in range(1, 1025)}, 1024))
        < 10_000
    )
    with pytest.raises(ValueError):
        plan_packing({1025: 1}, 1024)


def test_query_packs_all_chunks_with_little_padding(spark):
    packed_df = packed_pieces(spark, data_dir("sf0.01"))
    chunks = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for row in load_sample_rows("sf0.01")
        for chunk in split_into_chunks(*row, 1024)
    ]
    assert_rows(packed_df.drop("sequence_id", "offset"), chunks)
    fills = compute_contiguous_fills(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert fills == compute_reference_fills(
        [chunk[3] for chunk in chunks], 1024
    ) and sum(fills) > 0.98 * 1024 * len(fills)
    assert collect_row_counts(packed_df) == collect_row_counts(
        packed_pieces(spark, data_dir("sf0.01"))
    )


def test_edge_case_rows_round_trip_through_sequences(spark):
    packed_df = packing.pack_pieces(
        packing.encode_pieces(
            create_corpus(spark, EDGE_CASE_ROWS), load_packing_encoder(), 32
        ),
        32,
    )
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [chunk for row in EDGE_CASE_ROWS for chunk in split_into_chunks(*row, 32)],
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert max(sum(sequence.lengths) for sequence in sequences.values()) == 32
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert (
            sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
            and chunk.doc_id in sequence.doc_ids
        )


def test_handles_empty_input(spark):
    assert packing.pack_pieces(
        packing.encode_pieces(create_corpus(spark, []), load_packing_encoder(), 8), 8
    ).isEmpty()
