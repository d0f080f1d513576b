import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm.queries import repeat_removal_digests
from forecourt.llm.repeats import find_repeats, remove_repeats
from forecourt.llm.suffix_sort import SortedSuffixes
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_corpus,
    generate_text,
    load_sample_rows,
)
from tests.support import assert_rows, data_dir


def find_repeats_brute_force(rows, window):
    """Yield each document's ID, size in bytes, repeated spans and the bytes left after removing them."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                repeat_mask[start : start + window] = b"\x01" * window
        spans = tuple(match.span() for match in re.finditer(b"\x01+", repeat_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def assert_matches_reference(spark, rows, window, suffixes_per_bucket):
    results = find_repeats(
        create_corpus(spark, rows), window, suffixes_per_bucket
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in results
    )
    assert actual == Counter(find_repeats_brute_force(rows, window))
    assert any(row.spans and row.kept for row in results)


@given(
    st.lists(
        st.text("ab\xff", max_size=20).map(lambda text: b"a" * 7 + text.encode()),
        min_size=1,
        max_size=40,
    )
)
def test_multikey_quicksort_matches_builtin_sort(strings):
    lengths = np.array([len(string) for string in strings])
    expected = sorted(strings)
    suffixes = SortedSuffixes(
        np.frombuffer(b"".join(strings), np.uint8),
        np.cumsum(lengths) - lengths,
        lengths,
    )
    assert [strings[index] for index in np.argsort(suffixes.ranks)] == expected
    for prefix_length, pair in zip(suffixes.shared, zip(expected, expected[1:])):
        assert min(prefix_length, len(pair[0])) == len(commonprefix(pair))


def test_repeat_removal_digests_match_brute_force(spark):
    passage_sizes = [
        size - len(remaining)
        for _, size, _, remaining in find_repeats_brute_force(load_sample_rows(), 200)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
            passage_bytes,
        )
        for (doc_id, size, spans, remaining), passage_bytes in zip(
            find_repeats_brute_force(load_sample_rows(), 400), passage_sizes
        )
    ]
    assert_rows(repeat_removal_digests(spark, data_dir("sf0.001")), expected)


def test_query_reports_shared_passages_below_removal_threshold(spark, tmp_path):
    short = generate_text(51, "short")
    long = generate_text(90, "long")
    texts = [
        f"1{short}2",
        f"3{short}4",
        f"5{long}6",
        f"7{long}8{short}9",
        generate_text(200, "alone"),
    ]
    create_corpus(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    short_size = len(short.encode())
    long_size = len(long.encode())
    expected = [
        (0, 0, short_size),
        (1, 0, short_size),
        (2, long_size, long_size),
        (3, long_size, long_size + short_size),
        (4, 0, 0),
    ]
    assert_rows(
        repeat_removal_digests(spark, str(tmp_path)).select(
            "doc_id", "n_removed", "n_passage_bytes"
        ),
        expected,
    )


def test_passage_detection_is_exact_on_edge_cases_and_does_not_affect_removal(spark):
    rng = random.Random(7)
    rows = [
        *((i % 50, "".join(rng.choices("ab", k=rng.randrange(90)))) for i in range(60)),
        *EDGE_CASE_ROWS,
    ]
    results = find_repeats(
        create_corpus(spark, rows), 20, suffixes_per_bucket=40, passage_bytes=16
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(row.spans), row.kept, tuple(row.passages))
        for row in results
    )
    passages = [spans for _, _, spans, _ in find_repeats_brute_force(rows, 16)]
    assert actual == Counter(
        (*row, spans)
        for row, spans in zip(find_repeats_brute_force(rows, 20), passages)
    )
    assert any(row.passages and not row.spans for row in results)


def test_rejects_passage_bytes_above_removal_threshold(spark):
    with pytest.raises(ValueError, match="passage_bytes"):
        find_repeats(create_corpus(spark, []), 400, passage_bytes=401)


@pytest.mark.parametrize(
    ("letters", "window"), [("ab", 17), ("\x00a", 16), ("abcde", 8), ("aéÿ", 18)]
)
def test_finds_random_repeats_across_bucket_boundaries(spark, letters, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(60)]
    assert_matches_reference(
        spark, list(enumerate(texts)), window, suffixes_per_bucket=40
    )


def test_frequent_passage_has_exact_spans_when_split_across_buckets(spark):
    rng = random.Random(4)
    passage = generate_text(9, "hot")[:52]

    def generate_padding():
        return "".join(rng.choices("ab", k=rng.randrange(25)))

    texts = [
        generate_padding() + passage[rng.randrange(3) :] + generate_padding()
        for _ in range(500)
    ]
    assert_matches_reference(spark, list(enumerate(texts)), 64, suffixes_per_bucket=25)


def test_handles_edge_cases_periodic_text_and_repeats_at_length_threshold(spark):
    exact = generate_text(30, "exact").replace("é", "e")[:40]
    short = generate_text(30, "short").replace("é", "e")[:39]
    texts = ["x" * 40, "y" * 41, "ab" * 50_000]
    texts += [f"1{exact}2", f"3{exact}4", f"5{short}6", f"7{short}8", short[20:] + "9"]
    assert_matches_reference(
        spark, [*enumerate(texts), *EDGE_CASE_ROWS], 40, suffixes_per_bucket=10
    )


def test_removal_respects_character_boundaries_and_preserves_columns(spark):
    # In UTF-8, é and è share their first byte, and é and © share their last byte.
    shared = generate_text(20, "shared")
    rows = [
        (1, f"one é{shared}é end"),
        (2, f"two ©{shared}è fin"),
        (3, f"\n{shared}\t"),
        *EDGE_CASE_ROWS,
    ]
    expected = [
        (1, "one  end"),
        (2, "two  fin"),
        *(row for row in EDGE_CASE_ROWS if row[0] != 905),
    ]
    assert_rows(
        remove_repeats(create_corpus(spark, rows), 50),
        [(*row, *[7] * len(CONFLICTING_COLUMNS)) for row in expected],
    )


def test_empty_corpus(spark):
    assert find_repeats(create_corpus(spark, []), 400).isEmpty()
