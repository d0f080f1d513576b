import random
from itertools import combinations

import numpy as np
import pytest

from forecourt.llm.minhash import MinHash
from forecourt.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_corpus,
    lower_ascii,
    generate_text,
    split_words,
)
from tests.support import assert_rows, compute_reference_components


def deduplicate_brute_force(texts, shingle_size):
    shingle_sets = []
    for words in (split_words(lower_ascii(text)) for text in texts):
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    edges = [
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[i]
        and 100 * len(shingle_sets[i] & shingle_sets[j])
        >= 80 * len(shingle_sets[i] | shingle_sets[j])
    ]
    components = compute_reference_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root_id, doc_id == root_id)
        for doc_id, root_id in components.items()
    ]


def edited(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["x", "y"])
    return " ".join(words)


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_brute_force_for_large_clusters_near_threshold(spark, size):
    rng = random.Random(size)
    texts = [
        edited(generate_text(25 * size, i % 2), rng.randint(1, 4), rng)
        for i in range(300)
    ]
    texts += [generate_text(30, "copies")] * 150 + [
        "",
        None,
        " ",
        "a",
        "A",
        "a b",
        "b a",
        "é",
        "É",
    ]
    chain_words = generate_text(150, "chain").split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 90, 5)]
    rng.shuffle(texts)
    expected = deduplicate_brute_force(texts, size)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 250
    assert_rows(
        group_near_duplicates(
            create_corpus(spark, enumerate(texts)),
            MinHash(size),
            documents_per_block=16,
        ),
        expected,
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(generate_text(101, seed).split()[:num_words])
        for seed, num_words in [(0, 101), (0, 81), (1, 101), (1, 80)]
    ]
    groups_df = group_near_duplicates(
        create_corpus(spark, enumerate(texts)), MinHash(shingle_words=2)
    )
    assert_rows(
        groups_df,
        [(0, 100, 0, True), (1, 80, 0, False), (2, 100, 2, True), (3, 79, 3, True)],
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize(("shared", "own"), [(0, 50), (100, 50), (8, 1), (800, 100)])
def test_corrected_jaccard_estimates_are_unbiased(bits, shared, own):
    minhash = MinHash(bits=bits)
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(60):
        shingles = rng.integers(2**64, size=shared + 2 * own, dtype=np.uint64)
        signatures = minhash.signatures(
            minhash.minima([shingles[own:], shingles[:-own]])
        )
        estimates.append(minhash.estimates(signatures[:1], signatures[1:])[0, 0])
    assert signatures.nbytes == 2 * 32 * bits
    assert np.mean(estimates) == pytest.approx(shared / (shared + 2 * own), abs=0.025)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicates = [
        (None, generate_text(70, "twice")),
        (5000, generate_text(55, "no id") + " more"),
        (0, EDGE_CASE_ROWS[-1][1][:-50]),
    ]
    deduplicated_df = drop_near_duplicates(
        create_corpus(spark, [*EDGE_CASE_ROWS, *duplicates])
    )
    expected_rows = {*EDGE_CASE_ROWS[:-1], *duplicates[1:]} - {
        (None, generate_text(55, "no id"))
    }
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_rows(
        deduplicated_df,
        [(*row, *[7] * len(CONFLICTING_COLUMNS)) for row in expected_rows],
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(create_corpus(spark, [])).isEmpty()
