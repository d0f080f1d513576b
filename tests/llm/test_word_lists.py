"""Tests for word list learning. All texts are synthetic, as are the toxic terms "zörk" and "blarp"."""

import pytest

from forecourt.llm.word_lists import learn_word_list
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"
TOXIC_ROWS = [
    (
        doc_id,
        f"the {generate_text(40, doc_id)} Zörk! {'you-blarp' * (doc_id < 5)} {'rare' * (doc_id < 4)}",
    )
    for doc_id in range(8)
]
NON_TOXIC_ROWS = [
    (doc_id, f"the {generate_text(40, doc_id)} {'zörk' * (doc_id < 12)}")
    for doc_id in range(10, 30)
]


def learn_from_rows(spark, toxic_rows, non_toxic_rows, **options):
    labels = [
        *((doc_id, 1) for doc_id, _ in toxic_rows),
        *((doc_id, 0) for doc_id, _ in non_toxic_rows),
    ]
    return learn_word_list(
        create_corpus(spark, [*toxic_rows, *non_toxic_rows]),
        create_corpus(spark, labels, LABELS_SCHEMA),
        "toxic",
        **options,
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, ["zörk", "blarp", "you"]),
        ({"percent": 81, "least_documents": 4}, ["blarp", "you", "rare"]),
        ({"max_terms": 1}, ["zörk"]),
        ({"max_documents": 4}, []),
    ],
)
def test_terms_must_be_frequent_in_flagged_documents_and_rare_elsewhere(
    spark, options, expected
):
    assert learn_from_rows(spark, TOXIC_ROWS, NON_TOXIC_ROWS, **options) == expected


def test_exact_and_near_duplicates_count_once(spark):
    text = generate_text(200, "copied")
    duplicates = [
        *((doc_id, f"{text} {doc_id}") for doc_id in range(100, 140)),
        *[(140, generate_text(50, "repeated"))] * 9,
    ]
    assert learn_from_rows(spark, TOXIC_ROWS + duplicates, NON_TOXIC_ROWS) == [
        "zörk",
        "blarp",
        "you",
    ]


def test_handles_edge_case_rows_and_labels(spark):
    labels = [
        *((doc_id, label) for doc_id, _ in TOXIC_ROWS for label in (0, 1, 1)),
        (None, 0),
        (999, 1),
    ]
    labels += [
        *((doc_id, None) for doc_id, _ in NON_TOXIC_ROWS),
        *((doc_id, 1) for doc_id, _ in EDGE_CASE_ROWS),
    ]
    terms = learn_word_list(
        create_corpus(spark, TOXIC_ROWS + NON_TOXIC_ROWS + EDGE_CASE_ROWS),
        create_corpus(spark, labels, LABELS_SCHEMA),
        "toxic",
    )
    assert terms == ["the", "zörk", "blarp", "you"]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " 12 ?")]])
def test_corpus_without_words_returns_empty_list(spark, rows):
    assert learn_from_rows(spark, rows, []) == []
