from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from forecourt.llm import mixing
from forecourt.llm.queries import source_mix
from forecourt.operators.frames import literal_frame
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_corpus,
    generate_text,
    split_words,
)
from tests.support import assert_rows, data_dir, collect_row_counts

SCHEMA = "doc_id bigint, text string, source string"


def compute_reference_targets(sizes):
    """Compute per-source targets by capping and redistributing the excess until no source exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_reference_targets(sizes).items():
        source_rows = by_source[source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )


def test_query_meets_targets_and_is_deterministic(spark):
    mixed_df = source_mix(spark, data_dir("sf0.01"))
    assert_meets_targets(mixed_df.collect())
    assert collect_row_counts(mixed_df) == collect_row_counts(
        source_mix(spark, data_dir("sf0.01"))
    )


def test_handles_cascading_caps_and_edge_case_sources(spark):
    doc_counts = {
        "hot": 900,
        "B": 4,
        "a": 45,
        "é": 60,
        "\uff5e": 70,
        "\U0001f600": 30,
        "": 9,
        None: 80,
    }
    rows = [
        (i, generate_text(i % 30, source), source)
        for source in doc_counts
        for i in range(doc_counts[source])
    ]
    sizes_df = mixing.compute_document_sizes(
        create_corpus(spark, [*rows, (None, None, "wordless")], SCHEMA)
    )
    plan = mixing.plan_mix(sizes_df, mixing.assign_cyclic_weights(sizes_df, [1, 2, 3]))
    assert_meets_targets(mixing.with_copy_counts(sizes_df, plan).collect())


def test_thresholds_match_sorted_reference_and_give_nested_samples(spark):
    # The draw values are so close together that only the last levels distinguish them.
    sizes_df = spark.range(5000).select(
        F.lit("s").alias("source"),
        (F.col("id") * 3).alias("draw"),
        F.expr("id % 9 size"),
    )
    budgets = [0.01, 0.37, 0.62, 1.0, 1.37, 5.0]
    plan = mixing.plan_mix(
        sizes_df,
        literal_frame(spark, [("s", 0.5)], "source string, weight double"),
        budgets,
    )
    prefix_sums, previous_copies = (
        list(accumulate((i % 9 for i in range(5000)), initial=0)),
        [0] * 5000,
    )
    for budget in budgets:
        rows = mixing.with_copy_counts(sizes_df, plan, budget).orderBy("draw").collect()
        epochs, fraction = divmod(min(budget, 3), 1)
        nearest = min(
            prefix_sums, key=lambda total: abs(total - fraction * prefix_sums[-1])
        )
        assert (
            sum(row.size * row.copies for row in rows)
            == epochs * prefix_sums[-1] + nearest
        )
        assert all(
            row.copies >= previous for row, previous in zip(rows, previous_copies)
        )
        previous_copies = [row.copies for row in rows]


def test_mix_upsamples_whole_rows_and_excludes_unweighted_sources(spark):
    rows = [(*row, None) for row in EDGE_CASE_ROWS[:-1]]
    num_words = sum(len(split_words(text)) for _, text, _ in rows)
    docs_df = create_corpus(
        spark, [*rows, (1, generate_text(num_words, 1), "unweighted")], SCHEMA
    )
    plan = mixing.plan_mix(
        mixing.compute_document_sizes(docs_df),
        literal_frame(spark, [(None, 1)], "source string, weight int"),
    )
    mixed_df = mixing.sample_mix(docs_df, plan)
    assert mixed_df.columns == docs_df.columns
    assert collect_row_counts(mixed_df) == Counter(
        (*row, *[7] * len(CONFLICTING_COLUMNS)) for row in rows * 2
    )


def test_handles_empty_input(spark):
    sizes_df = mixing.compute_document_sizes(create_corpus(spark, [], SCHEMA))
    assert_rows(
        mixing.with_copy_counts(
            sizes_df,
            mixing.plan_mix(sizes_df, mixing.assign_cyclic_weights(sizes_df, [1])),
        ),
        [],
    )
