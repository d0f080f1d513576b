import math
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F

from forecourt.llm.context_tree import ContextTreeModel
from forecourt.llm.language_model import LanguageModel
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus,
    lower_ascii,
    generate_text,
    load_sample_rows,
)

END_OF_TEXT = 0xFF


def get_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes latest first, bit) for the text and its end marker."""
    history = (END_OF_TEXT,) * depth
    for byte in [*lower_ascii(text).encode(), END_OF_TEXT]:
        bits = f"{byte:08b}"
        yield from ((bits[:i], history, bits[i]) for i in range(8))
        history = (byte, *history[:-1])


def build_reference_scorer(texts, depth):
    """Build a recursive scorer: each bit scores the ratio of the root's weighted probabilities with and without it."""
    trees = {}
    for text in texts:
        for prefix, history, bit in get_bit_contexts(text, depth):
            trees.setdefault(prefix, Counter())[history, bit] += 1

    def weighted_log_prob(events, level):
        bit_counts, log_kt = Counter(), 0.0
        for _, bit in events.elements():
            log_kt += math.log((bit_counts[bit] + 0.5) / (bit_counts.total() + 1))
            bit_counts[bit] += 1
        if level == depth:
            return log_kt
        children = {}
        for event, count in events.items():
            children.setdefault(event[0][level], Counter())[event] = count
        log_children = sum(
            weighted_log_prob(child, level + 1) for child in children.values()
        )
        return max(log_kt, log_children) + math.log(
            (1 + math.exp(-abs(log_kt - log_children))) / 2
        )

    @cache
    def bit_log_prob(prefix, history, bit):
        events = trees.get(prefix, Counter())
        return weighted_log_prob(
            events + Counter([(history, bit)]), 0
        ) - weighted_log_prob(events, 0)

    return lambda text: sum(
        bit_log_prob(*bit_context) for bit_context in get_bit_contexts(text, depth)
    ) / math.log(10)


@pytest.mark.parametrize(("depth", "broadcast_units"), [(2, 10**6), (4, 25), (6, 0)])
def test_scores_match_reference_for_any_broadcast_limit(spark, depth, broadcast_units):
    train_texts = [
        "The cat sat on the mat",
        "the cat ate the rat",
        "the cat ate the rat",
        "ébène " * 4,
        "",
        None,
    ]
    eval_texts = [*train_texts, "THE rat sat", "unseen \U0001f600\x00"]
    model = LanguageModel.train(create_corpus(spark, enumerate(train_texts)), depth)
    rows = (
        model.score(create_corpus(spark, enumerate(eval_texts)), broadcast_units)
        .orderBy("doc_id")
        .collect()
    )
    expected = list(map(build_reference_scorer(train_texts, depth), eval_texts))
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-9)
    assert rows[0].bits_per_byte == pytest.approx(-expected[0] * math.log2(10) / 23)
    assert [(row.n_tokens, row.n_known) for row in rows[-3:]] == [
        (1, 1),
        (4, 4),
        (3, 1),
    ]


def test_next_byte_probabilities_sum_to_one(spark):
    model = ContextTreeModel.train(create_corpus(spark, EDGE_CASE_ROWS), depth=3)
    contexts = [
        int.from_bytes(context, "little")
        for context in (b"ab ", b"???", b"\xff\xff\xff")
    ]
    ngrams_df = spark.range(256).select(
        "id", F.explode(F.lit(contexts)).alias("context")
    )
    predictions_df = model.with_probability(
        ngrams_df.withColumn("unit", F.col("id") * 256**3 + F.col("context"))
    )
    totals_df = predictions_df.groupBy("context").agg(F.sum(F.pow(10.0, "log10_p")))
    assert [total for _, total in totals_df.collect()] == pytest.approx([1, 1, 1])


def test_held_out_prose_has_far_fewer_bits_per_byte_than_noise(spark):
    rows = load_sample_rows()
    model = LanguageModel.train(create_corpus(spark, rows[20:]))
    scores = (
        model.score(
            create_corpus(spark, [*rows[:20], (-1, generate_text(200, "noise"))])
        )
        .orderBy("doc_id")
        .collect()
    )
    noise, *held_out = (row.bits_per_byte for row in scores)
    assert sorted(held_out)[10] < 3 and noise > 6


def test_handles_empty_training_and_scoring_input(spark):
    model = LanguageModel.train(create_corpus(spark, []))
    [row] = model.score(create_corpus(spark, [(1, "ab")])).collect()
    assert (row.train_tokens, row.base_score, row.bits_per_byte) == (
        0,
        0,
        pytest.approx(8),
    )
    assert model.score(create_corpus(spark, [])).isEmpty()
