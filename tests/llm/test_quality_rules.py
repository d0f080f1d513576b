import pytest
from pyspark.sql import functions as F

from forecourt.llm import quality_rules
from forecourt.llm.quality_rules import BASIC, CIVIL_PROSE, PROSE, RULES, Policy
from forecourt.llm.queries import quality_verdicts
from forecourt.session import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_corpus,
    generate_text,
)
from tests.support import assert_rows, data_dir, get_executed_plan

WORDS = generate_text(90, "rules").split()
LINES = [" ".join(WORDS[start : start + 15]) for start in range(0, 90, 15)]
# Synthetic texts, each built to violate only the rule named by its key.
RULE_VIOLATIONS = {
    "too_short": " ".join(WORDS[:49]),
    "repeated_phrases": " ".join(WORDS + WORDS[:40]),
    "many_symbols": " ".join(word + "#" for word in WORDS),
    "repeated_lines": "\nback\ntop\n".join(LINES + WORDS[:3]),
    "odd_word_length": " ".join(word * 4 for word in WORDS),
    "few_letters": " ".join([*WORDS[:50], *map(str, range(1000, 1030))]),
    "shouting": " ".join(WORDS).upper(),
    "one_word_dominates": " the ".join(WORDS),
    "only_bullets": "\n".join(" • " + line for line in LINES),
    "cut_off_lines": "…\n".join(LINES),
    "abusive": " ".join([*WORDS, "Stupid,", "idiot!", "foolproof"]),
}


@pytest.fixture(scope="module")
def ledger(spark):
    extra_texts = [
        "SHORT #",
        RULE_VIOLATIONS["abusive"].upper(),
        RULE_VIOLATIONS["abusive"],
        " ".join(WORDS[:50]),
    ]
    return materialize(
        quality_rules.build_quality_ledger(
            create_corpus(
                spark,
                [
                    *enumerate([*RULE_VIOLATIONS.values(), *extra_texts]),
                    *EDGE_CASE_ROWS,
                ],
            )
        )
    )


def test_metrics_match_hand_computed_values(spark):
    text = "a b c a b c\n\n- AB é#|...\n \na b c a b c\nUGLY x\u00a0y 12"
    assert quality_rules.build_quality_ledger(create_corpus(spark, [(1, text)])).drop(
        "doc_id", "failure_bits"
    ).first().asDict() == {
        "n_words": 18,
        "word_chars": 30,
        "n_symbols": 2,
        "n_letter_words": 16,
        "n_capital_words": 2,
        "n_listed_words": 1,
        "n_listed_terms": 1,
        "n_top_word": 4,
        "n_repeat_words": 12,
        "n_lines": 4,
        "n_dup_lines": 1,
        "n_bullet_lines": 1,
        "n_ellipsis_lines": 1,
    }


def test_each_rule_has_distinct_failure_bit(ledger):
    failures = {
        row.doc_id: row.failed_rules
        for row in quality_rules.apply_policy(ledger).collect()
    }
    assert [failures[doc_id] for doc_id in range(len(RULE_VIOLATIONS))] == [
        [name] for name in RULES
    ]
    assert (
        failures[900] == failures[901] == failures[902] == ["too_short"]
        and failures[2**63 - 1] == []
    )


def test_stricter_policies_retain_fewer_documents(ledger):
    retained_counts = [
        quality_rules.apply_policy(ledger, policy).filter("kept").count()
        for policy in (BASIC, PROSE, CIVIL_PROSE)
    ]
    assert retained_counts == [19, 10, 8]


def test_ablation_matches_toggling_each_rule(ledger):
    def compute_accepted_totals(rules):
        return (
            ledger.filter(Policy(0, tuple(rules)).accepts())
            .agg(F.count("*"), F.sum("n_words"))
            .first()
        )

    baseline = compute_accepted_totals(PROSE.rules)
    for row in quality_rules.ablate_rules(ledger, PROSE).collect():
        toggled = compute_accepted_totals(set(PROSE.rules) ^ {row.rule})
        assert [row.decided, row.decided_words] == [
            abs(new - old) for new, old in zip(toggled, baseline)
        ]
        assert row.failed == ledger.filter(
            RULES[row.rule].fails
        ).count() and row.in_policy == (row.rule != "abusive")


def test_verdicts_match_labels(spark):
    input_dir = data_dir("sf0.1")
    verdicts_df = quality_verdicts(spark, input_dir).join(
        spark.read.parquet(f"{input_dir}/labels.parquet"), "doc_id"
    )
    rows = verdicts_df.filter("n_words >= 50").collect()
    assert sum(
        (set(row.failed_rules) <= {"abusive"}) == bool(row.quality) for row in rows
    ) >= 0.99 * len(rows)
    assert sum(
        row.kept == bool(row.quality and not row.toxic) for row in rows
    ) >= 0.99 * len(rows)
    assert all(row.toxic for row in rows if "abusive" in row.failed_rules)
    # Some texts labelled toxic are low quality but contain no insults, so they fail other rules.
    toxic_rejected = [not row.kept for row in rows if row.toxic]
    assert sum(toxic_rejected) >= 0.97 * len(toxic_rejected)


def test_verdicts_match_held_out_labels(spark, tmp_path):
    input_dir = data_dir("sf0.1")
    labels_df = spark.read.parquet(f"{input_dir}/labels.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    (tmp_path / "documents.parquet").symlink_to(f"{input_dir}/documents.parquet")
    labels_df.filter(~is_held_out).write.parquet(str(tmp_path / "labels.parquet"))
    verdicts_df = quality_verdicts(spark, str(tmp_path)).join(
        labels_df.filter(is_held_out), "doc_id"
    )
    rows = verdicts_df.filter("n_words >= 50 AND quality = 1").collect()
    for toxic, min_recall in ((1, 0.9), (0, 0.995)):
        correct = [
            ("abusive" in row.failed_rules) == toxic
            for row in rows
            if row.toxic == toxic
        ]
        assert sum(correct) >= min_recall * len(correct) > 0


def test_blocklist_rule_requires_multiple_terms_and_minimum_density(spark):
    texts = [
        (size, f"{generate_text(size - 2, size)} ZÖRK-like (blarp)")
        for size in (300, 301)
    ]
    docs_df = create_corpus(
        spark, [*texts, (63, f"Zörk {generate_text(60, 63)} zörk, zörk.")]
    )
    verdicts_df = quality_rules.apply_policy(
        quality_rules.build_quality_ledger(docs_df, ["zörk", "Blarp"]), CIVIL_PROSE
    )
    expected = [(300, 2, 2, False), (301, 2, 2, True), (63, 3, 1, True)]
    assert_rows(
        verdicts_df.select("doc_id", "n_listed_words", "n_listed_terms", "kept"),
        expected,
    )


def test_filter_preserves_rows_and_evaluates_udf_once(spark):
    filtered_df = quality_rules.filter_by_policy(create_corpus(spark, EDGE_CASE_ROWS))
    assert_rows(
        filtered_df,
        [
            (*row, *[7] * len(CONFLICTING_COLUMNS))
            for row in EDGE_CASE_ROWS
            if len(row[1] or "") > 100
        ],
    )
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_handles_empty_input(spark):
    ablation_df = quality_rules.ablate_rules(
        quality_rules.build_quality_ledger(create_corpus(spark, []))
    )
    assert_rows(ablation_df.drop("in_policy"), [(name, 0, 0, 0) for name in RULES])
