"""Document quality rules, with results stored in a ledger of failure bitmasks.

Every rule is evaluated once per document, and the ledger stores the text metrics and one bit for each failed rule.
A policy is a versioned mask over those bits. Changing the policy or running a rule ablation only needs bitwise
operations on the ledger and does not rescan the text.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.corpus import doc_id, text_bytes
from forecourt.llm.text_measures import measure_text
from forecourt.session import tune_session


class Rule(NamedTuple):
    """A quality rule. ``fails`` is a SQL predicate on the metrics. Never reassign ``bit``: stored ledgers use it."""

    bit: int
    fails: str

    def failed(self) -> Column:
        return F.getbit("failure_bits", F.lit(self.bit)) == 1


RULES = {
    "too_short": Rule(0, "n_words < 50"),
    "repeated_phrases": Rule(1, "100 * n_repeat_words > 50 * n_words"),
    "many_symbols": Rule(2, "100 * n_symbols > 10 * n_words"),
    "repeated_lines": Rule(3, "100 * n_dup_lines > 50 * n_lines"),
    "odd_word_length": Rule(4, "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    "few_letters": Rule(5, "100 * n_letter_words < 70 * n_words"),
    "shouting": Rule(6, "100 * n_capital_words > 60 * n_words"),
    "one_word_dominates": Rule(7, "100 * n_top_word > 30 * n_words"),
    "only_bullets": Rule(8, "100 * n_bullet_lines > 90 * n_lines"),
    "cut_off_lines": Rule(9, "100 * n_ellipsis_lines > 30 * n_lines"),
    # Avoid false positives: any text may discuss one listed word in a harmless sense, and a long text may use a few.
    "abusive": Rule(10, "n_listed_terms >= 2 AND 150 * n_listed_words >= n_words"),
}

# Common English insults. For labelled corpora, word_lists adds corpus-specific terms.
ABUSIVE_WORDS = (
    "disgusting dumb fool garbage hate idiot imbecile jerk loser moron pathetic scum stupid trash ugly worthless"
).split()


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass. Published versions are immutable; add a new version instead."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum({1 << RULES[name].bit for name in self.rules})

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return F.col("failure_bits").bitwiseAND(self.mask)

    def accepts(self) -> Column:
        return self.failures() == 0


BASIC = Policy(1, ("too_short", "repeated_phrases"))
PROSE = Policy(
    2,
    (
        *BASIC.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
        "one_word_dominates",
        "only_bullets",
        "cut_off_lines",
    ),
)
CIVIL_PROSE = Policy(3, (*PROSE.rules, "abusive"))


def build_quality_ledger(
    docs: DataFrame, abusive_words: Sequence[str] = ABUSIVE_WORDS
) -> DataFrame:
    """Return ``doc_id``, the metrics and ``failure_bits`` per document, including duplicates. Persist it for reuse.

    Null text is treated as empty: all counts are zero, and only ``too_short`` fails.
    """
    return _evaluate_rules(docs, doc_id(), abusive_words)


def apply_policy(ledger: DataFrame, policy: Policy = PROSE) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``failed_rules``, which also lists failed rules outside the policy."""
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.failed(), name) for name, rule in RULES.items()))
    )
    result_columns = {
        "kept": policy.accepts(),
        "policy_version": F.lit(policy.version),
        "failed_rules": failed_rules,
    }
    return ledger.withColumns(result_columns)


def ablate_rules(ledger: DataFrame, policy: Policy = PROSE) -> DataFrame:
    """Report how many documents ``failed`` each ``rule``, and the impact of toggling that rule in the policy.

    ``decided`` counts documents that fail this rule and no other policy rule; ``decided_words`` counts their words.
    Toggling the rule restores them if it is ``in_policy`` and drops them otherwise. An empty ledger yields zeros.
    """

    def sum_if(column: str, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(column))))

    def build_rule_stats(name: str, rule: Rule) -> Column:
        is_only_failure = rule.failed() & (
            policy.failures().bitwiseAND(~(1 << rule.bit)) == 0
        )
        return F.struct(
            F.lit(name).alias("rule"),
            F.lit(name in policy.rules).alias("in_policy"),
            sum_if("documents", rule.failed()).alias("failed"),
            sum_if("documents", is_only_failure).alias("decided"),
            sum_if("words", is_only_failure).alias("decided_words"),
        )

    mask_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_stats = F.array(
        *(build_rule_stats(name, rule) for name, rule in RULES.items())
    )
    return mask_counts.agg(rule_stats.alias("effects")).select(F.inline("effects"))


def filter_by_policy(
    docs: DataFrame,
    policy: Policy = PROSE,
    abusive_words: Sequence[str] = ABUSIVE_WORDS,
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Rules are evaluated map-side, without a shuffle."""
    return (
        _evaluate_rules(docs, F.struct("*").alias("row"), abusive_words)
        .filter(policy.accepts())
        .select("row.*")
    )


def _evaluate_rules(
    docs: DataFrame, passthrough_col: Column, abusive_words: Sequence[str]
) -> DataFrame:
    tune_session(docs.sparkSession)
    metrics = docs.select(
        passthrough_col, measure_text(text_bytes(), abusive_words).alias("measures")
    )
    bits = (
        F.shiftleft(F.expr(rule.fails).cast("bigint"), rule.bit)
        for rule in RULES.values()
    )
    return (
        metrics.select("*", "measures.*")
        .drop("measures")
        .withColumn("failure_bits", reduce(operator.add, bits))
    )
