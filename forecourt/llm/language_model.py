"""Score documents with a context-tree language model and a unigram baseline."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm import arrays
from forecourt.llm.context_tree import DEPTH, ContextTreeModel
from forecourt.llm.unit_counts import (
    MAX_BROADCAST_UNITS,
    UnitModel,
    count_units,
    score_documents,
)
from forecourt.operators.joins import lookup_join

SMOOTHING = 0.1


@dataclass(frozen=True)
class WordModel(UnitModel):
    """Unigram model with additive smoothing. Tokens are ASCII-lowercased words followed by an end-of-text token."""

    tokens: int
    distinct_tokens: int

    @classmethod
    def train(cls, docs: DataFrame) -> "WordModel":
        counts = count_units(docs, _tokenize, "binary")
        return cls(
            _tokenize,
            counts,
            *counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first(),
        )

    def with_probability(self, df: DataFrame) -> DataFrame:
        # All out-of-vocabulary tokens share one extra vocabulary entry.
        smoothed_total = self.tokens + SMOOTHING * (self.distinct_tokens + 1)
        return lookup_join(df, self.counts, ["unit"]).select(
            *df.columns,
            F.isnotnull("count").alias("known"),
            F.log10((F.zeroifnull("count") + SMOOTHING) / smoothed_total).alias(
                "log10_p"
            ),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A context-tree model and a unigram baseline trained on the same documents."""

    tree: ContextTreeModel
    baseline: WordModel

    @classmethod
    def train(cls, docs: DataFrame, depth: int = DEPTH) -> "LanguageModel":
        """Train both models on the full text of every document. Duplicate rows are counted each time."""
        return cls(ContextTreeModel.train(docs, depth), WordModel.train(docs))

    def score(
        self, docs: DataFrame, max_broadcast_units: int = MAX_BROADCAST_UNITS
    ) -> DataFrame:
        """Return one row of scores per document, including duplicates.

        ``score`` is the text's log10 probability under the context tree and ``bits_per_byte`` is its average code
        length, counting end-of-text as an extra byte. ``base_score`` is its log10 probability under the baseline, over
        ``n_tokens`` tokens, of which ``n_known`` were seen among the ``train_tokens`` training tokens. Null text is
        treated as empty, so only its end-of-text marker is scored.
        """
        totals = score_documents(
            docs, {"tree": self.tree, "baseline": self.baseline}, max_broadcast_units
        )
        return totals.select(
            "doc_id",
            F.col("baseline.units").alias("n_tokens"),
            F.col("baseline.known").alias("n_known"),
            F.lit(self.baseline.tokens).cast("bigint").alias("train_tokens"),
            F.col("baseline.log10_p").alias("base_score"),
            F.col("tree.log10_p").alias("score"),
            (-F.col("tree.log10_p") / F.log10(F.lit(2)) / F.col("tree.units")).alias(
                "bits_per_byte"
            ),
        )


def _tokenize(texts: pa.BinaryArray) -> pa.ListArray:
    """Split each text into ASCII-lowercased words and append an empty end-of-text token, which no word can equal."""
    words = arrays.words(arrays.lower_ascii(texts))
    word_counts = arrays.lengths(words)
    flat_words = words.flatten().view(pa.binary())
    take_indices = np.insert(
        np.arange(len(flat_words)), np.cumsum(word_counts), len(flat_words)
    )
    return arrays.to_list_array(
        pa.concat_arrays([flat_words, pa.array([b""])]).take(take_indices),
        word_counts + 1,
    )
