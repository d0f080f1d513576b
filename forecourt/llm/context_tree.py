"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), trained from n-gram counts.

A byte is encoded as eight binary decisions, and each of the 255 possible decisions has a context tree over the
preceding bytes. Every node holds a Krichevsky-Trofimov (KT) estimate based on the zeros and ones seen after its
context. Its weighted probability is the mean of that estimate and the product of its children's weighted
probabilities, which mixes the estimates of all depths. Scoring doesn't update the trees, so each text's score is
independent of the other texts being scored.

These probabilities depend only on counts, not on order, so the model is a table of n-gram counts. The subtree weights
for each two-byte context are computed on executors. Only the top two levels (65,535 nodes) are built on the driver.

An n-gram is packed into a little-endian integer, so its last byte is the most significant and dropping the least
significant byte shortens its context. A node's key holds its context in the low bits; the high bits hold a sentinel
1 bit followed by the bits of the current byte that are already encoded.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm import arrays
from forecourt.llm.corpus import task_count
from forecourt.llm.unit_counts import UnitModel, count_units
from forecourt.operators.joins import lookup_join

DEPTH = 4
GRAMS_PER_TASK = 500_000

# This byte never occurs in UTF-8, so it can serve as both start padding and the end-of-text marker.
_BOUNDARY_BYTE = 0xFF
_SUBTREE_DEPTH = 2


class _TreeLevel:
    """The nodes at one depth, built from their bit counts and their children's summed log probabilities, if any."""

    def __init__(self, counts: np.ndarray, log_children: np.ndarray | None = None):
        log_kt = (
            _log_gamma(counts + 0.5).sum(axis=1)
            - _log_gamma(counts.sum(axis=1) + 1)
            - math.log(math.pi)
        )
        self.counts = counts
        self.log_weighted = (
            log_kt
            if log_children is None
            else np.logaddexp(log_kt, log_children) - math.log(2)
        )
        self.trust = np.exp(log_kt - self.log_weighted) / (
            1 if log_children is None else 2
        )

    def sums(self, parent_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum bit counts and weighted log probabilities by parent to produce the inputs for the level above."""
        counts = np.stack(
            [np.bincount(parent_indices, bit_counts) for bit_counts in self.counts.T],
            axis=1,
        )
        return counts, np.bincount(parent_indices, self.log_weighted)

    def predict(
        self,
        node_indices: np.ndarray,
        bits: np.ndarray,
        child_probs: np.ndarray | float,
    ) -> np.ndarray:
        """Return each bit's probability, interpolating between its node's KT estimate and the child's prediction."""
        kt_estimate = (self.counts[node_indices, bits] + 0.5) / (
            self.counts.sum(axis=1)[node_indices] + 1
        )
        return child_probs + self.trust[node_indices] * (kt_estimate - child_probs)


@dataclass(frozen=True)
class ContextTreeModel(UnitModel):
    """Context-tree model over ASCII-lowercased text. Units are the n-grams ending at each byte and at end-of-text."""

    depth: int
    top: tuple[_TreeLevel, _TreeLevel]

    @classmethod
    def train(cls, docs: DataFrame, depth: int = DEPTH) -> "ContextTreeModel":
        """Train on contexts of up to ``depth`` bytes.

        With an empty corpus, every byte and the end-of-text marker cost eight bits each.
        """
        if not _SUBTREE_DEPTH <= depth <= 6:
            raise ValueError("depth must be between 2 and 6 bytes")
        tokenize = partial(_extract_ngrams, depth=depth)
        counts = count_units(docs, tokenize, "bigint")
        return cls(tokenize, counts, depth, _compute_top_level_weights(counts, depth))

    def with_probability(self, df: DataFrame) -> DataFrame:
        depth, (last_byte_level, root_level) = self.depth, self.top

        def predict_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.concat_partition_batches(batches):
                counts, log10_p = batch["count"].to_numpy(), 0
                for bits, keys, probabilities, _, _ in _compute_subtree_weights(
                    batch["unit"].to_numpy(), counts, depth
                ):
                    log10_p += np.log10(
                        root_level.predict(
                            keys >> 8,
                            bits,
                            last_byte_level.predict(keys, bits, probabilities),
                        )
                    )
                scored_batch = pa.record_batch(
                    {"unit": batch["unit"], "known": counts > 0, "log10_p": log10_p}
                )
                yield scored_batch.filter(batch["wanted"])

        # Unseen n-grams add zero-count nodes to the trees, which don't affect any probability.
        query_ngrams = df.select(
            "unit", F.lit(0).alias("count"), F.lit(True).alias("wanted")
        )
        ngrams = query_ngrams.unionByName(
            self.counts.withColumn("wanted", F.lit(False))
        ).groupBy("unit")
        ngrams = ngrams.agg(
            F.sum("count").alias("count"), F.max("wanted").alias("wanted")
        )
        predictions = _partition_by_subtree(ngrams, depth).mapInArrow(
            predict_partition, "unit bigint, known boolean, log10_p double"
        )
        return lookup_join(df, predictions, ["unit"], "inner")


def _extract_ngrams(texts: pa.BinaryArray, depth: int) -> pa.ListArray:
    sizes = arrays.lengths(texts)
    offsets = arrays.sizes_to_offsets(sizes)
    # The boundary bytes between two texts both terminate the first and pad the start of the second.
    pad_positions = np.concatenate(
        [np.repeat(offsets[:-1], depth), np.repeat(offsets[-1], 8)]
    )
    padded = np.insert(
        arrays.flat_bytes(arrays.lower_ascii(texts)), pad_positions, _BOUNDARY_BYTE
    )
    starts = arrays.concat_ranges(
        offsets[:-1] + depth * np.arange(len(sizes)), sizes + 1
    )
    ngrams = arrays.sliding_uint64_view(padded)[starts] & np.uint64(
        256 ** (depth + 1) - 1
    )
    return arrays.to_list_array(ngrams.view(np.int64), sizes + 1)


def _partition_by_subtree(ngrams: DataFrame, depth: int) -> DataFrame:
    """Repartition so that each subtree is in a single partition.

    Skew is bounded: however frequent a context is, the alphabet size limits its number of distinct n-grams.
    """
    context = F.shiftright("unit", 8 * (depth - _SUBTREE_DEPTH)).bitwiseAND(
        256**_SUBTREE_DEPTH - 1
    )
    return ngrams.repartition(
        task_count(ngrams.sparkSession, ngrams.count(), GRAMS_PER_TASK), context
    )


def _compute_subtree_weights(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> Iterator[tuple]:
    """Compute subtree weights bottom-up, once for each of a byte's eight bit positions.

    Each pass yields three per-n-gram arrays (the bit, the key of the subtree's parent node, and the bit's probability
    under the subtree), followed by the distinct parent keys and the sums aggregated for those parents.
    """
    symbols, contexts = np.divmod(ngrams, 256**depth)
    for remaining_bits in range(8, 0, -1):
        bits = (symbols >> (remaining_bits - 1)) & 1
        keys, node_indices = np.unique(
            ((symbols + 256) >> remaining_bits) * 256**depth + contexts,
            return_inverse=True,
        )
        sums = (
            np.bincount(2 * node_indices + bits, counts, 2 * len(keys)).reshape(-1, 2),
            None,
        )
        probabilities = 0.0
        for _ in range(depth - _SUBTREE_DEPTH + 1):
            level = _TreeLevel(*sums)
            probabilities = level.predict(node_indices, bits, probabilities)
            keys, parent_indices = np.unique(keys >> 8, return_inverse=True)
            node_indices = parent_indices[node_indices]
            sums = level.sums(parent_indices)
        yield bits, keys[node_indices], probabilities, keys, sums


def _compute_top_level_weights(
    counts: DataFrame, depth: int
) -> tuple[_TreeLevel, _TreeLevel]:
    """Return the one-byte context level and the root level, each indexed by node key."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.concat_partition_batches(batches):
            subtree_weights = _compute_subtree_weights(
                batch["unit"].to_numpy(), batch["count"].to_numpy(), depth
            )
            for *_, keys, (bit_counts, log_children) in subtree_weights:
                yield pa.record_batch(
                    [keys, *bit_counts.T, log_children],
                    ["key", "zeros", "ones", "log_children"],
                )

    partial_sums = _partition_by_subtree(counts, depth).mapInArrow(
        aggregate_partition, "key long, zeros double, ones double, log_children double"
    )
    keys, *totals = (
        partial_sums.groupBy("key")
        .sum("zeros", "ones", "log_children")
        .toArrow()
        .columns
    )
    node_stats = np.zeros((256**2, 3))
    node_stats[keys.to_numpy()] = np.stack(
        [column.to_numpy() for column in totals], axis=1
    )
    last_byte_level = _TreeLevel(node_stats[:, :2], node_stats[:, 2])
    return last_byte_level, _TreeLevel(
        *last_byte_level.sums(np.arange(len(node_stats)) >> 8)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, unique_values), float)[inverse_indices]
