"""Word shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from forecourt.llm import arrays

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding sets of ``shingle_words``-word shingles with Jaccard similarity of at least ``percent``%.

    A signature keeps the lowest ``bits`` bits of each of ``permutations`` MinHash values. The band size and estimate
    cutoff are each chosen so that a pair at the threshold is missed with probability at most about ``miss_probability``.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 256
    bits: int = 2
    miss_probability: float = 1e-5

    def __post_init__(self) -> None:
        if self.permutations % 64:
            raise ValueError("permutations must be a multiple of 64")

    @property
    def rows_per_band(self) -> int:
        """The largest band size that satisfies ``miss_probability``, which minimizes false positives."""

        def false_negative_rate(band_size: int) -> float:
            return (1 - (self.percent / 100) ** band_size) ** (
                self.permutations // band_size
            )

        band_sizes = range(1, self.permutations + 1)
        return max(
            (
                size
                for size in band_sizes
                if false_negative_rate(size) <= self.miss_probability
            ),
            default=1,
        )

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to qualify for exact comparison."""
        match_rate = 1 - (1 - self.percent / 100) * (1 - 0.5**self.bits)
        std_dev = math.sqrt(match_rate * (1 - match_rate) / self.permutations)
        return self._corrected(
            match_rate - std_dev * math.sqrt(-2 * math.log(self.miss_probability))
        )

    def shingle_sets(self, texts: pa.BinaryArray) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than ``shingle_words`` words produces one shingle, or none if it has no words.
        """
        words = arrays.words(arrays.lower_ascii(texts))
        word_counts = arrays.lengths(words)
        encoded = words.flatten().view(pa.binary()).dictionary_encode()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )
        # Zero-pad each text so that short texts still fill one shingle.
        padding = self.shingle_words - 1
        padded = np.insert(
            word_hashes[encoded.indices.to_numpy()],
            np.repeat(np.cumsum(word_counts), padding),
            0,
        )
        shingles = np.zeros(max(len(padded) - padding, 0), np.uint64)
        for offset in range(self.shingle_words):
            shingles = arrays.mix64(shingles + padded[offset : offset + len(shingles)])
        shingle_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
        for start, count in zip(
            arrays.sizes_to_offsets(word_counts + padding), shingle_counts
        ):
            sorted_hashes = np.sort(shingles[start : start + count])
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash value per permutation, rehashed so the low bits are as random as the high bits."""
        multipliers, increments = np.random.default_rng(0).integers(
            2**32, size=(2, self.permutations), dtype=np.uint32
        )
        multipliers |= 1
        min_hashes = np.full(
            (len(shingle_sets), self.permutations), 2**32 - 1, np.uint32
        )
        for running_min, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE, None].astype(
                        np.uint32
                    )
                    * multipliers
                )
                permuted += increments
                np.minimum(running_min, permuted.min(axis=0), out=running_min)
        return arrays.mix64(min_hashes.astype(np.uint64))

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per set and band, seeded with the band index to keep bands distinct."""
        band_size = self.rows_per_band
        num_bands = self.permutations // band_size
        keys = np.arange(num_bands, dtype=np.uint64)
        for row in range(band_size):
            keys = arrays.mix64(
                keys + min_hashes[:, row * num_bands : (row + 1) * num_bands]
            )
        return keys.view(np.int64)

    def signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into 64-bit words by bit plane, least significant plane first."""
        bit_planes = np.concatenate(
            [(min_hashes >> bit) & 1 for bit in range(self.bits)], axis=1
        )
        return np.packbits(bit_planes.astype(np.uint8), axis=1).view(np.int64)

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the pairwise Jaccard similarity between the ``left`` and ``right`` signatures."""
        shape = -1, self.bits, self.permutations // 64
        left = left.view(np.uint64).reshape(shape)
        right = right.view(np.uint64).reshape(shape)
        mismatch_counts = np.zeros((len(left), len(right)), np.int32)
        for word in range(left.shape[2]):
            mismatch_mask = np.uint64(0)
            for bit in range(self.bits):
                mismatch_mask = mismatch_mask | (
                    left[:, None, bit, word] ^ right[:, bit, word]
                )
            mismatch_counts += np.bitwise_count(mismatch_mask)
        return self._corrected(1 - mismatch_counts / self.permutations)

    def _corrected(self, match_rate: np.ndarray | float) -> np.ndarray | float:
        """Correct the match rate for distinct MinHash values whose low bits collide by chance."""
        collision_probability = 0.5**self.bits
        return (match_rate - collision_probability) / (1 - collision_probability)
