"""Vectorized stages of near-duplicate detection: sketching, candidate filtering and exact verification."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm import arrays
from forecourt.llm.corpus import Materializer
from forecourt.llm.minhash import MinHash
from forecourt.llm.tiles import TILE_KEYS, compute_grid_sizes, replicate_to_tiles

DOCUMENTS_PER_BLOCK = 1024
_BYTES_PER_BLOCK = 8 << 20
_PAIR_BATCH_SIZE = 500_000


def compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute ``n_shingles``, the shingle set ``digest``, ``bands`` and ``signature`` for each ``key`` and ``text``."""

    def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
        return arrays.to_list_array(matrix.ravel(), np.full(*matrix.shape))

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            shingle_sets = list(minhash.shingle_sets(batch["text"]))
            minima = minhash.minima(shingle_sets)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "bands": matrix_to_lists(minhash.band_keys(minima)),
                    "signature": matrix_to_lists(minhash.signatures(minima)),
                }
            )

    sketch_schema = (
        "n_shingles bigint, digest binary, bands array<bigint>, signature array<bigint>"
    )
    return texts.mapInArrow(
        sketch_batches, f"{texts.select('key').schema.toDDL()}, {sketch_schema}"
    )


class Matcher:
    """Finds similar documents in a materialized table of ``node``, ``signature``, ``bands`` and ``text``.

    Documents are hash-partitioned into blocks small enough for one task to hold the texts of two blocks and all
    pairs between them.
    """

    def __init__(
        self,
        profiles: DataFrame,
        minhash: MinHash,
        store: Materializer,
        documents_per_block: int,
    ):
        num_docs, total_bytes = profiles.agg(
            F.count("*"), F.zeroifnull(F.sum(F.length("text")))
        ).first()
        self.profiles = profiles
        self.minhash = minhash
        self.store = store
        self.tile_size = documents_per_block
        self.blocks = max(
            math.ceil(num_docs / documents_per_block),
            math.ceil(total_bytes / _BYTES_PER_BLOCK),
            1,
        )
        self.block_size = num_docs // self.blocks + 1

    def links(self, comparisons: DataFrame) -> DataFrame:
        """Return enough verified edges (``node``, ``parent``) to connect all similar pairs in ``comparisons``.

        Within each ``group``, every ``is_left`` row is paired with the right-hand rows that have a higher ``side``.
        Pairs that share a band before the group's own ``band`` are skipped, since the earlier band covers them.
        """
        return self._confirm(self.store(self._screen(comparisons)))

    def _screen(self, comparisons: DataFrame) -> DataFrame:
        minhash, num_blocks = self.minhash, self.blocks

        def find_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _batch_pairs_by_block(
                    _find_candidate_pairs(batch, minhash), num_blocks
                )

        tiled = replicate_to_tiles(
            comparisons,
            compute_grid_sizes(comparisons, self.tile_size, self.tile_size),
            "node",
        )
        member = F.struct("node", "side", "is_left", "signature", "bands")
        tiles = tiled.join(self.profiles.drop("text"), "node").groupBy(
            *TILE_KEYS, "band"
        )
        tiles = tiles.agg(F.collect_list(member).alias("entrants")).select(
            "band", "entrants"
        )
        return tiles.mapInArrow(
            find_candidates,
            "blocks long, lefts array<long>, rights array<long>, nodes array<long>",
        )

    def _confirm(self, candidates: DataFrame) -> DataFrame:
        """Verify candidate pairs, shuffling each text once per task regardless of how many pairs use it."""
        minhash = self.minhash

        def verify_pairs(pairs: pa.Table, texts: pa.Table) -> pa.Table:
            return _find_spanning_edges(pairs, texts, minhash)

        num_tasks = (
            candidates.agg(F.zeroifnull(F.sum(F.size("nodes")))).first()[0]
            // self.block_size
            + 1
        )
        candidates = candidates.withColumn(
            "task", F.pmod(F.xxhash64("blocks"), F.lit(num_tasks))
        )
        task_nodes = candidates.groupBy("task").agg(
            F.array_distinct(F.flatten(F.collect_list("nodes"))).alias("nodes")
        )
        texts = task_nodes.select(
            F.col("task").alias("for_task"), F.explode("nodes").alias("node")
        )
        texts = texts.join(self.profiles.select("node", "text"), "node")
        cogrouped = (
            candidates.select("task", "lefts", "rights")
            .groupBy("task")
            .cogroup(texts.groupBy("for_task"))
        )
        return cogrouped.applyInArrow(verify_pairs, "node bigint, parent bigint")


def _find_candidate_pairs(
    tiles: pa.RecordBatch, minhash: MinHash
) -> Iterator[np.ndarray]:
    """Yield a (2, n) array per tile of the node pairs whose estimated similarity meets the cutoff."""
    members = tiles["entrants"].flatten()
    nodes = members.field("node").to_numpy()
    sides = members.field("side").to_numpy()
    is_left = members.field("is_left").to_numpy(zero_copy_only=False)
    signatures = arrays.to_matrix(members.field("signature"))
    bands = arrays.to_matrix(members.field("bands"))
    offsets = arrays.sizes_to_offsets(arrays.lengths(tiles["entrants"]))
    for band, start, stop in zip(tiles["band"].to_pylist(), offsets, offsets[1:]):
        indices = np.arange(start, stop)
        left = indices[is_left[start:stop]]
        right = indices[~is_left[start:stop]]
        is_candidate = (
            minhash.estimates(signatures[left], signatures[right])
            >= minhash.least_estimate
        )
        is_candidate &= sides[left, None] < sides[right]
        is_candidate &= (bands[left, None, :band] != bands[right, :band]).all(axis=2)
        rows, columns = np.nonzero(is_candidate)
        yield np.stack([nodes[left[rows]], nodes[right[columns]]])


def _batch_pairs_by_block(
    candidate_pairs: Iterator[np.ndarray], num_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of candidate pairs, grouped by the two blocks their nodes hash to."""

    def build_batch(pairs: np.ndarray) -> pa.RecordBatch:
        block_ids = (arrays.mix64(pairs.view(np.uint64)) % num_blocks).astype(np.int64)
        block_pair_keys = block_ids.min(axis=0) * num_blocks + block_ids.max(axis=0)
        pairs = pairs[:, np.argsort(block_pair_keys, kind="stable")]
        keys, sizes = np.unique(block_pair_keys, return_counts=True)
        nodes = [
            np.unique(group) for group in np.split(pairs, np.cumsum(sizes)[:-1], axis=1)
        ]
        columns = [
            keys,
            arrays.to_list_array(pairs[0], sizes),
            arrays.to_list_array(pairs[1], sizes),
            pa.array(nodes),
        ]
        return pa.record_batch(columns, ["blocks", "lefts", "rights", "nodes"])

    buffer, num_buffered = [], 0
    for pairs in candidate_pairs:
        buffer.append(pairs)
        num_buffered += pairs.shape[1]
        if num_buffered >= _PAIR_BATCH_SIZE:
            yield build_batch(np.concatenate(buffer, axis=1))
            buffer, num_buffered = [], 0
    if num_buffered:
        yield build_batch(np.concatenate(buffer, axis=1))


def _find_spanning_edges(
    pairs: pa.Table, texts: pa.Table, minhash: MinHash
) -> pa.Table:
    """Return edges for pairs whose exact Jaccard similarity meets the threshold, skipping already connected pairs."""
    texts = texts.sort_by("node")
    nodes = texts["node"].to_numpy()
    sets = [
        shingles
        for batch in arrays.slices(texts.to_batches())
        for shingles in minhash.shingle_sets(batch["text"])
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    encoded = pa.array(np.concatenate(sets)).dictionary_encode()
    sets = np.split(encoded.indices.to_numpy(), np.cumsum(sizes)[:-1])
    lefts, rights = (
        np.searchsorted(nodes, pairs[side].combine_chunks().flatten())
        for side in ("lefts", "rights")
    )
    order = np.argsort(lefts)
    lefts, rights = lefts[order], rights[order]

    components = np.arange(len(nodes))
    in_left_set = np.zeros(len(encoded.dictionary), bool)
    edges = []
    for start, stop in arrays.iter_run_bounds(lefts):
        left, candidates = lefts[start], rights[start:stop]
        candidates = candidates[components[candidates] != components[left]]
        if not len(candidates):
            continue
        in_left_set[sets[left]] = True
        overlap = arrays.row_sums(
            in_left_set[np.concatenate([sets[right] for right in candidates])],
            sizes[candidates],
        )
        in_left_set[sets[left]] = False
        matches = candidates[
            100 * overlap
            >= minhash.percent * (sizes[left] + sizes[candidates] - overlap)
        ]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        components[np.isin(components, matched_components)] = components[left]
        edges += [(left, right) for right in matches[first_indices]]
    endpoints = nodes[np.array(edges, int).reshape(-1, 2)]
    return pa.table({"node": endpoints[:, 0], "parent": endpoints[:, 1]})
