"""Approximate nearest neighbour search by cosine similarity, using multi-probe p-stable LSH.

Buckets are partitioned across shards. Each vector is routed to the shards of its buckets, and each query to the shards
of the buckets it probes. Each shard merges the candidates from all hash tables and reranks them by exact cosine
similarity, then the top results per query are merged across shards. A shard oversized by a hot bucket is split into
tiles, so buckets are never truncated.

Input rows have ``vec_id`` and ``embedding`` columns. A row is ignored if its id is null, or its vector is null, empty,
zero, or has a null or non-finite component. Vectors of different dimensions are never neighbours. Rows that share an
id are treated as one item, scored by its nearest vector.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm import arrays
from forecourt.llm.corpus import scratch_tables, task_count
from forecourt.llm.p_stable import EXHAUSTIVE, PStableHash, normalize_vectors
from forecourt.llm.tiles import TILE_KEYS, compute_grid_sizes, replicate_to_tiles
from forecourt.session import materialize

VECTORS_PER_TILE = 50_000
_HASH_BATCH_SIZE = 512


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    hashing: PStableHash,
    vectors_per_tile: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Return the top ``k`` neighbours found for each query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The query's own id is excluded, and ties are broken by the smaller id. Queries with fewer than ``k`` results fall
    back to exhaustive search, so they return fewer only if no more candidates exist. Pass :data:`EXHAUSTIVE` for an
    exact search.
    """
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    search = partial(_search, vectors=vectors, k=k, vectors_per_tile=vectors_per_tile)
    with scratch_tables(vectors.sparkSession) as store:
        results = materialize(search(queries, hashing))
        if hashing == EXHAUSTIVE:
            return results
        complete = results.filter(F.col("rank") == k).select("query_id")
        incomplete = store(queries.join(complete.toDF("vec_id"), "vec_id", "left_anti"))
        if incomplete.isEmpty():
            return results
        return materialize(
            results.join(complete, "query_id", "left_semi").unionByName(
                search(incomplete, EXHAUSTIVE)
            )
        )


def fit_hashing(
    vectors: DataFrame,
    k: int,
    recall: float = 0.98,
    tables: int = 12,
    max_probes: int = 128,
    sample_size: int = 256,
) -> PStableHash:
    """Choose the most projections, then the fewest probes, that achieve the target ``recall`` at ``k`` on a sample.

    The sample is ``sample_size`` rows selected by hash. Ground truth comes from an exact search against all vectors.
    """
    vectors = _filter_valid_vectors(vectors)
    sample = materialize(
        vectors.orderBy(F.xxhash64("vec_id", "embedding")).limit(sample_size)
    )
    exact = find_nearest_neighbours(sample, vectors, k, EXHAUSTIVE).join(
        sample.toDF("query_id", "query"), "query_id"
    )
    pairs = vectors.join(F.broadcast(exact), "vec_id").filter(
        F.size("query") == F.size("embedding")
    )
    pairs = pairs.groupBy("query_id", "vec_id").agg(
        F.min(F.struct("query", "embedding")).alias("pair")
    )
    columns = [
        column.combine_chunks() for column in pairs.select("pair.*").toArrow().columns
    ]
    matrices = [
        (queries, arrays.to_matrix(columns[1].take(rows)))
        for rows, queries in _group_by_dimension(columns[0])
    ]
    if not matrices:
        return EXHAUSTIVE
    distances = np.concatenate(
        [
            np.linalg.norm(normalize_vectors(a) - normalize_vectors(b), axis=1)
            for a, b in matrices
        ]
    )
    # With a slot width of three times the neighbour distance, neighbours are rarely more than one slot apart.
    width = 3 * max(float(np.quantile(distances, 0.9)), 0.01)
    for projections in range(math.ceil(1.5 * math.log2(vectors.count())), 0, -1):
        hashing = PStableHash(tables, projections, width, max_probes)
        required_probes = np.concatenate(
            [_count_required_probes(hashing, *pair) for pair in matrices]
        )
        if (
            probes := int(np.quantile(required_probes, recall, method="higher"))
        ) <= max_probes:
            return replace(hashing, probes=probes)
    return EXHAUSTIVE


def measure_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours present in ``results``, or 1.0 if there are none to find."""
    total = ground_truth.count()
    return (
        ground_truth.join(results, ["query_id", "vec_id"], "left_semi").count() / total
        if total
        else 1.0
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid = vectors.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid.select(F.col("vec_id").cast("bigint"), "embedding")


def _count_required_probes(
    hashing: PStableHash, queries: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    """Return the probes per table each query needs to find its neighbour, or ``hashing.probes + 1`` on a miss."""
    hits = (
        hashing.probe_sequence(queries) == hashing.buckets(neighbours)[:, :, None]
    ).any(axis=1)
    return np.where(hits.any(axis=1), hits.argmax(axis=1), hashing.probes) + 1


def _search(
    queries: DataFrame,
    hashing: PStableHash,
    vectors: DataFrame,
    k: int,
    vectors_per_tile: int,
) -> DataFrame:
    # Size shards at half a tile so that only skewed shards need a second tile.
    num_shards = task_count(
        vectors.sparkSession, 2 * vectors.count() * hashing.tables, vectors_per_tile
    )
    rows = _route_to_shards(queries, hashing, num_shards, is_query=True).unionByName(
        _route_to_shards(vectors, hashing, num_shards, is_query=False)
    )
    grid_sizes = materialize(
        compute_grid_sizes(rows, vectors_per_tile // 10 + 1, vectors_per_tile)
    )

    def rerank(tile: pa.Table) -> pa.Table:
        return _rerank(tile, k)

    tiles = replicate_to_tiles(rows, grid_sizes, "vec_id").groupBy(*TILE_KEYS)
    tile_results = tiles.applyInArrow(
        rerank, "query_id bigint, vec_id bigint, score double"
    )
    merged = tile_results.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return merged.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _route_to_shards(
    vectors: DataFrame, hashing: PStableHash, num_shards: int, is_query: bool
) -> DataFrame:
    """Replicate each vector to every shard (``group``) that contains one of its ``buckets``."""
    get_buckets = hashing.probe_sequence if is_query else hashing.buckets

    def replicate(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for indices, matrix in _group_by_dimension(chunk["embedding"]):
            buckets = get_buckets(matrix).reshape(len(indices), -1)
            row_shard_keys = (
                indices[:, None] * num_shards + buckets % num_shards
            ).ravel()
            unique_keys, sizes = np.unique(row_shard_keys, return_counts=True)
            shard_buckets = arrays.to_list_array(
                buckets.ravel()[np.argsort(row_shard_keys)], sizes
            )
            columns = [
                *chunk.take(unique_keys // num_shards).columns,
                unique_keys % num_shards,
                shard_buckets,
            ]
            yield pa.record_batch(columns, ["vec_id", "embedding", "group", "buckets"])

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _HASH_BATCH_SIZE):
                yield from replicate(batch.slice(start, _HASH_BATCH_SIZE))

    schema = f"vec_id bigint, embedding {dict(vectors.dtypes)['embedding']}, group bigint, buckets array<bigint>"
    return vectors.mapInArrow(route_batches, schema).withColumn(
        "is_left", F.lit(is_query)
    )


def _rerank(tile: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` by exact cosine similarity among the tile's vectors in its probed buckets."""
    [batch] = tile.combine_chunks().to_batches()
    results = []
    for indices, matrix in _group_by_dimension(batch["embedding"]):
        rows = batch.drop_columns("embedding").take(indices)
        unit_vectors = normalize_vectors(matrix)
        ids, is_query = rows["vec_id"].to_numpy(), rows["is_left"].to_numpy(
            zero_copy_only=False
        )
        vector_buckets = rows["buckets"].filter(~is_query)
        order = np.argsort(vector_buckets.flatten().to_numpy())
        buckets = vector_buckets.flatten().to_numpy()[order]
        vector_indices = np.repeat(
            np.flatnonzero(~is_query), arrays.lengths(vector_buckets)
        )[order]
        for query in np.flatnonzero(is_query):
            probes = rows["buckets"][query].values.to_numpy()
            starts = np.searchsorted(buckets, probes)
            stops = np.searchsorted(buckets, probes, "right")
            is_candidate = np.zeros(len(ids), bool)
            is_candidate[
                vector_indices[arrays.concat_ranges(starts, stops - starts)]
            ] = True
            candidates = np.flatnonzero(is_candidate & (ids != ids[query]))
            # Unlike matmul, einsum gives identical vectors the same score regardless of row position.
            scores = np.einsum("ij,j->i", unit_vectors[candidates], unit_vectors[query])
            top_k = _top_k_distinct(ids[candidates], scores, k)
            results += [
                {"query_id": ids[query], "vec_id": vec_id, "score": top_k[vec_id]}
                for vec_id in top_k
            ]
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_pylist(results, schema)


def _top_k_distinct(ids: np.ndarray, scores: np.ndarray, k: int) -> dict[int, float]:
    """Return up to ``k`` top-scoring distinct ids, each mapped to its highest score."""
    top_k = {}
    while len(top_k) < k and (score := scores.max(initial=-np.inf)) > -np.inf:
        vec_id = ids[scores == score].min()
        top_k[vec_id] = score
        scores = np.where(ids == vec_id, -np.inf, scores)
    return top_k


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and matrix."""
    dimensions = arrays.lengths(vectors)
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, arrays.to_matrix(vectors.take(indices))
