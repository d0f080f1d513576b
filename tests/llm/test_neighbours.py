import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from forecourt.llm.neighbours import (
    fit_hashing,
    measure_recall,
    find_nearest_neighbours,
)
from forecourt.llm.p_stable import EXHAUSTIVE, PStableHash
from forecourt.llm.queries import nearest_embeddings
from tests.llm.corpora import create_corpus
from tests.support import data_dir


def create_vectors(spark, rows):
    return create_corpus(spark, rows, "vec_id bigint, embedding array<double>")


def collect_neighbours(neighbours_df):
    return [
        (row.query_id, row.rank, row.vec_id) for row in sorted(neighbours_df.collect())
    ]


def test_query_meets_recall_target_with_exact_scores(spark):
    table = pq.read_table(f"{data_dir('sf0.1')}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = matrix @ matrix.T - 9 * np.eye(len(matrix))
    ground_truth = {
        (query, vec_id)
        for query in range(0, len(matrix), 50)
        for vec_id in np.argsort(-cosines[query])[:5]
    }
    rows = nearest_embeddings(spark, data_dir("sf0.1")).collect()
    assert len(rows) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.9 * len(ground_truth)
    assert all(
        row.score == pytest.approx(cosines[row.query_id, row.vec_id], abs=1e-14)
        for row in rows
    )


def test_clustered_vectors_get_selective_buckets(spark):
    rng = np.random.default_rng(0)
    points = np.repeat(
        rng.standard_normal((100, 32)), 10, axis=0
    ) + 0.2 * rng.standard_normal((1000, 32))
    vectors_df = create_vectors(spark, enumerate(points.tolist()))
    lsh = fit_hashing(vectors_df, k=5)
    is_candidate = np.isin(lsh.buckets(points), lsh.probe_sequence(points[:1])).any(
        axis=1
    )
    assert is_candidate.mean() < 0.1
    approx_df, exact_df = (
        find_nearest_neighbours(vectors_df, vectors_df, 5, hashing)
        for hashing in (lsh, EXHAUSTIVE)
    )
    assert measure_recall(approx_df, exact_df) >= 0.95


def test_earlier_probes_have_higher_hit_rate():
    rng = np.random.default_rng(0)
    queries = rng.standard_normal((3000, 16))
    lsh = PStableHash(tables=2, projections=6, width=1.0, probes=40)
    probes = lsh.probe_sequence(queries)
    neighbours = queries + 0.3 * rng.standard_normal(queries.shape)
    hits = (probes == lsh.buckets(neighbours)[..., None]).sum(axis=(0, 1))
    assert len(set(probes[0].ravel())) == 80
    assert (
        hits[0] > hits[1] > hits[2:5].mean() > hits[5:15].mean() > hits[15:].mean() > 0
    )


def test_splits_skewed_bucket_and_breaks_ties_by_lowest_id(spark):
    embedding = np.random.default_rng(1).standard_normal(37).tolist()
    vectors_df = create_vectors(spark, [(vec_id, embedding) for vec_id in range(300)])
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 10 = 1"),
        vectors_df,
        3,
        PStableHash(3, 4, 1.0, 2),
        40,
    )
    expected = {
        query: [0, 2, 3] if query == 1 else [0, 1, 2] for query in range(1, 300, 10)
    }
    assert collect_neighbours(neighbours_df) == [
        (query, rank + 1, expected[query][rank])
        for query in expected
        for rank in range(3)
    ]


def test_skips_invalid_vectors_and_searches_exhaustively_for_isolated_query(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (2, [-1.0, 1.0]),
        *[(3, [1.0, 1.0])] * 2,
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = create_vectors(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id = 0 OR vec_id > 9"),
        vectors_df,
        5,
        PStableHash(1, 20, 0.01, 1),
    )
    assert collect_neighbours(neighbours_df) == [(0, 1, 3), (0, 2, 2), (0, 3, 1)]
    assert sorted(row.score for row in neighbours_df.collect()) == pytest.approx(
        [-1, 0, 0.5**0.5]
    )
    assert fit_hashing(vectors_df, k=5).tables > 0


def test_handles_empty_input(spark):
    vectors_df = create_vectors(spark, [])
    assert find_nearest_neighbours(
        vectors_df, vectors_df, 5, fit_hashing(vectors_df, 5)
    ).isEmpty()
