"""Test cross-polytope LSH search against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from pairmill.llm import reranking
from pairmill.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from pairmill.llm.nearest_neighbours import IndexSettings, search
from tests.llm import brute_force
from tests.support.results import create_df, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def find_neighbours(spark, vectors, count, settings=IndexSettings()):
    vectors_df = create_df(spark, vectors.items(), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    neighbours = {}
    for query_id, rank, *hit in collect_sorted_rows(
        search(vectors_df, queries_df, count, settings)
    ):
        neighbours.setdefault(query_id, []).append(tuple(hit))
        assert rank == len(neighbours[query_id])
    assert sorted(neighbours) == [vec_id for vec_id in vectors if vec_id % 20 == 0]
    return neighbours


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    np.testing.assert_allclose(hadamard_transform(np.eye(16)), matrix)


def test_probes_start_at_primary_bucket_and_cover_all_buckets():
    vectors = np.random.default_rng(0).normal(size=(30, 5))
    tables = CrossPolytopeTables(dimensions=5, tables=2, bits=9, seed=1)
    all_buckets = tables.buckets(vectors, probes=512)
    assert (np.sort(all_buckets.reshape(30, -1)) == np.arange(1024)).all()
    assert (all_buckets[:, :, :1] == tables.buckets(vectors)).all()
    assert (all_buckets[:, :, :20] == tables.buckets(vectors, probes=20)).all()


@pytest.mark.parametrize("norms", [(1, 1), (0.1, 10)])
def test_recall_exceeds_90_percent_and_scores_are_exact(spark, norms):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(6_000, 24))
    matrix *= rng.uniform(*norms, (6_000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    vectors = dict(enumerate(matrix.tolist()))

    neighbours = find_neighbours(
        spark, vectors, 20, IndexSettings(bucket_size=32, sample_size=50)
    )
    expected = brute_force.nearest_neighbours(vectors, neighbours, 20)
    assert (
        np.mean(
            [
                hit in neighbours[query_id]
                for query_id in neighbours
                for hit in expected[query_id]
            ]
        )
        > 0.9
    )
    assert all(
        hits == sorted(hits, key=lambda hit: -hit[1]) for hits in neighbours.values()
    )


@pytest.mark.usefixtures("no_broadcast")
def test_duplicate_vectors_are_split_into_blocks_and_ties_break_by_lowest_id(spark):
    matrix = np.random.default_rng(2).normal(size=(900, 7))
    matrix[::3] = 5 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    neighbours = find_neighbours(
        spark, vectors, 5, IndexSettings(tables=2, block_size=30)
    )
    for query_id, hits in brute_force.nearest_neighbours(
        vectors, range(0, 900, 60), 5
    ).items():
        assert neighbours[query_id] == hits


def test_reranking_stays_bounded_and_exact_with_duplicate_vectors():
    rng = np.random.default_rng(4)
    ids = rng.permutation(2_000)
    matrix = rng.normal(size=(2_000, 7))
    matrix[::2] = 5 * matrix[0]
    is_query = ids < 40
    shortlists = list(
        reranking.compare(ids[is_query], matrix[is_query], ids, matrix, 5)
    )
    assert sum(map(len, shortlists)) <= 40 * 2 * 5

    expected = brute_force.nearest_neighbours(dict(zip(ids, matrix)), range(40), 5)
    actual = reranking.best(shortlists, 5).tolist()
    assert actual == [
        (query_id, *hit) for query_id, hits in expected.items() for hit in hits
    ]


def test_query_with_too_few_candidates_probes_more_buckets(spark):
    vectors = dict(enumerate(np.random.default_rng(3).normal(size=(50, 8)).tolist()))
    neighbours = find_neighbours(
        spark, vectors, 20, IndexSettings(tables=1, recall=0.01)
    )
    assert {len(hits) for hits in neighbours.values()} == {20}


def test_handles_dirty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [(10, [1.0, 2.0]), (11, [3.0]), (12, [0.0, 0.0, 1.0])]
    bad_key_rows = [(10, [1.0, 2.0]), (11, [4.0]), (None, [1.0, 1.0])]
    vectors_df = create_df(
        spark, [*enumerate(invalid_vectors), *valid_rows, *bad_key_rows], SCHEMA
    )
    vectors_df = vectors_df.selectExpr(
        "*", "0 AS buckets", "0 AS cell", "0 AS score", "0 AS query_id"
    )
    assert collect_sorted_rows(
        search(vectors_df, vectors_df.filter("vec_id <= 11"))
    ) == [
        (10, 1, 11, 3.0),
        (10, 2, 12, 0.0),
        (11, 1, 10, 3.0),
        (11, 2, 12, 0.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = create_df(spark, rows, SCHEMA)
    assert collect_sorted_rows(search(vectors_df, vectors_df)) == []
