import math

import numpy as np
import pytest

from hailyard.llm import queries
from hailyard.llm.exact_search import SortedLists, exact_top_k
from hailyard.llm.prefix_forest import (
    HASH_BITS,
    PrefixForest,
    approximate_neighbours,
    measure_recall,
)
from hailyard.llm.tables import read
from tests.compare import assert_same_table, values
from tests.llm.corpus import run_reference_sql, table, with_clashing_columns

INVALID_ROWS = [
    (900, None),
    (901, [1, None, 1]),
    (902, [math.nan, 1]),
    (903, [math.inf, 1]),
    (None, [9, 9, 9]),
]


def random_rows(count, dimensions, seed):
    rng = np.random.default_rng(seed)
    vectors = (
        rng.normal(size=(count, dimensions)) * rng.uniform(0.5, 2, size=(count, 1))
    ).astype(np.float32)
    return list(enumerate(vectors.tolist(), -50))


def edge_case_rows():
    """Return embeddings where a third of the rows share one vector and some vectors have fewer dimensions."""
    rows = random_rows(200, 6, seed=15)
    return [
        *rows,
        *((vec_id, rows[0][1]) for vec_id in range(300, 400)),
        (500, [2.0]),
        (2**40, [0.5, -0.25]),
    ]


def brute_force_search(rows, query_ids, k, transform):
    results = []
    for query_id, query in (row for row in rows if row[0] in query_ids):
        scores = [
            (-sum(transform(x) * transform(y) for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
        ]
        top_k = sorted(hit for hit in scores if hit[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def run_search(spark, search, rows, **options):
    embeddings_df = with_clashing_columns(table(spark, "embeddings", rows))
    return sorted(
        values(search(embeddings_df, embeddings_df.filter("vec_id % 4 = 0"), **options))
    )


def test_exact_search_matches_brute_force_across_blocks(spark):
    rows = [*edge_case_rows(), (504, [0.0, 0.0]), (508, []), (512, [1e6, -1e6])]
    expected = brute_force_search(
        rows,
        {vec_id for vec_id, _ in rows if vec_id % 4 == 0},
        10,
        lambda x: math.floor(1024 * x),
    )
    ignored_rows = [*INVALID_ROWS, (904, [3e38]), rows[7], (500, [3.0])]
    assert (
        run_search(spark, exact_top_k, rows + ignored_rows, block_rows=32) == expected
    )


def test_sorted_list_scan_terminates_early_with_exact_top_k():
    rng = np.random.default_rng(16)
    vectors = np.floor(
        1000 * rng.pareto(3, size=(20_000, 1)) + rng.integers(50, size=(20_000, 4))
    )
    query_vectors = np.array(
        [[3.0, 1, 2, 5], [0, -1, 0, 0], [1, -1, 1, -1], [0, 0, 0, 0]]
    )
    results = SortedLists(vectors).winners(query_vectors, 10)
    for query, (row_indices, _) in zip(query_vectors, results):
        scores = vectors @ query
        assert (
            row_indices.tolist()
            == np.flatnonzero(scores >= np.sort(scores)[-10]).tolist()
        )
    assert results[0][1] < 200


def test_exact_query_matches_reference_sql(spark, data_dir):
    expected = run_reference_sql(f"{data_dir}/sf0.1", queries.EXACT_NEIGHBOURS_SQL)
    assert_same_table(
        queries.exact_neighbours(spark, f"{data_dir}/sf0.1").toArrow(), expected
    )


@pytest.mark.parametrize("search", [exact_top_k, approximate_neighbours])
def test_search_handles_fewer_than_k_vectors(spark, search):
    assert (
        run_search(spark, search, []) == run_search(spark, search, [(0, [1.0])]) == []
    )
    actual = run_search(spark, search, [(0, [1.0]), (1, [-1.0]), (2, [-1.0])])
    assert [row[:3] for row in actual] == [(0, 1, 1), (0, 2, 2)]


def test_approximate_search_at_full_recall_matches_brute_force_on_edge_cases(spark):
    rows = edge_case_rows()
    expected = brute_force_search(
        rows, {vec_id for vec_id, _ in rows if vec_id % 4 == 0}, 20, float
    )
    ignored_rows = [*INVALID_ROWS, (504, [0.0, 0.0]), (508, []), rows[7]]
    actual = run_search(
        spark, approximate_neighbours, rows + ignored_rows, recall=1, block_rows=50
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


def test_recall_holds_for_vectors_with_different_norms(spark):
    rows = random_rows(6000, 24, seed=17)
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows])
    scores = matrix[ids % 4 == 0] @ matrix.T - 1e9 * (ids[ids % 4 == 0, None] == ids)
    ground_truth = {
        (query_id, vec_id)
        for query_id, top_k_ids in zip(
            ids[ids % 4 == 0], ids[np.argsort(-scores)[:, :20]]
        )
        for vec_id in top_k_ids
    }
    retrieved = {
        (row[0], row[2]) for row in run_search(spark, approximate_neighbours, rows)
    }
    assert (
        len(retrieved) == len(ground_truth)
        and 0.92 < len(retrieved & ground_truth) / len(ground_truth) < 1
    )


def test_approximate_query_meets_recall_target(spark, data_dir):
    embeddings_df = read(spark, f"{data_dir}/sf0.1", "embeddings")
    result_df = queries.approximate_neighbours(spark, f"{data_dir}/sf0.1")
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert measure_recall(result_df, embeddings_df, queries_df) >= 0.92
    assert (
        measure_recall(result_df.filter("rank <= 5"), embeddings_df, queries_df) == 0.25
    )


def test_ascend_selects_longest_prefix_matches_first():
    vectors = np.random.default_rng(18).normal(size=(3000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = PrefixForest(vectors, trees=8, seed=0)
    hashes = forest._hashes(np.column_stack([vectors, np.zeros(3000)]))
    prefix_lengths = np.array(
        [
            HASH_BITS - int(bits).bit_length()
            for bits in (hashes ^ hashes[:, :1]).min(axis=0)
        ]
    )
    for budget in (10, 100, 1000):
        candidates = forest.ascend(forest.descend(vectors[:1])[0], budget)
        assert (
            len(candidates) < 2 * budget
            and prefix_lengths[candidates].min()
            >= np.delete(prefix_lengths, candidates).max()
        )
