"""Approximate nearest neighbour search by inner product, using an LSH Forest (Bawa, Condie and Ganesan 2005)."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.llm.blocks import filter_finite_vectors, search_in_blocks

HASH_BITS = 32
QUERY_BATCH_SIZE = 256

# Maximum number of queries per task that are also run by brute force, to calibrate the search budget.
NUM_PROBE_QUERIES = 64
BUDGET_GROWTH = 1.2


class PrefixForest:
    """An LSH Forest index in which each tree stores the rows sorted by a random-hyperplane hash.

    An extra dimension gives all vectors the same norm, so that a smaller angle means a larger inner product.
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        squared_norms = (vectors**2).sum(axis=1)
        self.planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1] + 1, HASH_BITS)
        )
        hashes = self._hashes(
            np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
        )
        self.rows = np.argsort(hashes, axis=1)
        self.hashes = np.take_along_axis(hashes, self.rows, axis=1)

    def _hashes(self, vectors: np.ndarray) -> np.ndarray:
        hashes = [
            np.packbits(vectors @ planes > 0, axis=1).view(">u4")[:, 0]
            for planes in self.planes
        ]
        return np.array(hashes, np.int64)

    def descend(self, queries: np.ndarray) -> np.ndarray:
        """Return the row range matching each query hash prefix, indexed by (query, start/end, prefix level, tree).

        The longest prefix comes first. Ranges are empty for prefixes longer than a tree's longest match.
        """
        range_widths = 2 ** np.arange(HASH_BITS + 1)
        ranges = []
        for tree_hashes, query_hashes in zip(
            self.hashes,
            self._hashes(np.column_stack([queries, np.zeros(len(queries))])),
        ):
            prefixes = query_hashes[:, None] & -range_widths
            ranges.append(
                np.searchsorted(
                    tree_hashes, np.stack([prefixes, prefixes + range_widths], axis=1)
                )
            )
        return np.stack(ranges, axis=-1)

    def ascend(self, ranges: np.ndarray, budget: float) -> np.ndarray:
        """Collect a query's candidates, shortening its prefixes in all trees together until `budget` entries match."""
        trees, num_rows = self.rows.shape
        starts, ends = ranges
        new_entry_counts = np.diff(ends - starts, axis=0, prepend=0)
        level, last_tree = divmod(
            min(
                np.searchsorted(new_entry_counts.cumsum(), budget),
                new_entry_counts.size - 1,
            ),
            trees,
        )
        tree_ids = np.arange(trees)
        levels = np.maximum(level - (tree_ids > last_tree), 0)
        lengths = ends[levels, tree_ids] - starts[levels, tree_ids]
        entries = np.repeat(
            tree_ids * num_rows + ends[levels, tree_ids] - lengths.cumsum(), lengths
        ) + np.arange(lengths.sum())
        is_candidate = np.zeros(num_rows, bool)
        is_candidate[self.rows.take(entries)] = True
        return np.flatnonzero(is_candidate)

    def candidates(
        self, ranges: np.ndarray, budget: float, min_candidates: int
    ) -> np.ndarray:
        """Return candidate rows, doubling `budget` until at least `min_candidates` distinct rows are found."""
        while len(rows := self.ascend(ranges, budget)) < min_candidates:
            budget *= 2
        return rows


def _top_k(
    vectors: np.ndarray, candidates: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top k candidates and scores, including ties. Sums run left to right so equal vectors tie exactly."""
    approx_scores = vectors.take(candidates, axis=0) @ query
    top_rows = candidates[
        approx_scores
        >= np.partition(approx_scores, -k)[-k] - 1e-9 * np.abs(approx_scores).max()
    ]
    return top_rows, (vectors[top_rows] * query).cumsum(axis=1)[:, -1]


def _calibrate_search_budget(
    forest: PrefixForest, vectors: np.ndarray, probes: np.ndarray, k: int, recall: float
) -> float:
    """Grow the search budget, measured in index entries, until the probe queries reach the target `recall`."""
    ground_truth = np.argpartition(probes @ vectors.T, -k, axis=1)[:, -k:]
    probe_ranges = forest.descend(probes)
    budget = float(k)
    while (
        np.mean(
            [
                np.isin(expected, forest.ascend(ranges, budget))
                for expected, ranges in zip(ground_truth, probe_ranges)
            ]
        )
        < recall
    ):
        budget *= BUDGET_GROWTH
    return budget


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return filter_finite_vectors(df).filter(
        F.exists("embedding", lambda component: component != 0)
    )


def approximate_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    trees: int = 128,
    block_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return `query_id, rank, vec_id, score` for each query's approximate top k by inner product, excluding its own id.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. All vectors are indexed, in shards of about
    `block_rows` rows. Each task calibrates the number of candidates needed to reach `recall` on at most
    `NUM_PROBE_QUERIES` distinct queries, so search is cheap on clustered data and still accurate on scattered data.
    Scores are exact, in double precision. Ties go to the smaller id, and a query returns fewer than k rows only if
    fewer than k eligible vectors exist.

    Rows are excluded if the id or vector is null, the vector is empty or zero, or a component is null or non-finite.
    Duplicate ids resolve to the vector that sorts first. Short vectors are zero-padded. If either input is empty, the
    result is empty.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")

    def search(
        shard: np.ndarray, query_block: np.ndarray, num_neighbours: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        num_neighbours = min(num_neighbours, len(shard))
        forest = PrefixForest(shard, trees, seed)
        probes = np.random.default_rng(seed).permutation(
            np.unique(query_block, axis=0)
        )[:NUM_PROBE_QUERIES]
        budget = _calibrate_search_budget(forest, shard, probes, num_neighbours, recall)
        for start in range(0, len(query_block), QUERY_BATCH_SIZE):
            batch = query_block[start : start + QUERY_BATCH_SIZE]
            for query, ranges in zip(batch, forest.descend(batch)):
                yield _top_k(
                    shard,
                    forest.candidates(ranges, budget, num_neighbours),
                    query,
                    num_neighbours,
                )

    return search_in_blocks(
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries),
        k,
        search,
        "double",
        block_rows,
    )


def measure_recall(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    block_rows: int = 16_384,
) -> float:
    """Return the recall@k of `results` against a brute-force search, or 1 if there are no true neighbours."""

    def search(
        shard: np.ndarray, query_block: np.ndarray, num_neighbours: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            _top_k(shard, np.arange(len(shard)), query, min(num_neighbours, len(shard)))
            for query in query_block
        )

    ground_truth = search_in_blocks(
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries),
        k,
        search,
        "double",
        block_rows,
    )
    joined = ground_truth.join(
        results.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    num_hits, num_expected = joined.agg(F.count("hit"), F.count("*")).first()
    return num_hits / num_expected if num_expected else 1.0
