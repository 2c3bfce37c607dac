"""Exact top-k search using the No Random Access (NRA) algorithm (Fagin, Lotem and Naor 2001)."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.llm.blocks import filter_finite_vectors, search_in_blocks

INITIAL_DEPTH = 64
QUERY_BATCH_SIZE = 128

# The inner product of two vectors fits in a long if both squared norms are below this limit.
MAX_SQUARED_LENGTH = 2.0**62

# Bounds are summed as doubles and widened by this fraction of their range to allow for rounding error.
ROUNDING_TOLERANCE = 1e-11


class SortedLists:
    """An index with one sorted list of all rows per dimension and direction, scanned sequentially, best value first.

    A query scans the descending list where its component is positive and the ascending list where it is negative.
    """

    def __init__(self, vectors: np.ndarray):
        signed = np.hstack([vectors, -vectors])
        self.rows = np.argsort(-signed, axis=0)
        self.values = np.take_along_axis(signed, self.rows, axis=0)

    def winners(self, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, int]]:
        """Return each query's top-k row indices, including ties with the k-th score, and the scan depth reached.

        If a row has not yet been seen in a list, its value lies between the list's minimum and the last value read.
        This gives lower and upper bounds on its score. A query stops once no row outside the k highest lower bounds
        can reach the k-th of those bounds.
        """
        num_rows, num_lists = self.values.shape
        k = min(k, num_rows)
        weights = np.maximum(np.hstack([queries, -queries]), 0)
        tolerance = (
            ROUNDING_TOLERANCE * weights @ np.abs(self.values[[0, -1]]).sum(axis=0)
        )
        min_values = np.tile(self.values[-1], (num_rows, 1))
        unseen_mask = np.ones((num_rows, num_lists))
        results = {}
        active_queries = np.arange(len(queries))
        depth = 0
        while len(active_queries):
            scan_range = slice(
                depth, depth := min(num_rows, max(INITIAL_DEPTH, 2 * depth))
            )
            np.put_along_axis(
                min_values, self.rows[scan_range], self.values[scan_range], axis=0
            )
            np.put_along_axis(unseen_mask, self.rows[scan_range], 0, axis=0)
            lower_bounds = weights[active_queries] @ min_values.T
            upper_bounds = (
                lower_bounds
                + weights[active_queries]
                * (self.values[depth - 1] - self.values[-1])
                @ unseen_mask.T
            )
            is_candidate = (
                upper_bounds
                >= (
                    np.partition(lower_bounds, -k, axis=1)[:, -k]
                    - tolerance[active_queries]
                )[:, None]
            )
            is_done = (is_candidate.sum(axis=1) == k) | (depth == num_rows)
            for query_index, row_mask in zip(
                active_queries[is_done], is_candidate[is_done]
            ):
                results[query_index] = np.flatnonzero(row_mask), depth
            active_queries = active_queries[~is_done]
        return [results[query_index] for query_index in range(len(queries))]


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return `query_id, rank, vec_id, score` for each query's top k vectors by inner product, excluding its own id.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Components are quantized to floor(scale * x),
    so scores are integers and reproducible across machines. Ties go to the smaller id, and a query returns fewer than
    k rows only if there are too few candidates. Each task holds about `block_rows` vectors and as many queries.

    Rows are dropped if their id or vector is null, a component is null or non-finite, or the scaled norm exceeds 2^31,
    which would overflow a score. Rows are deduplicated by id, keeping the vector that sorts first. Short and empty
    vectors are zero-padded. If either input is empty, the result is empty.
    """

    def filter_valid_vectors(df: DataFrame) -> DataFrame:
        squares = F.transform(
            "embedding", lambda x: F.pow(F.abs(x.cast("double")) * scale + 1, 2)
        )
        return filter_finite_vectors(df).filter(
            F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x)
            < MAX_SQUARED_LENGTH
        )

    def search(
        shard: np.ndarray, block: np.ndarray, num_results: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        shard = np.floor(scale * shard)
        block = np.floor(scale * block)
        sorted_lists = SortedLists(shard)
        for start in range(0, len(block), QUERY_BATCH_SIZE):
            query_batch = block[start : start + QUERY_BATCH_SIZE]
            for query, (row_indices, _) in zip(
                query_batch, sorted_lists.winners(query_batch, num_results)
            ):
                yield row_indices, shard[row_indices].astype(np.int64) @ query.astype(
                    np.int64
                )

    return search_in_blocks(
        filter_valid_vectors(vectors),
        filter_valid_vectors(queries),
        k,
        search,
        "bigint",
        block_rows,
    )
