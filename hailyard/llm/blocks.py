"""Distributed top-k vector search for when neither the vectors nor the queries fit on one machine.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task indexes one shard,
searches it for one block of queries, and emits only the top k results per query.
"""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailyard.plans.ordered import first_per_key

# Takes vectors, queries and k, and yields candidate row indices and scores per query. Candidates include the top k.
ShardSearch = Callable[
    [np.ndarray, np.ndarray, int], Iterable[tuple[np.ndarray, np.ndarray]]
]


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id, embedding` for rows that have an id and a vector with no null, infinite or NaN components."""
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    return df.where(F.isnotnull("vec_id") & is_finite).select(
        F.col("vec_id").cast("bigint"), "embedding"
    )


def search_in_blocks(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search: ShardSearch,
    score_type: str,
    block_rows: int,
) -> DataFrame:
    """Return `query_id, rank, vec_id, score` for each query's top k, excluding itself. Ties go to the smaller id."""
    num_shards, num_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (vectors, queries)
    )
    score_dtype = {"bigint": np.int64, "double": np.float64}[score_type]

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        return (
            first_per_key(df, "vec_id", "embedding")
            .withColumn(partition_col, _hash_partition_id(num_partitions))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
            .select(
                F.col("vec_id").alias("id"),
                F.col("embedding").alias("vector"),
                "shard",
                "block",
            )
            .groupBy("shard", "block")
        )

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        columns = [[np.empty(0, dtype)] for dtype in (np.int64, np.int64, score_dtype)]
        if shard.num_rows and block.num_rows:
            for hits in _search_shard(
                shard.sort_by("id"), block.sort_by("id"), k, search
            ):
                for column, values in zip(columns, hits):
                    column.append(values)
        return pa.table(
            list(map(np.concatenate, columns)), ["query_id", "vec_id", "score"]
        )

    candidates_df = (
        partition_and_replicate(vectors, "shard", num_shards, "block", num_blocks)
        .cogroup(
            partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        )
        .applyInArrow(
            search_cogroup, f"query_id bigint, vec_id bigint, score {score_type}"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), num_partitions).cast("int")


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, search: ShardSearch
) -> Iterable[tuple[np.ndarray, ...]]:
    """Yield each query's top k, fetching k + 1 to allow for a self-match. Duplicates past k + 1 always lose the tie."""
    matrix = _to_padded_matrix(
        pa.chunked_array(
            shard["vector"].chunks + block["vector"].cast(shard["vector"].type).chunks
        )
    )
    vectors = matrix[: shard.num_rows]
    queries = matrix[shard.num_rows :]
    vector_bytes = pd.Series([vector.tobytes() for vector in vectors])
    is_candidate = (
        vector_bytes.groupby(vector_bytes, sort=False).cumcount().to_numpy() <= k
    )
    ids = shard["id"].to_numpy()[is_candidate]
    for query_id, (row_indices, scores) in zip(
        block["id"].to_numpy(), search(vectors[is_candidate], queries, k + 1)
    ):
        order = np.lexsort((row_indices, -scores))
        top_k = order[ids[row_indices[order]] != query_id][:k]
        yield np.full(len(top_k), query_id), ids[row_indices[top_k]], scores[top_k]


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padding shorter vectors."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
