"""Near-duplicate document detection using one-permutation MinHash over word shingles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hailyard.llm.linking import (
    Sets,
    find_shared_buckets,
    find_similar_groups,
    filter_by_keys,
)
from hailyard.llm.tables import id_sort_key, row_key
from hailyard.llm.union_find import with_first_of_group
from hailyard.plans.ordered import first_per_key, deduplicate_feed
from hailyard.plans.scratch import materialize


class OnePermutationHasher:
    """Converts text to a set of shingle hashes, and that set to one LSH bucket per band.

    Each shingle is hashed once. The hash range is split into `bands * rows` bins, and the signature is the minimum
    hash in each. An empty bin copies the first non-empty bin in its own random probe order, which is the same for all
    texts (optimal densification, Shrivastava 2017). Two texts with similarity s share a bucket with probability
    1 - (1 - s^rows)^bands, which is 99.994% at s = 0.75 with the defaults.
    """

    def __init__(
        self, shingle_words: int = 5, bands: int = 36, rows: int = 5, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        num_bins = bands * rows
        self.word_factors = rng.integers(2**64, size=shingle_words, dtype=np.uint64) | 1
        self.row_factors = rng.integers(2**64, size=(bands, rows), dtype=np.uint64) | 1
        self.bin_starts = np.array(
            [2**64 * i // num_bins for i in range(num_bins)], np.uint64
        )
        self.lenders = np.array([rng.permutation(num_bins) for _ in range(num_bins)])

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the sorted, distinct shingle hashes. Text is bytes, so lowercasing and splitting are ASCII-only."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        hashes = np.correlate(word_hashes, self.word_factors[: len(word_hashes)])
        hashes ^= hashes >> 32
        hashes *= self.word_factors[0]
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature, one hash per bin. `shingles` must not be empty."""
        min_indices = np.searchsorted(shingles, self.bin_starts)
        is_filled = min_indices < np.append(min_indices[1:], len(shingles))
        probe_order = self.lenders[~is_filled]
        min_indices[~is_filled] = min_indices[
            probe_order[
                np.arange(len(probe_order)), is_filled[probe_order].argmax(axis=1)
            ]
        ]
        return shingles[min_indices]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        if not len(shingles):
            return shingles
        return (
            self.signature(shingles).reshape(self.row_factors.shape) * self.row_factors
        ).sum(axis=1)

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return the hash, size and LSH buckets of each text's shingle set."""
        set_hashes, sizes, buckets = [], [], []
        for text in texts:
            shingles = self.shingles(text.as_py())
            set_hashes.append(xxh3_64_intdigest(shingles) - 2**63)
            sizes.append(len(shingles))
            buckets.append(self.buckets(shingles).view(np.int64))
        columns = (
            pa.array(set_hashes, pa.int64()),
            pa.array(sizes, pa.int64()),
            pa.array(buckets, pa.list_(pa.int64())),
        )
        return pa.StructArray.from_arrays(columns, ["item", "n_shingles", "buckets"])

    def sets(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self.shingles(text.as_py()).view(np.int64) for text in texts],
            pa.list_(pa.int64()),
        )


def near_duplicate_groups(
    documents: DataFrame,
    threshold_percent: int = 75,
    hasher: OnePermutationHasher | None = None,
) -> DataFrame:
    """Group near duplicates, returning `doc_id, n_shingles, component_id, kept` for each row of `documents`.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its distinct five-word
    shingles, or by a single shingle if it has fewer words. Documents are linked if their full shingle sets have a
    Jaccard similarity of at least `threshold_percent`. `component_id` is the smallest id in the connected component,
    and that document is marked `kept`.

    Null or blank text has no shingles and matches nothing. Text is never truncated. Duplicate rows get identical
    results, and rows that share only an id are separate documents. A row with a null id can connect other rows, but
    is kept only if every id in its group is null. Other columns are ignored.
    """
    return _group_documents(
        documents, threshold_percent, hasher or OnePermutationHasher()
    ).select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold_percent: int = 75,
    hasher: OnePermutationHasher | None = None,
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group: the one with the smallest id, with all its columns."""
    grouped = _group_documents(
        documents, threshold_percent, hasher or OnePermutationHasher()
    )
    canonical_keys = grouped.filter(F.col("place") == F.col("first")).select("row_key")
    keyed = documents.select(
        row_key().alias("row_key"), F.struct("*").alias("document")
    )
    return (
        deduplicate_feed(keyed, "row_key")
        .join(canonical_keys.distinct(), "row_key")
        .select("document.*")
    )


def _group_documents(
    documents: DataFrame, threshold_percent: int, hasher: OnePermutationHasher
) -> DataFrame:
    """Group similar documents. Identical shingle sets are deduplicated first, so copies add no comparison cost."""

    @F.arrow_udf("item bigint, n_shingles bigint, buckets array<bigint>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        return hasher.sketches(texts)

    @F.arrow_udf("array<bigint>")
    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        return hasher.sets(texts)

    texts = documents.select(
        "doc_id", row_key().alias("row_key"), F.col("text").cast("binary").alias("text")
    )
    sketches = materialize(
        texts.withColumn("sketch", compute_sketches("text")).select(
            "doc_id", "row_key", "sketch.*"
        )
    )
    has_words = F.col("n_shingles") > 0
    non_empty_sketches = sketches.filter(has_words).select("item", "row_key", "buckets")
    unique_sketches = materialize(first_per_key(non_empty_sketches, "item", "row_key"))
    buckets = find_shared_buckets(unique_sketches)

    candidate_keys = materialize(
        unique_sketches.join(buckets, "item", "left_semi").select("row_key")
    )
    candidates = deduplicate_feed(
        filter_by_keys(texts, candidate_keys), "row_key"
    ).join(unique_sketches, "row_key")
    shingle_sets = materialize(
        candidates.select("item", compute_shingle_sets("text").alias("content"))
    )
    roots = find_similar_groups(
        buckets, Sets(shingle_sets, lambda content: content, threshold_percent)
    )

    item_key = (
        F.when(has_words, F.col("item")).otherwise(F.col("row_key")).alias("item")
    )
    return with_first_of_group(
        sketches.select("doc_id", "row_key", "n_shingles", item_key),
        roots,
        id_sort_key(),
    )
