"""Corpus-wide removal of exact and near-duplicate lines.

The default hasher uses only DataFrame functions. `lines_arrow` provides a faster one that requires Python workers.
"""

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.llm.linking import (
    Sets,
    find_shared_buckets,
    find_similar_groups,
    filter_by_keys,
)
from hailyard.llm.tables import id_sort_key, row_key, unpack_with_text
from hailyard.llm.union_find import with_first_of_group
from hailyard.plans.ordered import deduplicate_feed
from hailyard.plans.scratch import materialize

# Lines are sliced as UTF-16 for constant-time character indexing. A surrogate pair, such as an emoji, counts as two.
ENCODING = "UTF-16BE"
CHARACTER_BYTES = 2

# Batching several shingles per row avoids most of the aggregation's hash table lookups.
SHINGLES_PER_ROW = 16


@dataclass(frozen=True)
class LineHasher:
    """MinHash LSH over the character shingles of a line. A line shorter than a shingle is treated as one shingle.

    Two lines with Jaccard similarity s share a bucket with probability 1 - (1 - s^rows)^bands. With the defaults, this
    is 99.7% at 0.8 and 99.997% at 0.9.
    """

    shingle_chars: int = 8
    bands: int = 8
    rows: int = 3
    seed: int = 0

    def _last_start(self, encoded: Column) -> Column:
        return F.greatest(
            F.lit(1), F.length(encoded) - CHARACTER_BYTES * self.shingle_chars + 1
        )

    def _shingle(self, encoded: Column, start: Column) -> Column:
        return F.substring(encoded, start, CHARACTER_BYTES * self.shingle_chars)

    def shingles(self, line: Column) -> Column:
        """Return an array with the 64-bit hash of every shingle."""

        def hash_shingles(encoded: Column) -> Column:
            starts = F.sequence(
                F.lit(1), self._last_start(encoded), F.lit(CHARACTER_BYTES)
            )
            return F.transform(
                starts, lambda start: F.xxhash64(self._shingle(encoded, start))
            )

        return F.transform(F.array(F.encode(line, ENCODING)), hash_shingles)[0]

    def sets(self, contents: DataFrame, threshold_pct: int) -> Sets:
        return Sets(contents, self.shingles, threshold_pct)

    def signed(self, lines: DataFrame) -> DataFrame:
        """Compute LSH buckets for `item, line` rows, returning one `item, copies, buckets` row per distinct line.

        Each permutation is approximated by XOR with a random mask. Permutations of the same base hash favour the same
        shingles in short lines, so each row of a band uses a separate hash.
        """
        encoded = F.col("characters")
        start = F.col("start")
        last_start = F.col("last")
        hashes = {
            f"hash_{offset}": F.hash(
                self._shingle(
                    encoded, F.least(start + CHARACTER_BYTES * offset, last_start)
                )
            )
            for offset in range(SHINGLES_PER_ROW)
        }
        row_hashes = {
            f"{name}_{row}": F.expr(f"hash({name} ^ {row})")
            for name in hashes
            for row in range(self.rows)
        }
        masks = random.Random(self.seed).sample(
            range(-(2**31) + 1, 2**31), self.bands * self.rows
        )
        minhashes = [
            F.expr(
                f"min(least({', '.join(f'{name}_{i % self.rows} ^ {mask}' for name in hashes)})) least_{i}"
            )
            for i, mask in enumerate(masks)
        ]
        buckets = [
            F.xxhash64(
                F.lit(band),
                *(f"least_{band * self.rows + row}" for row in range(self.rows)),
            )
            for band in range(self.bands)
        ]
        return (
            lines.select("item", F.encode("line", ENCODING).alias("characters"))
            .withColumn("last", self._last_start(encoded))
            .withColumn(
                "start",
                F.explode(
                    F.sequence(
                        F.lit(1), last_start, F.lit(CHARACTER_BYTES * SHINGLES_PER_ROW)
                    )
                ),
            )
            .withColumns(hashes)
            .withColumns(row_hashes)
            .groupBy("item")
            .agg(F.count_if(start == 1).alias("copies"), *minhashes)
            .select("item", "copies", F.array(*buckets).alias("buckets"))
        )


def find_repeated_lines(
    documents: DataFrame, threshold_pct: int = 80, hasher: LineHasher = LineHasher()
) -> DataFrame:
    """Return `doc_id, row_key, line_no, kept_doc_id, kept_line_no` for each line that `drop_repeated_lines` removes.

    Line numbers are zero-based.
    """
    lines = (
        documents.select("doc_id", row_key().alias("row_key"), "text")
        .select(
            "doc_id",
            "row_key",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .filter((F.col("line") >= "!") | F.col("line").rlike(r"\S"))
        .withColumn("item", F.xxhash64("line"))
    )
    signatures = materialize(hasher.signed(lines))
    buckets = find_shared_buckets(signatures)

    candidates = (
        signatures.filter(F.col("copies") > 1)
        .select("item")
        .union(buckets.select("item"))
    )
    occurrences = materialize(filter_by_keys(lines, candidates))
    distinct_lines = deduplicate_feed(
        occurrences.select("item", F.col("line").alias("content")), "item"
    )
    contents = materialize(
        distinct_lines.join(buckets.select("item").distinct(), "item")
    )
    roots = find_similar_groups(buckets, hasher.sets(contents, threshold_pct))

    grouped = with_first_of_group(
        occurrences.drop("line"), roots, id_sort_key("line_no")
    )
    return grouped.filter(F.col("place") != F.col("first")).select(
        "doc_id",
        "row_key",
        "line_no",
        F.col("first.doc_id").alias("kept_doc_id"),
        F.col("first.line_no").alias("kept_line_no"),
    )


def drop_repeated_lines(
    documents: DataFrame, threshold_pct: int = 80, hasher: LineHasher = LineHasher()
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first line of each group of similar lines.

    Lines are linked if their character shingle sets have a Jaccard similarity of at least `threshold_pct` percent.
    Each connected component keeps the earliest line of its lowest `doc_id`, with null ids sorted last. All rows are
    preserved, so a document with every line removed has an empty text.

    Blank lines are kept, null and empty texts are unchanged, and long lines are never truncated. Rows with the same id
    and text are treated as one document and get the same result. `n_chars` is updated, and other columns pass through
    unchanged.
    """
    removals = (
        find_repeated_lines(documents, threshold_pct, hasher)
        .groupBy("row_key")
        .agg(F.collect_set("line_no").alias("gone"))
    )
    joined = (
        documents.select(row_key().alias("row_key"), F.struct("*").alias("document"))
        .join(materialize(removals), "row_key", "left")
        .withColumn(
            "lines", F.when(F.isnotnull("gone"), F.split("document.text", "\n"))
        )
    )
    kept_line_nos = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    deduped_text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return unpack_with_text(
        joined,
        "document",
        F.when(F.isnull("gone"), F.col("document.text")).otherwise(deduped_text),
    )
