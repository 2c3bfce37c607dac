"""Clustering of similar sets from LSH buckets, without enumerating every pair in a bucket.

Each bucket's members are compared with one representative, the hub. This takes n - 1 comparisons and resolves most
buckets. However, two members can be similar to each other but not to the hub, so the hub is then removed, and buckets
that still span several connected components get new hubs. These are compared only with members of other components
that exact similarity bounds can't prune. The resulting components match those of an all-pairs comparison within every
bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailyard.llm.union_find import find_roots, merge_components
from hailyard.plans.hot_keys import HotKeys, with_group_size
from hailyard.plans.lookup import lookup_join, filter_by_bitmap
from hailyard.plans.scratch import materialize

HUB_GROWTH = 64
MAX_HUBS = 4096
MEMBERS_PER_BLOCK = 1024

# Sizes in 64-bit words of a set's parity bitmap and of the XOR-folded copy that is checked first.
FINE_WORDS = 32
COARSE_WORDS = 8

# More candidate edges per member than this means the sets are too large for the bitmap filter to be selective.
USUAL_EDGES = 4

Shingles = Callable[[Column], Column]


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows whose key is in the single column of `keys`, prefiltering to avoid shuffling wide rows needlessly.

    Neither side of the exact semi join is aggregated, so Spark can split a hot key's skewed partition.
    """
    return filter_by_bitmap(rows, keys).join(keys, keys.columns, "left_semi")


def find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return `bucket, item, pull` for buckets with multiple members, given one `item, buckets` row per item.

    `pull` is the total size of the item's shared buckets. It is highest for the original text that the others were
    copied from, which makes that item the best hub.
    """
    members = signatures.select(F.explode("buckets").alias("bucket"), "item")
    with_sizes = with_group_size(
        members, "members", HotKeys.among(members.select("bucket")), spread_by="item"
    )
    hub_score = F.sum("members").over(Window.partitionBy("item"))
    return materialize(
        with_sizes.filter(F.col("members") > 1).select(
            "bucket", "item", hub_score.alias("pull")
        )
    )


def find_similar_groups(buckets: DataFrame, sets: "Sets") -> DataFrame:
    """Return the connected components of similar items as `item, root`, omitting roots and singletons.

    `buckets` comes from `find_shared_buckets`, and `sets` must contain all of its items. Two items are linked if they
    share a bucket and have similar sets.
    """
    hubs = buckets.groupBy("bucket").agg(
        F.max(F.struct("pull", "item"))["item"].alias("hub")
    )
    with_hubs = lookup_join(
        buckets.drop("pull"), hubs, "bucket", "inner", spread_by="item"
    )
    hub_edges = materialize(with_hubs.filter(F.col("item") != F.col("hub")))
    roots = find_roots(sets.confirmed(hub_edges.select("item", "hub")))

    members, max_outsiders = _find_unresolved_buckets(hub_edges, roots)
    if not max_outsiders:
        return roots
    sets = sets.only(members)
    for iteration in count(1):
        hubs_per_bucket = min(HUB_GROWTH**iteration, MAX_HUBS)
        uniform_hash = (
            F.shiftrightunsigned(F.xxhash64("item", F.lit(iteration)), 32) / 2**32
        )
        is_hub = F.col("is_outsider") & (
            uniform_hash * F.col("outsiders") < hubs_per_bucket
        )
        if max_outsiders > MAX_HUBS:
            members, max_outsiders = _find_unresolved_buckets(
                sets.without_loners(members, MAX_HUBS), roots
            )
        edges = sets.possible_edges(members, is_hub)
        if edge_count := edges.count():
            if edge_count > USUAL_EDGES * members.count():
                members, max_outsiders = _find_unresolved_buckets(
                    sets.without_loners(members, USUAL_EDGES), roots
                )
                edges = sets.possible_edges(members, is_hub)
            roots = merge_components(
                roots, sets.confirmed(edges).select("root", "hub_root")
            )
        if max_outsiders <= hubs_per_bucket:
            return roots
        members, max_outsiders = _find_unresolved_buckets(
            members.filter(~is_hub), roots
        )


def _find_unresolved_buckets(
    members: DataFrame, roots: DataFrame
) -> tuple[DataFrame, int]:
    """Return the members of buckets that span multiple components, and the maximum `outsiders` count.

    Outsiders are members outside a bucket's largest component. The bucket is resolved once each has been a hub.
    """
    with_roots = (
        members.select("bucket", "item")
        .join(roots, "item", "left")
        .withColumn("root", F.coalesce("root", "item"))
    )
    unresolved = (
        with_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root")).alias("largest"),
            F.sum("count").alias("members"),
        )
        .withColumn("outsiders", F.col("members") - F.col("largest.count"))
        .filter(F.col("outsiders") > 0)
    )
    pending = lookup_join(
        with_roots, unresolved, "bucket", "inner", spread_by="item", keys_of=members
    )
    pending = materialize(
        pending.withColumn("is_outsider", F.col("root") != F.col("largest.root")).drop(
            "largest"
        )
    )
    return pending, pending.agg(F.max("outsiders")).first()[0] or 0


@dataclass(frozen=True)
class Sets:
    """Per-item shingle sets, with exact similarity checks and cheaper filters that prune dissimilar pairs.

    `contents` has columns `item, content`, and `shingles(content)` returns an array of 64-bit hashes. Two sets are
    similar if their Jaccard similarity, as a percentage, is at least `percent`.
    """

    contents: DataFrame
    shingles: Shingles
    percent: int

    def _is_similar(self, intersection_size: Column, union_size: Column) -> Column:
        return 100 * intersection_size.cast("bigint") >= self.percent * union_size.cast(
            "bigint"
        )

    def _each_shingle(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "shingle", F.explode(F.array_distinct(self.shingles(F.col("content"))))
        ).drop("content")

    def only(self, members: DataFrame) -> "Sets":
        return replace(
            self, contents=materialize(self.contents.join(members, "item", "left_semi"))
        )

    def confirmed(self, edges: DataFrame) -> DataFrame:
        """Return the distinct edges whose `item` and `hub` pass the exact Jaccard similarity check."""
        pairs = edges.distinct().join(self.contents, "item")
        pairs = lookup_join(
            pairs,
            self.contents.toDF("hub", "hub_content"),
            "hub",
            "inner",
            spread_by="item",
            keys_of=edges,
        )

        # Materialize before filtering, since a pushed-down predicate would rebuild the sets for every reference.
        compared = materialize(
            self._with_verdict(pairs).select(*edges.columns, "is_link")
        )
        return compared.filter("is_link").drop("is_link")

    def _with_verdict(self, pairs: DataFrame) -> DataFrame:
        """Add `is_link`, which is true for pairs that meet the similarity threshold.

        Counting duplicate shingles gives an upper bound on the intersection, so most pairs skip the exact computation.
        """
        sets = {
            "own": self.shingles(F.col("content")),
            "other": self.shingles(F.col("hub_content")),
        }
        pairs = pairs.withColumns(sets).withColumn(
            "union", F.size(F.array_union(*sets))
        )
        union_size = F.col("union")
        may_link = self._is_similar(
            F.size("own") + F.size("other") - union_size, union_size
        )
        return pairs.withColumn(
            "is_link",
            may_link & self._is_similar(F.size(F.array_intersect(*sets)), union_size),
        )

    def _fine_parities(self) -> DataFrame:
        """Return `item, size, fine`, where `fine` is a parity bitmap in which each distinct shingle toggles one bit."""
        word_index = (
            F.pmod(F.shiftright("shingle", 6), FINE_WORDS).cast("int").alias("word")
        )
        return (
            self._each_shingle(self.contents.repartition("item"))
            .groupBy("item", word_index)
            .agg(
                F.count("*").alias("size"),
                F.expr("bit_xor(shiftleft(1L, int(shingle & 63)))").alias("bits"),
            )
            .groupBy("item")
            .agg(
                F.sum("size").alias("size"),
                F.expr("map_from_entries(collect_list((word, bits)))").alias("bits"),
            )
            .selectExpr(
                "item",
                "size",
                f"transform(sequence(0, {FINE_WORDS - 1}), at -> zeroifnull(bits[at])) AS fine",
            )
        )

    @cached_property
    def _parities(self) -> DataFrame:
        xor_fold = " ^ ".join(
            f"fine[at + {start}]" for start in range(0, FINE_WORDS, COARSE_WORDS)
        )
        coarse = F.expr(f"transform(sequence(0, {COARSE_WORDS - 1}), at -> {xor_fold})")
        return materialize(self._fine_parities().withColumn("coarse", coarse))

    def _may_be_similar(self, bitmap: str, num_words: int) -> Column:
        """Build the bitmap filter predicate (Sandes, Teodoro and Melo 2017).

        The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference.
        """
        distance = F.expr(
            " + ".join(
                f"bit_count({bitmap}[{i}] ^ hub_{bitmap}[{i}])"
                for i in range(num_words)
            )
        )
        return (100 + self.percent) * distance <= (100 - self.percent) * (
            F.col("size") + F.col("hub_size")
        )

    def possible_edges(self, members: DataFrame, is_hub: Column) -> DataFrame:
        """Return `item, root, hub, hub_root` for each hub and the other components' members that may be similar to it.

        Items that share several buckets are paired only in the first.
        """
        preceding = (
            Window.partitionBy("item")
            .orderBy("bucket")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        members = members.join(self._parities, "item").withColumn(
            "earlier", F.collect_list("bucket").over(preceding)
        )
        members = materialize(members.withColumn("is_hub", is_hub))
        num_blocks = F.ceil(F.col("members") / MEMBERS_PER_BLOCK)
        hub_columns = [
            F.col(name).alias(f"hub_{name}")
            for name in ("root", "size", "coarse", "fine", "earlier")
        ]
        hubs = members.filter("is_hub").select(
            "bucket",
            F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
            F.col("item").alias("hub"),
            *hub_columns,
        )
        return materialize(
            members.withColumn("block", F.pmod("item", num_blocks))
            .join(hubs, ["bucket", "block"])
            .filter(
                (F.col("root") != F.col("hub_root"))
                & (~F.col("is_hub") | (F.col("hub") < F.col("item")))
            )
            .filter(
                self._may_be_similar("coarse", COARSE_WORDS)
                & self._may_be_similar("fine", FINE_WORDS)
            )
            .filter(
                ~F.exists(
                    "earlier", lambda bucket: F.array_contains("hub_earlier", bucket)
                )
            )
            .select("item", "root", "hub", "hub_root")
        )

    def without_loners(self, members: DataFrame, max_outsiders: int) -> DataFrame:
        """Prune items that can't form a new link from buckets with more than `max_outsiders` outsiders.

        Such buckets arise, for example, when many different texts quote one passage. The intersection of a newly
        linked pair contains only shingles that occur in multiple components of these buckets, so an item with too few
        of those shingles is dropped without any pairwise comparison.
        """
        is_oversized = F.col("outsiders") > max_outsiders
        candidates = (
            members.filter(is_oversized)
            .select("item", "root")
            .distinct()
            .join(self.contents, "item")
        )
        item_shingles = materialize(self._each_shingle(candidates))
        shingle_flags = item_shingles.groupBy("shingle").agg(
            (F.min("root") != F.max("root")).alias("is_shared")
        )
        item_flags = (
            lookup_join(
                item_shingles.drop("root"),
                shingle_flags,
                "shingle",
                "inner",
                spread_by="item",
            )
            .groupBy("item")
            .agg(
                self._is_similar(F.count_if("is_shared"), F.count("*")).alias(
                    "may_link"
                )
            )
        )
        return materialize(
            members.join(item_flags, "item", "left").filter(
                ~is_oversized | F.col("may_link")
            )
        )
