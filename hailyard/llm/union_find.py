"""Distributed union-find over an edge table, for graphs of any size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.plans.lookup import lookup_join
from hailyard.plans.scratch import materialize

POINTERS_PER_FILE = 500_000


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each `item` to its `root`, the minimum id in its connected component. Roots themselves have no row.

    `edges` has two id columns. The forest is a table of parent pointers from an item to a smaller id, where multiple
    parents represent pending unions. Each iteration attaches an item's other parents to its minimum parent (union) and
    points the item at its grandparent (path halving). The table never grows, and a chain of n edges takes about
    log2(n) iterations.
    """
    pointers = edges.select(
        F.greatest(*edges.columns).alias("item"),
        F.least(*edges.columns).alias("parent"),
    )
    pointers = pointers.filter(F.col("item") != F.col("parent"))
    num_pointers = num_changed = pointers.count()
    while num_changed:
        forest = materialize(
            _union_and_halve_paths(pointers).coalesce(
                math.ceil(num_pointers / POINTERS_PER_FILE)
            )
        )
        num_pointers, num_changed = forest.agg(
            F.count("*"), F.count_if("moved")
        ).first()
        pointers = forest.drop("moved")
    return pointers.withColumnRenamed("parent", "root")


def merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Update a `find_roots` result with new edges between its roots, iterating over only the new edges."""
    new_roots = find_roots(edges)
    if new_roots.isEmpty():
        return roots
    joined = lookup_join(
        roots, new_roots.toDF("root", "new_root"), "root", spread_by="item"
    )
    return materialize(
        joined.select("item", F.coalesce("new_root", "root").alias("root")).union(
            new_roots
        )
    )


def _union_and_halve_paths(pointers: DataFrame) -> DataFrame:
    min_parent = pointers.groupBy("item").agg(F.min("parent").alias("least"))
    joined = lookup_join(pointers, min_parent, "item", "inner", spread_by="parent")
    joined = lookup_join(
        joined,
        min_parent.toDF("parent", "grandparent"),
        "parent",
        spread_by="item",
        keys_of=pointers,
    )
    is_union = F.col("parent") != F.col("least")
    return joined.groupBy(
        F.when(is_union, F.col("parent")).otherwise(F.col("item")).alias("item"),
        F.when(is_union, F.col("least"))
        .otherwise(F.coalesce("grandparent", "parent"))
        .alias("parent"),
    ).agg(F.bool_or(is_union | F.isnotnull("grandparent")).alias("moved"))


def with_first_of_group(rows: DataFrame, roots: DataFrame, place: Column) -> DataFrame:
    """Add the sort key `place`, and `first`, its minimum over all rows whose `item` has the same root."""
    with_roots = lookup_join(
        rows.withColumn("place", place), roots, "item", spread_by="place"
    )
    with_roots = materialize(with_roots.withColumn("root", F.coalesce("root", "item")))
    first_per_root = with_roots.groupBy("root").agg(F.min("place").alias("first"))
    return lookup_join(
        with_roots, first_per_root, "root", "inner", spread_by="place"
    ).drop("root")
