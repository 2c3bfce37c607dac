"""Resolution of link chains to their terminal nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.functions.money import coalesce_zero
from hailyard.plans.lookup import lookup_join
from hailyard.plans.scratch import materialize


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve `(source, target)` edges with distinct sources, returning `source, target, hops, in_cycle`.

    `target` is the first id on the path with no outgoing edge, `hops` edges from the source. Both are null if the path
    enters a cycle. Each iteration doubles the distance traversed (pointer jumping), so a chain of n edges takes about
    log2(n) iterations. As long as any unresolved path has a terminal node, each iteration resolves the shortest one,
    so an iteration that resolves none leaves only cycles.
    """
    is_resolved = F.col("closed")
    paths = materialize(
        edges.withColumns({"hops": F.lit(1).cast("long"), "closed": F.lit(False)})
    )
    previous_count = None
    unresolved_count = paths.count()
    while unresolved_count and unresolved_count != previous_count:
        successors = paths.select(
            F.col("source").alias("target"),
            F.struct("target", "hops", "closed").alias("onward"),
        )
        extended = lookup_join(
            paths.filter(~is_resolved), successors, "target", spread_by="source"
        ).select(
            "source",
            F.coalesce("onward.target", "target").alias("target"),
            (F.col("hops") + coalesce_zero("onward.hops")).alias("hops"),
            F.coalesce("onward.closed", F.lit(True)).alias("closed"),
        )
        paths = materialize(paths.filter(is_resolved).unionByName(extended))
        previous_count = unresolved_count
        unresolved_count = paths.filter(~is_resolved).count()
    return paths.select(
        "source",
        F.when(is_resolved, F.col("target")).alias("target"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
        (~is_resolved).alias("in_cycle"),
    )
