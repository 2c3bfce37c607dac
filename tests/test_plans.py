"""Test the skew-safe plans against the plain window, join, sort or loop that each one replaces."""

from decimal import Decimal
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hailyard.plans.chains import resolve_chains
from hailyard.plans.hot_keys import HotKeys, with_group_size
from hailyard.plans.lookup import lookup_join, prefilter_by_keys
from hailyard.plans.ordered import (
    preceding_max,
    first_per_key,
    previous_row,
    row_number,
    running_sum,
    with_window_measures,
    explode_following_hours,
)
from hailyard.plans.scratch import CHECKPOINT_SETTING, materialize, scratch_path
from hailyard.plans.selection import get_values_at_ranks
from tests.compare import assert_same_rows, collect_by_key, get_formatted_plan


def skewed_rows(spark, num_rows):
    """Build a skewed DataFrame in which a third of the rows have key 7 and a tenth have a null value."""
    id_col = F.col("id")
    return spark.range(num_rows).select(
        id_col,
        F.when(id_col % 3 == 0, 7)
        .otherwise(F.pmod(F.hash(id_col), 500))
        .cast("long")
        .alias("key"),
        F.when(id_col % 10 > 0, F.hash(id_col, F.lit(1)) % 50).alias("value"),
    )


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def fixed_tasks(configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")


@pytest.mark.parametrize("per", [[], ["key"]])
@pytest.mark.parametrize(
    "size, width", [(0, 8), (1, 8), (5, 8), (3000, 8), (3000, 150)]
)
def test_window_measures_match_native_window(
    spark, configure, no_broadcast, per, size, width
):
    configure("spark.sql.shuffle.partitions", str(width))
    df = skewed_rows(spark, size)
    measures = {
        "n": row_number(),
        "sum": running_sum("value"),
        "top": preceding_max("id"),
        "last": previous_row("value"),
    }
    window = Window.partitionBy(*per).orderBy("value", "id")
    expected_df = df.withColumns(
        {
            "n": F.row_number().over(window).cast("long"),
            "sum": F.coalesce(F.sum("value").over(window), F.lit(0)),
            "top": F.max("id").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            "last": F.lag(F.struct("value")).over(window),
        }
    )
    assert_same_rows(
        with_window_measures(df, ["value", "id"], per, **measures), expected_df
    )


@pytest.mark.parametrize("per", [[], ["key"]])
def test_window_measures_spread_hot_group_across_partitions(
    spark, no_broadcast, fixed_tasks, per
):
    numbered_df = with_window_measures(
        skewed_rows(spark, 60_000), ["id"], per, n=row_number()
    )
    assert largest_partition_share(numbered_df.filter("n > 0")) < 0.1


def test_first_per_key_reduces_hot_key_before_shuffle(spark):
    df = skewed_rows(spark, 900)
    latest_df = first_per_key(df.union(df), "key", F.desc("id"))
    assert collect_by_key(latest_df, "key", "id") == collect_by_key(
        df.groupBy("key").agg(F.max("id").alias("id")), "key", "id"
    )
    assert "Partial" in get_formatted_plan(latest_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("on", [["key"], ["key", "sign"]])
def test_salted_lookup_matches_plain_join(spark, no_broadcast, how, on):
    df = skewed_rows(spark, 6000).withColumn("sign", F.col("value") > 0)
    lookup_df = (
        df.select(on).distinct().filter("key % 4 != 0").withColumn("found", F.hash(*on))
    )
    joined_df = lookup_join(df, lookup_df, on, how, spread_by="id")
    assert "_salt" in get_formatted_plan(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, on, how).select(joined_df.columns))


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_spreads_hot_or_null_key_across_partitions(
    spark, no_broadcast, fixed_tasks, hot_key
):
    df = skewed_rows(spark, 60_000).withColumn(
        "key", F.when(F.col("key") == 7, hot_key).otherwise(F.col("key"))
    )
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), F.lit(True).alias("found")
    )
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 0.3
    assert (
        largest_partition_share(lookup_join(df, lookup_df, "key", spread_by="id")) < 0.1
    )


def test_group_sizes_match_window_count_without_partition_skew(
    spark, no_broadcast, fixed_tasks
):
    df = skewed_rows(spark, 30_000)
    result_df = with_group_size(
        df, "size", HotKeys.among(df.select("key")), spread_by="id"
    )
    assert_same_rows(
        result_df, df.withColumn("size", F.count("*").over(Window.partitionBy("key")))
    )
    assert largest_partition_share(result_df.filter("size > 0")) < 0.1


def test_prefilter_pushes_down_key_range_of_small_batch(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1000")
    df = materialize(spark.range(50_000))
    filtered_df = prefilter_by_keys(df, spark.range(100, 181), "id")
    assert sorted(row.id for row in filtered_df.collect()) == list(range(100, 181))
    assert "GreaterThanOrEqual(id,100), LessThanOrEqual(id,180)" in get_formatted_plan(
        filtered_df
    )
    assert prefilter_by_keys(df, spark.range(0), "id").isEmpty()


def test_prefilter_keeps_all_matches_for_many_sparse_keys(spark, no_broadcast):
    df = spark.range(-3000, 3000).union(
        spark.sql(f"VALUES ({2**63 - 1}), ({-(2**63)}), (NULL)")
    )
    keys_df = df.filter("id % 7 = 0 OR id < -3000")
    filtered_ids = {row.id for row in prefilter_by_keys(df, keys_df, "id").collect()}
    assert (
        filtered_ids >= {row.id for row in keys_df.collect()}
        and len(filtered_ids) < 900
    )


def test_filling_large_gap_is_distributed_across_partitions(spark):
    gap_df = spark.range(1).select(F.col("id").alias("hour_index"))
    hours_df = explode_following_hours(gap_df, F.lit(2_000_000))
    assert largest_partition_share(hours_df) < 0.2 and hours_df.agg(
        F.sum("hours_later")
    ).first()[0] == sum(range(2_000_001))


def test_values_at_ranks_match_full_sort(spark):
    rng = Random(1)
    cents = [
        rng.randrange(-(10**digits), 10**digits)
        for digits in range(1, 19)
        for _ in range(40)
    ]
    amounts = [
        Decimal(value) / 100 for value in [*cents, *[250] * 400, 10**18 - 1, 10**18 - 2]
    ]
    df = spark.createDataFrame(
        [(amount,) for amount in [*amounts, None]], "amount decimal(18,2)"
    )
    ranks = [1, 2, 100, 350, 600, 800, len(amounts) - 1, len(amounts)]
    actual = get_values_at_ranks(
        df, ranks, rising=F.col("amount"), falling=-F.col("amount")
    )
    assert [actual["rising", rank] for rank in ranks] == [
        sorted(amounts)[rank - 1] for rank in ranks
    ]
    assert [-actual["falling", rank] for rank in ranks] == [
        sorted(amounts)[-rank] for rank in ranks
    ]


def test_resolve_chains_matches_iterative_traversal(spark):
    rng = Random(2)
    edges = {source: rng.randrange(330) for source in range(300)}
    edges |= {source: source + 1 for source in range(1000, 1070)}
    edges |= {2000: 2001, 2001: 2000, 2002: 2001, 2003: 2003}

    def traverse_chain(start):
        path = [start]
        while path[-1] in edges:
            if edges[path[-1]] in path:
                return None, None, True
            path.append(edges[path[-1]])
        return path[-1], len(path) - 1, False

    resolved_df = resolve_chains(
        spark.createDataFrame(list(edges.items()), "source long, target long")
    )
    assert collect_by_key(resolved_df, "source", "target", "hops", "in_cycle") == {
        source: traverse_chain(source) for source in edges
    }


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(cluster_session, "step")
