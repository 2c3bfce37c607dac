from random import Random
from unittest.mock import patch

from pyspark.sql import functions as F

from hailyard.llm import linking, union_find
from hailyard.llm.linking import (
    Sets,
    find_shared_buckets,
    find_similar_groups,
    filter_by_keys,
)
from hailyard.llm.union_find import find_roots
from hailyard.llm.workers import WordCache
from hailyard.plans import lookup
from tests.compare import collect_by_key, values
from tests.llm.corpus import is_similar, brute_force_components, table


def groups_in_one_bucket(spark, sets):
    sets_df = table(
        spark,
        "item bigint, content array<bigint>",
        [(item, sorted(elements)) for item, elements in enumerate(sets)],
    )
    buckets_df = find_shared_buckets(
        sets_df.select("item", F.array(F.lit(7)).alias("buckets"))
    )
    roots = collect_by_key(
        find_similar_groups(buckets_df, Sets(sets_df, lambda content: content, 75)),
        "item",
        "root",
    )
    return [roots.get(item, item) for item in range(len(sets))]


def test_find_roots_converges_quickly_on_chain_and_star_graphs(spark):
    chain = Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (5000, 5000),
        (2000, 1000),
    ]
    with patch.object(
        union_find, "materialize", wraps=union_find.materialize
    ) as materialize_spy:
        roots = collect_by_key(
            find_roots(table(spark, "a bigint, b bigint", edges)), "item", "root"
        )
    assert roots == dict.fromkeys(range(-99, 100), -100) | dict.fromkeys(
        [*range(1001, 1500), 2000], 1000
    )
    assert materialize_spy.call_count <= 16


def test_links_similar_members_that_do_not_match_the_hub(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(linking, "HUB_GROWTH", 5)
    rng = Random(2)
    sets = [set(rng.sample(range(11), rng.randint(5, 9))) for _ in range(18)]
    expected = brute_force_components(
        sets, lambda left, right: is_similar(left, right, 75)
    )
    assert 3 < len(set(expected)) < 16
    assert groups_in_one_bucket(spark, sets) == expected


def test_texts_sharing_only_a_passage_are_pruned_before_candidate_generation(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "MAX_HUBS", 100)
    sets = [{*range(60), *range(100 * item, 100 * item + 40)} for item in range(1, 401)]
    sets[7] = sets[3] | {-1}
    member_counts = []
    original_possible_edges = Sets.possible_edges

    def possible_edges_spy(self, members, is_hub):
        member_counts.append(members.count())
        return original_possible_edges(self, members, is_hub)

    monkeypatch.setattr(Sets, "possible_edges", possible_edges_spy)
    assert groups_in_one_bucket(spark, sets) == [*range(7), 3, *range(8, 400)]
    assert member_counts == [2]


def test_long_texts_sharing_a_passage_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = Random(24)
    shared_passage, *unique_parts = (
        {rng.getrandbits(63) for _ in range(3000)} for _ in range(41)
    )
    sets = [shared_passage | unique_part for unique_part in unique_parts]
    sets[7] = sets[3] | {-1}
    edge_counts = []
    original_confirmed = Sets.confirmed
    monkeypatch.setattr(
        Sets,
        "confirmed",
        lambda self, edges: edge_counts.append(edges.count())
        or original_confirmed(self, edges),
    )
    assert groups_in_one_bucket(spark, sets) == [*range(7), 3, *range(8, 40)]
    assert edge_counts == [39, 1]


def test_filter_by_keys_is_exact_with_saturated_bitmap(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BITMAP_WORDS", 2)
    input_df = spark.range(3000).withColumn("key", F.xxhash64("id"))
    result_df = filter_by_keys(input_df, input_df.filter("id % 3 = 0").select("key"))
    assert sorted(values(result_df, "id")) == [
        (row_id,) for row_id in range(0, 3000, 3)
    ]


def test_word_cache_is_bounded_and_returns_correct_values():
    cache = WordCache(lambda words: [len(word) for word in words], capacity=1000)
    for length in range(100):
        assert cache(["", "x" * length, "ab", ""]) == [0, length, 2, 0]
        assert len(cache.known) < 12
