import re
from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import pytest

from hailyard.llm import queries
from hailyard.llm.mixing import (
    MixConfig,
    apportion,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from tests.compare import values
from tests.llm.corpus import make_documents, table, with_clashing_columns

MIX = MixConfig(share=1.5, max_epochs=2, block_words=4, shard_documents=20)


def apportion_sequentially(votes, seats):
    allocations = [0] * len(votes)
    for _ in range(seats):
        allocations[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * allocations[party] + 1),
            )
        ] += 1
    return allocations


def expected_capped_targets(sizes):
    """Allocate 150% of the total size by cyclic weights 5, 2, 1, redistributing any excess over twice a source's size."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)
    }, {}
    while True:
        words_per_weight = (
            1.5 * sum(sizes.values()) - sum(capped_targets.values())
        ) / sum(weights[source] for source in sizes.keys() - capped_targets)
        newly_capped = {
            source: 2 * sizes[source]
            for source in sizes.keys() - capped_targets
            if words_per_weight * weights[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return {
                source: capped_targets.get(source, words_per_weight * weights[source])
                for source in sources
            }
        capped_targets |= newly_capped


def edge_case_rows():
    """Return edge-case documents whose words are unique across the corpus, except in one duplicated row."""
    rng = Random(21)
    sources = ["hot"] * 150 + [None, "", "Z", "a", "é", "￿", "😀"] * 12
    lengths = [rng.randrange(40) for _ in sources]
    lengths[0] = 5000
    rows = [
        (
            doc_id,
            " \n".join(f"w{doc_id} {position}" for position in range(length)),
            None,
            source,
        )
        for doc_id, (source, length) in enumerate(zip(sources, lengths))
    ]
    return [
        *rows,
        (900, None, None, "void"),
        (901, " \t", None, "void"),
        (None, "no id", None, "a"),
        *rows[160:161],
    ]


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_apportion_matches_sequential_allocation(spark):
    rng = Random(22)
    contests = [
        ([5, 5, 5], 4),
        ([3, 1], 2),
        ([7, 0], 0),
        ([1000, *[1] * 30], 500),
        ([100, *[3] * 30], 35),
    ]
    contests += [
        (rng.choices(range(1, 100), k=rng.randint(1, 12)), rng.randrange(300))
        for _ in range(20)
    ]
    rows = [
        (contest, party, party_votes, sum(votes), len(votes), seats)
        for contest, (votes, seats) in enumerate(contests)
        for party, party_votes in enumerate(votes)
    ]
    parties_df = table(
        spark,
        "contest int, party int, votes int, all_votes int, parties int, seats int",
        rows,
    )
    allocations = {
        (contest, party): allocated_seats
        for contest, party, allocated_seats in values(
            apportion(parties_df, "party", ["contest"])
        )
    }
    for contest, (votes, seats) in enumerate(contests):
        assert [
            allocations.get((contest, party), 0) for party in range(len(votes))
        ] == apportion_sequentially(votes, seats)


def test_plan_mix_meets_source_targets_within_tolerance(spark, as_if_large, plan_nodes):
    rows = edge_case_rows()
    source_sizes = Counter()
    sampled_sizes = Counter()
    input_df = with_clashing_columns(table(spark, "documents", rows))
    plan_df = plan_mix(input_df, assign_cyclic_weights(input_df, (5, 2, 1)), MIX)
    plan_rows = plan_df.collect()
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (row[0], count_words(row[1])) for row in rows
    )
    for row in plan_rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = expected_capped_targets(source_sizes)
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            0 <= row.taken <= 2 * row.size
            and abs(sampled_sizes[row.source] - row.target) <= 2 * MIX.block_words
        )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plan_nodes(plan_df)
    )


def test_mixed_documents_match_plan_regardless_of_partitioning(spark):
    input_df = with_clashing_columns(table(spark, "documents", edge_case_rows()))
    weights_df = table(
        spark,
        "source string, weight double",
        [("hot", 9), (None, 1), ("a", 1), ("Z", 0), ("gone", 5)],
    )
    planned_sizes = Counter()
    actual_sizes = Counter()
    word_counts_by_source = defaultdict(Counter)
    for doc_id, sampled_size in values(
        plan_mix(input_df, weights_df, MIX), "doc_id", "taken"
    ):
        planned_sizes[doc_id] += sampled_size
    result_df = mix_documents(input_df.repartition(7), weights_df, MIX)
    for row in result_df.collect():
        actual_sizes[row.doc_id] += count_words(row.text)
        word_counts_by_source[row.source].update(row.text.encode().split())
        assert row.n_chars == len(row.text) and row.size == "size"
    assert result_df.dtypes == input_df.dtypes and actual_sizes == planned_sizes
    assert set(word_counts_by_source) == {"hot", None, "a"} and set(
        word_counts_by_source["hot"].values()
    ) == {1, 2}


def test_source_mix_query_meets_targets_with_few_truncated_documents(
    spark, sample_folder
):
    result_pdf = queries.source_mix(spark, sample_folder).toPandas()
    source_totals = result_pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    assert source_totals.target.to_dict() == pytest.approx(
        expected_capped_targets(source_totals["size"].to_dict())
    )
    assert (
        source_totals.taken - source_totals.target
    ).abs().max() <= queries.MIX_CONFIG.block_words
    assert (result_pdf.taken % result_pdf["size"] > 0).sum() <= 2 * len(source_totals)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_plan_mix_samples_nothing_when_input_has_no_words(spark, texts):
    input_df = make_documents(spark, texts)
    plan_df = plan_mix(input_df, assign_cyclic_weights(input_df, (5, 2, 1)), MIX)
    assert values(plan_df, "size", "target", "taken") == [(0, 0, 0)] * len(texts)
