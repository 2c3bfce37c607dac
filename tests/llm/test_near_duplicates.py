import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from hailyard.llm import queries
from hailyard.llm.near_duplicates import (
    OnePermutationHasher,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.compare import assert_same_rows, assert_same_table, values
from tests.llm.corpus import (
    make_documents,
    is_similar,
    brute_force_components,
    random_text,
    run_reference_sql,
    table,
    with_clashing_columns,
    random_words,
)


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    } - {()}


def edge_case_rows():
    rng = Random(3)
    long_doc = random_words(rng, 60_000)
    sliding_window_doc = random_words(rng, 200)
    shared_passage = random_words(rng, 80)
    boundary_doc = random_words(rng, 8)
    texts = [
        *(None, "", " \n", None),
        *(
            "one two",
            "ONE\tTWO\x0b",
            "one two three",
            "É a",
            "é a",
            "a b c",
            "x " * 9,
            "x x x x x",
        ),
        *(
            " ".join(long_doc),
            " ".join(long_doc[:55_000]),
            " ".join(long_doc[:30_000] + random_words(rng, 30_000)),
        ),
        # Jaccard similarity exactly at the 75% threshold, and below it.
        *(
            " ".join(boundary_doc),
            " ".join(boundary_doc[:7]),
            " ".join(boundary_doc[2:]),
        ),
        *(
            " ".join(sliding_window_doc[start : start + 100])
            for start in range(0, 100, 12)
        ),
        *(
            " ".join(shared_passage + random_words(rng, rng.randrange(60)))
            for _ in range(80)
        ),
        *[random_text(rng, 30)] * 60,
    ]
    rng.shuffle(texts)
    rows = [(10 * index - 500, text) for index, text in enumerate(texts)]
    return [
        *rows,
        rows[0],
        (rows[1][0], random_text(rng, 20)),
        (None, "one two"),
        (None, random_text(rng, 20)),
    ]


def expected_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [shingles(text) for _, text in rows]
    return (
        rows,
        shingle_sets,
        brute_force_components(
            shingle_sets, lambda left, right: is_similar(left, right, 75)
        ),
    )


def test_near_duplicate_groups_match_brute_force(spark, as_if_large, plan_nodes):
    rows, shingle_sets, roots = expected_groups(edge_case_rows())
    doc_ids = [doc_id for doc_id, _ in rows]
    expected = [
        (doc_id, len(shingle_set), doc_ids[root], doc_id == doc_ids[root])
        for doc_id, shingle_set, root in zip(doc_ids, shingle_sets, roots)
    ]
    result_df = near_duplicate_groups(
        with_clashing_columns(table(spark, "documents", rows))
    )
    assert Counter(values(result_df)) == Counter(expected)
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan_nodes(result_df))


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = random_text(Random(4), 50)
    rows = [
        (3, text, "en"),
        (2, f"{text} more", None),
        (2, f"{text} more", None),
        (None, text),
        (5, None),
        (6, ""),
    ]
    input_df = with_clashing_columns(table(spark, "documents", rows))
    assert_same_rows(
        drop_near_duplicates(input_df),
        input_df.filter("doc_id IN (2, 5, 6)").distinct(),
    )


def test_empty_input_returns_no_rows(spark):
    assert values(near_duplicate_groups(make_documents(spark, []))) == []


def test_near_duplicate_query_matches_reference_sql(spark, sample_folder):
    expected = run_reference_sql(sample_folder, queries.NEAR_DUPLICATE_GROUPS_SQL)
    assert_same_table(
        queries.near_duplicate_groups(spark, sample_folder).toArrow(), expected
    )
    assert False in expected["kept"].to_pylist()


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(size):
    hasher = OnePermutationHasher()
    rng = Random(size)
    match_rates = []
    for _ in range(100):
        words = random_words(rng, size + 4)
        shingle_sets = [
            hasher.shingles(" ".join(doc_words).encode())
            for doc_words in (words, words[: size * 3 // 4 + 4])
        ]
        match_rates.append(
            np.mean(
                hasher.signature(shingle_sets[0]) == hasher.signature(shingle_sets[1])
            )
        )
        assert (
            hasher.buckets(shingle_sets[0]) == hasher.buckets(shingle_sets[1])
        ).any()
    assert (
        np.mean(match_rates) == pytest.approx(0.75, abs=0.015)
        and np.std(match_rates) < 0.05
    )
