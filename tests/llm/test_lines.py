import re
from collections import Counter
from random import Random

import pytest

from hailyard.llm.lines import LineHasher, drop_repeated_lines, find_repeated_lines
from hailyard.llm.lines_arrow import ArrowLineHasher
from hailyard.llm.queries import documents_without_repeated_lines
from tests.compare import collect_by_key, values
from tests.llm.corpus import (
    make_documents,
    is_similar,
    brute_force_components,
    random_text,
    table,
    with_clashing_columns,
)

SHINGLE_CHARS = LineHasher.shingle_chars


def shingles(line):
    return {
        line[start : start + SHINGLE_CHARS]
        for start in range(max(1, len(line) - SHINGLE_CHARS + 1))
        if line.strip()
    }


def brute_force_deduplicate_lines(texts):
    lines = [
        (doc_id, line)
        for doc_id, text in enumerate(texts)
        for line in (text or "").split("\n")
    ]
    roots = brute_force_components(
        [shingles(line) for _, line in lines],
        lambda left, right: is_similar(left, right, 80),
    )
    unique_lines = [line for index, line in enumerate(lines) if roots[index] == index]
    return [
        text
        and "\n".join(
            line for line_doc_id, line in unique_lines if line_doc_id == doc_id
        )
        for doc_id, text in enumerate(texts)
    ]


def edge_case_texts():
    rng = Random(5)
    footer = random_text(rng, 40)
    sliding_window_text = random_text(rng, 120)
    long_line = random_text(rng, 30_000)
    lines = [
        *("", "", " \t", "}", "}", "{", "😀" * 9, "😀" * 20, "short\r", " short"),
        *(long_line, long_line[5000:], long_line[:70_000] + random_text(rng, 15_000)),
        *(sliding_window_text[start : start + 400] for start in range(0, 300, 20)),
        *(f"{footer} {i}" for i in range(40)),
        *[random_text(rng, 12)] * 60,
        *(random_text(rng, rng.randint(1, 30)) for _ in range(60)),
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    return [None, "", "\n\n", "twice\ntwice\n", *texts, texts[3], "twice"]


def test_line_deduplication_matches_brute_force(spark, as_if_large, plan_nodes):
    texts = edge_case_texts()
    doc_ids = [*range(len(texts) - 1), None]
    rows = [(doc_id, text, "xx", None, -1) for doc_id, text in zip(doc_ids, texts)]
    expected = [
        (doc_id, text, "xx", None, text and len(text))
        for doc_id, text in zip(doc_ids, brute_force_deduplicate_lines(texts))
    ]
    expected = [(*row[:4], 0 if row[1] == "" else row[4]) for row in expected]

    input_df = with_clashing_columns(table(spark, "documents", [*rows, rows[5]]))
    result_df = drop_repeated_lines(input_df)
    assert result_df.dtypes == input_df.dtypes
    assert Counter(tuple(row) for row in result_df.collect()) == Counter(
        (*row, *input_df.columns[5:]) for row in [*expected, expected[5]]
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plan_nodes(result_df)
    )


def test_deduplication_with_arrow_hasher_matches_brute_force(spark):
    result_df = drop_repeated_lines(
        make_documents(spark, edge_case_texts()), hasher=ArrowLineHasher()
    )
    assert collect_by_key(result_df, "doc_id", "text") == dict(
        enumerate(brute_force_deduplicate_lines(edge_case_texts()))
    )


def test_line_deduplication_query_runs_without_python_workers(spark, tmp_path, request):
    line = random_text(Random(8), 40)
    texts = [f"own\n{line}", f"{line}!\nother\n\nown", line, "", None]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    plan_nodes = request.getfixturevalue("plan_nodes")
    result_df = documents_without_repeated_lines(spark, str(tmp_path))
    assert collect_by_key(result_df, "doc_id", "text") == dict(
        enumerate([texts[0], "other\n", "", "", None])
    )
    assert not re.search("Python|Pandas|Arrow", plan_nodes(result_df))


def test_duplicate_line_references_retained_line(spark):
    line = random_text(Random(6), 40)
    duplicates_df = find_repeated_lines(
        make_documents(spark, [f"own\n{line}", f"{line}!\nother"])
    )
    assert values(
        duplicates_df, "doc_id", "line_no", "kept_doc_id", "kept_line_no"
    ) == [(1, 0, 0, 1)]


def test_empty_input_returns_no_rows(spark):
    assert values(drop_repeated_lines(make_documents(spark, []))) == []


@pytest.mark.parametrize("size", [10, 30, 300])
@pytest.mark.parametrize("hasher", [LineHasher(), ArrowLineHasher()])
def test_lsh_has_high_recall_at_similarity_threshold(spark, hasher, size):
    rng = Random(7)
    originals = [
        random_text(rng, size)[: size + SHINGLE_CHARS - 1] for _ in range(2000)
    ]
    lines = [*originals, *(line[: -size // 5] for line in originals)]
    hashed_df = hasher.signed(
        table(spark, "item bigint, line string", enumerate(lines))
    )
    buckets = collect_by_key(hashed_df, "item", "buckets")
    assert sum(bool({*buckets[i]} & {*buckets[2000 + i]}) for i in range(2000)) >= 1980
