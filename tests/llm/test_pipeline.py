from collections import Counter
from random import Random

import pyarrow.parquet as pq

import corpus_pipeline
from tests.compare import values
from tests.llm.corpus import arrow_table, random_words

# Synthetic word that appears only in toxic texts.
TOXIC_WORD = "zorkface"


def write_corpus(output_dir, documents, labels):
    for name, rows in {"documents": documents, "labels": labels}.items():
        pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path, monkeypatch):
    rng = Random(23)
    vocabulary = random_words(rng, 300)

    def make_text(*injected_words):
        words = rng.sample(
            [*rng.choices(vocabulary, k=100), *injected_words],
            100 + len(injected_words),
        )
        return "\n".join(
            " ".join(words[start : start + 26]) for start in range(0, len(words), 26)
        )

    clean_texts = [make_text() for _ in range(120)]
    toxic_texts = [make_text(*[TOXIC_WORD] * 3) for _ in range(40)]
    footer = "Sign up for the weekly letter of this made-up page."
    near_duplicate = clean_texts[1].replace("\n", " ") + " again"
    texts = [
        *(f"{text}\n{footer}" for text in clean_texts),
        *toxic_texts,
        clean_texts[0],
        near_duplicate,
        None,
        "",
    ]
    rows = [
        (doc_id, text, None, [None, "a", "b"][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, None, int(doc_id >= 120)) for doc_id in range(20, 150)]
    corpus_dir = write_corpus(tmp_path, [*rows, rows[2]], labels)

    stage_inputs = {}

    def capture_stage_input(name, stage):
        return name, lambda session, docs_df, path: stage(
            session, stage_inputs.setdefault(name, docs_df), path
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [capture_stage_input(*stage) for stage in corpus_pipeline.STAGES],
    )
    pieces_df = corpus_pipeline.run(spark, corpus_dir)
    doc_ids_by_stage = {
        name: sorted(doc_id for (doc_id,) in values(docs_df, "doc_id"))
        for name, docs_df in stage_inputs.items()
    }

    assert all(
        docs_df.dtypes == stage_inputs["toxicity"].dtypes
        for docs_df in stage_inputs.values()
    )
    assert doc_ids_by_stage["line_dedup"] == sorted(
        [*range(120), 2, 160, 161, 162, 163]
    )
    assert doc_ids_by_stage["near_dedup"] == sorted([*range(120), 2, 161])
    assert sorted(values(stage_inputs["mixing"], "doc_id", "text")) == list(
        enumerate([texts[0], *clean_texts[1:]])
    )
    assert Counter(Counter(doc_ids_by_stage["packing"]).values())[2] > 50
    assert (
        sorted(doc_id for (doc_id,) in values(pieces_df.filter("start = 0"), "doc_id"))
        == doc_ids_by_stage["packing"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert values(corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))) == []
