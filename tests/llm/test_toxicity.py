import zlib
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hailyard.llm import kneser_ney, queries
from hailyard.llm.tables import read
from hailyard.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.compare import assert_same_rows, collect_by_key, values
from tests.llm.corpus import make_documents, table, with_clashing_columns, random_words

VOCABULARY = random_words(Random(11), 200, letters="aeioulmnrst")

# Synthetic words that appear only in toxic documents.
TOXIC_WORDS = ["zorkface", "zorkhead", "zorkbrain", "gubbix"]


def text(rng, word_count, insults=0):
    words = rng.choices(VOCABULARY, k=word_count) + rng.choices(TOXIC_WORDS, k=insults)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(12)
    duplicated_text = f"gubbix {text(rng, 40)} quiche"
    texts = [text(rng, 60, insults=3 * (doc_id < 40)) for doc_id in range(200)]
    texts += [
        *(f"{duplicated_text} {word}" for word in VOCABULARY[:100]),
        None,
        "",
        "x" * 50_000,
    ]
    labels = [
        (doc_id, None, int(doc_id < 40 or 200 <= doc_id < 300))
        for doc_id in range(len(texts))
    ]
    labels += [
        labels[0],
        (1, None, 0),
        (50, None, None),
        (None, None, 1),
        (9999, None, 1),
    ]
    training_dfs = make_documents(spark, texts), table(spark, "labels", labels)
    return train_toxicity_model(*map(with_clashing_columns, training_dfs))


def test_classifies_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scores = (
        queries.toxicity_scores(spark, folder)
        .join(read(spark, folder, "labels"), "doc_id")
        .toPandas()
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    positive_rates = scores[scores.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_df = read(spark, folder, "labels").withColumn(
        "toxic", F.col("toxic").bitwiseXOR(is_held_out.cast("int"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    read(spark, folder, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    baseline_scores_df, flipped_scores_df = (
        queries.toxicity_scores(spark, path) for path in (folder, str(tmp_path))
    )
    assert sorted(values(baseline_scores_df)) == sorted(values(flipped_scores_df))


def test_scores_and_filters_edge_case_texts(spark, model):
    rng = Random(13)
    toxic_tail_text = f"{text(rng, 100_000)} {text(rng, 50_000, insults=10_000)}"
    unseen_variant_text = f"{text(rng, 30)} Zorknose! zorknose"
    texts = [
        None,
        "",
        "12 ...",
        text(rng, 80),
        toxic_tail_text,
        unseen_variant_text,
        unseen_variant_text,
    ]
    input_df = with_clashing_columns(make_documents(spark, texts))
    actual = collect_by_key(
        score_toxicity(input_df, model), "doc_id", "predicted", "score"
    )
    assert [actual[doc_id][0] for doc_id in range(7)] == [0, 0, 0, 0, 1, 1, 1]
    assert (
        actual[0] == actual[1] == actual[2] == min(actual.values())
        and actual[5] == actual[6]
    )
    assert_same_rows(drop_toxic(input_df, model), input_df.where("doc_id < 4"))


def test_near_duplicate_toxic_documents_do_not_make_a_neutral_word_toxic(spark, model):
    assert values(
        score_toxicity(make_documents(spark, ["quiche " * 30]), model), "predicted"
    ) == [(0,)]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    empty_model = train_toxicity_model(
        make_documents(spark, []), table(spark, "labels", [])
    )
    assert values(
        score_toxicity(make_documents(spark, ["zorkface"]), empty_model), "predicted"
    ) == [(0,)]
    assert values(score_toxicity(make_documents(spark, []), empty_model)) == []


def test_kneser_ney_probabilities_sum_to_one_for_each_context():
    ngrams = ["".join(letters) for letters in product("abc", repeat=3)]
    counts = np.random.default_rng(14).poisson(0.8, size=(27, 2)).astype(float)
    assert kneser_ney.ngram_probabilities(ngrams, counts).reshape(9, 3, 2).sum(
        axis=1
    ) == pytest.approx(1)


def test_lower_orders_use_continuation_counts():
    # "x" has one context (seen nine times) and "y" has two (seen once each): lower-order probabilities are 1/3 and 2/3.
    actual = kneser_ney.ngram_probabilities(
        ["ax", "by", "cy", "cx"], np.array([[9.0], [1], [1], [0]])
    )[:, 0]
    assert actual == pytest.approx(
        [(8.25 + 0.75 / 3) / 9, 0.25 + 0.75 * 2 / 3, 0.25 + 0.75 * 2 / 3, 0.75 / 3]
    )


def test_rare_ngrams_fall_back_to_shared_model():
    ratios = kneser_ney.log_ratios(
        ["ab", "ac", "ad"],
        np.array([[20.0], [2], [20]]),
        np.array([[0.0], [0], [90]]),
        4,
    )
    assert ratios[0, 0] > 4 and ratios[1, 0] == 0 and ratios[2, 0] < 0
