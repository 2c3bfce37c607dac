import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hailyard.llm import queries
from hailyard.llm.language import (
    Ftrl,
    fit_temperature,
    identify_languages,
    softmax,
    train_language_model,
)
from hailyard.llm.tables import read
from tests.compare import collect_by_key, values
from tests.llm.corpus import make_documents, random_text, table, with_clashing_columns

ALPHABETS = {"el": "αβγδεζηθ", "la": "aeiourstnm", "pl": "aeiszczwkł"}


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(8)
    rows = [
        (None, random_text(rng, 30, letters=letters), lang)
        for lang, letters in ALPHABETS.items()
        for _ in range(40)
    ]
    return table(
        spark,
        "documents",
        [*rows, *rows[:1] * 60, (1, None, "xx"), (2, "12 34", "yy"), (3, "abc", None)],
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_language_model(with_clashing_columns(examples))


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_folder):
    predictions = queries.document_languages(spark, sample_folder).join(
        read(spark, sample_folder, "documents"), "doc_id"
    )
    predictions = predictions.toPandas()
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out & (predictions.lang_pred != "und")]
    accuracy = (held_out.lang_pred == held_out.lang).mean()
    assert accuracy > 0.98 and held_out.score.mean() == pytest.approx(
        accuracy, abs=0.02
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_folder, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    lang = F.when(is_held_out, "xx").otherwise(F.col("lang"))
    relabelled_df = read(spark, sample_folder, "documents").withColumn("lang", lang)
    relabelled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    baseline_df, result_df = (
        queries.document_languages(spark, folder)
        for folder in (sample_folder, str(tmp_path))
    )
    assert sorted(values(baseline_df)) == sorted(values(result_df))


def test_identify_languages_handles_edge_case_texts(spark, model):
    rng = Random(9)
    long_text = f"{random_text(rng, 500, letters=ALPHABETS['la'])} {random_text(rng, 200_000, letters=ALPHABETS['el'])}"
    input_df = with_clashing_columns(
        make_documents(spark, [None, "", "12 ² ...", "ΑΒΓ", "ΑΒΓ", long_text, "漢"])
    )
    predictions = collect_by_key(
        identify_languages(input_df, model), "doc_id", "lang_pred", "score"
    )
    assert model.languages == list(ALPHABETS)
    assert [predictions[doc_id] for doc_id in range(3)] == [
        ("und", 0)
    ] * 3 and predictions[3] == predictions[4]
    assert (
        (predictions[3][0], predictions[5][0]) == ("el", "el")
        and predictions[6][0] in ALPHABETS
        and predictions[6][1] < 0.6
    )


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = train_language_model(make_documents(spark, []))
    assert values(
        identify_languages(make_documents(spark, ["abc"]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert values(identify_languages(make_documents(spark, []), empty_model)) == []


def test_stronger_l1_penalty_produces_sparser_model(examples, model):
    sparse_model = train_language_model(examples, optimiser=Ftrl(l1=0.5))
    assert 1 < len(sparse_model.weights) < len(model.weights) / 2
    assert sparse_model.predict("szczwk ła")[0] == "pl"


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(10)
    logits = rng.normal(size=(5000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
