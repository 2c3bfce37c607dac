"""Language identification: sparse logistic regression on the TF-IDF of character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.llm.workers import cache_per_worker

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Fraction of the sample allocated evenly across languages, so that rare languages are represented.
UNIFORM_SHARE = 0.2

# Every Nth example of each language is held out from training to calibrate the temperature.
CALIBRATION_EVERY = 5
TEMPERATURES = np.geomspace(0.05, 20, 201)

SparseVector = tuple[np.ndarray, np.ndarray]


def ngram_counts(text: str) -> SparseVector:
    """Return the hashed character n-grams of the full lower-cased text and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    hashes = [code_points * HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + code_points[offset:]) * HASH_MULTIPLIER)
    return np.unique(np.concatenate(hashes) >> (32 - FEATURE_BITS), return_counts=True)


def tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> SparseVector:
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / np.linalg.norm(values)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader (McMahan et al. 2013). The `l1` penalty sets small weights to exactly zero."""

    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self,
        vectors: Sequence[SparseVector],
        labels: Sequence[int],
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Fit a multinomial logistic regression and return its (features, classes) weight matrix."""
        z = np.zeros(shape, np.float32)
        grad_sq_sum = np.zeros(shape, np.float32)
        for _ in range(self.epochs):
            for (features, values), label in zip(vectors, labels):
                old_sq_sum = grad_sq_sum[features]
                weights = self._weights(z[features], old_sq_sum)
                error = softmax(values @ weights).astype(np.float32)
                error[label] -= 1
                gradient = np.outer(values, error)
                grad_sq_sum[features] = new_sq_sum = old_sq_sum + gradient**2
                z[features] += (
                    gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.rate * weights
                )
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.smoothing + np.sqrt(grad_sq_sum)) / self.rate + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. `rows` maps each feature to its row in `weights`; zero-weight features share row 0."""

    languages: list[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        return (
            values @ self.weights.take(self.rows[features], axis=0) / self.temperature
        )

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        probabilities = softmax(self.logits(*tf_idf(*ngram_counts(text), self.idf)))
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train_language_model(
    examples: DataFrame, max_examples: int = 4000, optimiser: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a classifier on `text` and `lang`, ignoring rows with a null language or no letters.

    Document frequencies are computed over all examples. Weights and temperature are fitted on a deduplicated,
    hash-based sample of at most `max_examples` full texts, stratified by language.
    """
    examples = examples.select("text", "lang").filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    idf = _inverse_document_frequencies(examples)
    sample = _sample_examples(examples, max_examples)
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    vectors = [
        tf_idf(features.values.to_numpy(), counts.values.to_numpy(), idf)
        for features, counts in zip(sample["features"], sample["counts"])
    ]
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[CALIBRATION_EVERY - 1 :: CALIBRATION_EVERY]
        ] = True

    train_vectors = [vectors[i] for i in np.flatnonzero(~is_holdout)]
    rows, weights = _fit_sparse_weights(
        train_vectors, labels[~is_holdout], len(languages), optimiser
    )
    uncalibrated = LanguageModel(languages.tolist(), idf, rows, weights)
    if not is_holdout.any():
        return uncalibrated
    logits = np.array(
        [uncalibrated.logits(*vectors[i]) for i in np.flatnonzero(is_holdout)]
    )
    return LanguageModel(
        uncalibrated.languages,
        idf,
        rows,
        weights,
        fit_temperature(logits, labels[is_holdout]),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its calibrated probability `score`, based only on the full `text`.

    Null texts and texts without letters get `und` and 0, as do all texts if the model had no training examples. Ties
    go to the first language in code point order. All rows are preserved, and existing `lang_pred` and `score` columns
    are overwritten.
    """
    get_model = cache_per_worker(
        documents.sparkSession, LanguageModel, *vars(model).values()
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        predict = get_model().predict
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array([predict(text.as_py()) for text in texts], result_type)

    return documents.withColumns(
        {name: predict_language("text")[name] for name in ("lang_pred", "score")}
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises log loss on these examples.

    Label smoothing allows for one more error than was observed, so an error-free sample doesn't cause overconfidence.
    """
    num_examples, num_classes = logits.shape
    targets = (num_examples * np.eye(num_classes)[labels] + 1 / num_classes) / (
        num_examples + 1
    )
    return float(
        min(
            TEMPERATURES,
            key=lambda t: -(targets * np.log(softmax(logits / t) + 1e-300)).sum(),
        )
    )


def _inverse_document_frequencies(examples: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each feature.

    Each task pre-aggregates into one array, so it emits at most NUM_FEATURES rows plus one for the document count.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_counts[NUM_FEATURES] += batch.num_rows
            for text in batch["text"]:
                doc_counts[ngram_counts(text.as_py())[0]] += 1
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_counts),
                "documents": doc_counts[doc_counts > 0],
            }
        )

    partial_counts = examples.select("text").mapInArrow(
        count_partition, "feature bigint, documents bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_counts = np.zeros(NUM_FEATURES + 1)
    doc_counts[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (
        1 + np.log((1 + doc_counts[NUM_FEATURES]) / (1 + doc_counts[:NUM_FEATURES]))
    ).astype(np.float32)


def _sample_examples(examples: DataFrame, max_examples: int) -> pa.Table:
    """Sample up to `max_examples` examples as `lang, features, counts`, ordered deterministically by content hash."""

    @F.arrow_udf("features array<int>, counts array<int>")
    def vectorise(texts: pa.Array) -> pa.Array:
        ngrams = [ngram_counts(text.as_py()) for text in texts]
        columns = [
            pa.array(
                [pair[i].astype(np.int32) for pair in ngrams], pa.list_(pa.int32())
            )
            for i in (0, 1)
        ]
        return pa.StructArray.from_arrays(columns, ["features", "counts"])

    hashed = examples.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text", "lang"), 11) / 2.0**53
    )
    lang_counts = hashed.groupBy("lang").agg(
        F.approx_count_distinct("draw", 0.02).alias("texts")
    )
    lang_counts = lang_counts.orderBy(F.desc("texts"), "lang").take(max_examples)
    base_rate = (
        (1 - UNIFORM_SHARE)
        * max_examples
        / max(1, sum(count for _, count in lang_counts))
    )
    rates = {
        lang: base_rate + UNIFORM_SHARE * max_examples / len(lang_counts) / count
        for lang, count in lang_counts
    }
    rates = F.create_map(*(F.lit(part) for pair in rates.items() for part in pair))
    sample = hashed.filter(
        F.col("draw") < F.try_element_at(rates.cast("map<string, double>"), "lang")
    )
    vectors = (
        sample.dropDuplicates(["draw"])
        .withColumn("ngrams", vectorise("text"))
        .select("draw", "lang", "ngrams.*")
    )
    return vectors.orderBy("draw").limit(max_examples).toArrow()


def _fit_sparse_weights(
    vectors: Sequence[SparseVector],
    labels: Sequence[int],
    num_classes: int,
    optimiser: Ftrl,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on the observed features and prune those whose weights are all zero."""
    is_seen = np.zeros(NUM_FEATURES, bool)
    for features, _ in vectors:
        is_seen[features] = True
    seen = np.flatnonzero(is_seen)
    index = is_seen.cumsum(dtype=np.int32) - 1
    weights = optimiser.fit(
        [(index[features], values) for features, values in vectors],
        labels,
        (len(seen), num_classes),
    )
    is_nonzero = weights.any(axis=1)
    rows = np.zeros(NUM_FEATURES, np.int32)
    rows[seen[is_nonzero]] = 1 + np.arange(is_nonzero.sum())
    return rows, np.vstack(
        [np.zeros((1, num_classes), np.float32), weights[is_nonzero]]
    )
