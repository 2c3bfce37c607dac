"""Toxicity scoring based on the likelihood ratio of a text's words under toxic and non-toxic language models.

Both are character-level Kneser-Ney models, so they generalise to variants of a known insult. Most words in a toxic
text are benign, and their small differences due to language and topic would outweigh the signal from the few toxic
words. A word therefore contributes only the amount by which its log-likelihood ratio exceeds a margin.
"""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.llm.kneser_ney import log_ratios
from hailyard.llm.workers import WordCache, cache_per_worker
from hailyard.plans.scratch import materialize

WORD_PATTERN = re.compile(r"[^\W\d_]+")
NGRAM_ORDER = 12
CACHE_BYTES = 100_000_000

# Only the part of a word's log-likelihood ratio between the margin and the ceiling contributes to the score.
MARGIN, CEILING = 2.0, 6.0

# Added to each text's word count so that a single borderline word doesn't flag a short text as toxic.
SMOOTHING_WORDS = 400

# Calibration uses out-of-fold scores. An example's slot encodes its label and fold as NUM_FOLDS * label + fold.
NUM_FOLDS = 4
NUM_SLOTS = 2 * NUM_FOLDS

# Gaussian prior on the calibration intercept and slope.
PRIOR_MEAN = np.array([-4.0, 40.0])
PRIOR_PRECISION = np.diag([0.1, 0.001])


@dataclass(frozen=True)
class ToxicityModel:
    """Per-n-gram log ratios and the logistic calibration that maps sqrt(evidence) to a probability."""

    ngrams: pa.ChunkedArray
    log_ratios: pa.ChunkedArray
    intercept: float
    slope: float


class _EvidenceScorer:
    """Computes a text's evidence (smoothed mean excess log-likelihood ratio per word) under one of several models."""

    def __init__(self, ngrams: pa.ChunkedArray, *models: pa.ChunkedArray):
        self.places = {ngram: index for index, ngram in enumerate(ngrams.to_pylist())}
        self.memos = [
            self._memo(np.append(ratios, 0).data, CACHE_BYTES // len(models))
            for ratios in models
        ]

    def _memo(self, ratios: memoryview, capacity: int) -> WordCache:
        def score_word(word: str) -> float:
            padded = f" {word} "
            ngrams = [
                padded[end - NGRAM_ORDER if end > NGRAM_ORDER else 0 : end]
                for end in range(2, len(padded) + 1)
            ]
            ratio = sum([ratios[self.places.get(ngram, -1)] for ngram in ngrams])
            return min(ratio, CEILING) - MARGIN if ratio > MARGIN else 0.0

        return WordCache(lambda words: list(map(score_word, words)), capacity)

    def evidence(self, text: str | None, model_index: int) -> float:
        words = WORD_PATTERN.findall((text or "").lower())
        return sum(self.memos[model_index](words)) / (len(words) + SMOOTHING_WORDS)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_labels: int = 500_000,
    max_ngrams: int = 200_000,
    min_count: int = 6,
) -> ToxicityModel:
    """Train a toxicity model on the full `text` of the documents that `labels` marks as `toxic` 1 or 0.

    At most `max_labels` labels are used, sampled by a hash of their id. Per-class counts are kept for the `max_ngrams`
    most frequent n-grams that occur at least `min_count` times. All other n-grams are shared between the classes.

    Labels with a null id or value are ignored, and a document with conflicting labels is treated as toxic. With no
    labels, the model classifies everything as non-toxic.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max(F.col("toxic").cast("boolean").cast("int")).alias("toxic")
    )
    doc_labels = materialize(doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_labels))
    examples = (
        documents.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(doc_labels), "doc_id")
    )
    examples = examples.withColumn("fold", F.pmod(F.xxhash64("text"), NUM_FOLDS))

    ngrams, *fold_ratios, ratios = _fit_log_ratios(
        _ngram_counts(examples, max_ngrams, min_count), min_count
    ).columns

    oof_evidence = _evidence(documents, ngrams, fold_ratios, F.col("fold"))
    scored = examples.select(
        F.xxhash64("text"), "toxic", F.round(F.sqrt(oof_evidence), 3).alias("strength")
    ).distinct()
    histogram = (
        scored.groupBy("strength", "toxic")
        .count()
        .orderBy("strength", "toxic")
        .toArrow()
    )
    return ToxicityModel(
        ngrams,
        ratios,
        *_fit_logistic_curve(*(column.to_numpy() for column in histogram.columns)),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the full `text` is toxic, and `predicted` (1 if `score` >= 0.5, else 0).

    Null texts and texts with no words get the minimum score. All rows are preserved, identical texts get identical
    scores, and existing `score` and `predicted` columns are overwritten.
    """
    scored = documents.withColumn("score", _score(documents, model))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that `score_toxicity` scores below `threshold`, leaving their columns unchanged."""
    return documents.filter(_score(documents, model) < threshold)


def _score(documents: DataFrame, model: ToxicityModel) -> Column:
    evidence = _evidence(documents, model.ngrams, [model.log_ratios], F.lit(0))
    return 1 / (1 + F.exp(-model.intercept - model.slope * F.sqrt(evidence)))


def _evidence(
    documents: DataFrame,
    ngrams: pa.ChunkedArray,
    ratios: list[pa.ChunkedArray],
    model_index: Column,
) -> Column:
    get_scorer = cache_per_worker(
        documents.sparkSession, _EvidenceScorer, ngrams, *ratios
    )

    @F.arrow_udf("double")
    def evidence(texts: pa.Array, model_indices: pa.Array) -> pa.Array:
        score = get_scorer().evidence
        return pa.array(
            [
                score(text.as_py(), i)
                for text, i in zip(texts, model_indices.to_pylist())
            ],
            pa.float64(),
        )

    return evidence("text", model_index)


def _contexts_per_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's words with their distinct contexts: the previous word's hash with the slot in its low bits."""
    for batch in filter(len, batches):
        vocab = defaultdict(count().__next__)
        word_ids = [
            np.fromiter(
                map(vocab.__getitem__, WORD_PATTERN.findall(t.as_py().lower())), int
            )
            for t in batch["text"]
        ]
        hashes = np.array(
            [
                zlib.crc32(word.encode()) % (2**31 // NUM_SLOTS) * NUM_SLOTS
                for word in vocab
            ],
            int,
        )
        slots = batch["slot"].to_pylist()
        packed_pairs = [
            ids << 32 | np.append(0, hashes[ids])[:-1] + slot
            for ids, slot in zip(word_ids, slots)
        ]
        packed_pairs = np.sort(np.concatenate(packed_pairs))
        packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
        offsets = np.searchsorted(packed_pairs >> 32, np.arange(len(vocab) + 1)).astype(
            np.int32
        )
        contexts = pa.ListArray.from_arrays(offsets, packed_pairs.astype(np.int32))
        yield pa.record_batch(
            {"word": pa.array(list(vocab), pa.string()), "contexts": contexts}
        )


def _ngram_counts(examples: DataFrame, max_ngrams: int, min_count: int) -> DataFrame:
    """Count the most frequent n-grams by model and label. Every model except the last holds out one fold.

    A word counts once per distinct preceding word, like Kneser-Ney continuation counts. A text with a thousand exact
    or near duplicates therefore carries little more weight than any other.
    """
    count_exprs = {
        f"count_{model}_{label}": F.count_if(
            (F.col("use") % 2 == label) & (F.col("folds") != 2**model)
        )
        for model in range(NUM_FOLDS + 1)
        for label in (0, 1)
    }
    word_counts = (
        examples.select(
            "text", (NUM_FOLDS * F.col("toxic") + F.col("fold")).alias("slot")
        )
        .mapInArrow(_contexts_per_word, "word string, contexts array<int>")
        .repartition("word")
        .select("word", F.explode("contexts").alias("context"))
        .groupBy("word", F.expr(f"context div {NUM_FOLDS}").alias("use"))
        .agg(F.expr(f"bit_or(shiftleft(1, context % {NUM_FOLDS}))").alias("folds"))
        .groupBy("word")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    # UTF-32 is fixed-width, so slicing takes constant time at any offset, regardless of word length.
    padded = F.encode(F.concat(F.lit(" "), "word", F.lit(" ")), "UTF-32")
    length = F.least("end", F.lit(NGRAM_ORDER))
    ngram = F.decode(
        F.substring("spelled", 4 * (F.col("end") - length) + 1, 4 * length), "UTF-32"
    )
    total = sum(F.col(name) for name in count_exprs)
    return (
        word_counts.withColumn("spelled", padded)
        .withColumn("end", F.explode(F.sequence(F.lit(2), F.length("word") + 2)))
        .groupBy(ngram.alias("ngram"))
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
        .filter(total >= min_count)
        .orderBy(total.desc(), "ngram")
        .limit(max_ngrams)
    )


def _fit_log_ratios(counts: DataFrame, min_count: int) -> pa.Table:
    """Fit each model's n-gram log ratios. A single task processes the bounded counts; only the result is collected."""
    names = ["ngram", *(f"model_{model}" for model in range(NUM_FOLDS + 1))]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            ngrams, *columns = pa.concat_batches(batches).columns
            count_matrix = np.stack(columns, axis=1).astype(float)
            ratios = log_ratios(
                ngrams.to_pylist(),
                count_matrix[:, 1::2],
                count_matrix[:, ::2],
                min_count,
            )
            yield pa.record_batch([ngrams, *ratios.T.astype(np.float32)], names)

    schema = ", ".join(["ngram string", *(f"{name} float" for name in names[1:])])
    return materialize(counts.repartition(1).mapInArrow(fit, schema)).toArrow()


def _fit_logistic_curve(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Return the MAP estimate of the intercept and slope. Each step maximises a lower bound, so it can't overshoot."""
    design = np.stack([np.ones(len(scores)), scores], axis=1)
    rhs = design.T @ (counts * (labels - 0.5)) + PRIOR_PRECISION @ PRIOR_MEAN
    coefs, prev_coefs = PRIOR_MEAN, np.inf
    while np.abs(coefs - prev_coefs).max() > 1e-6:
        logits = np.maximum(np.abs(design @ coefs), 1e-9)
        curvature = counts * np.tanh(logits / 2) / (2 * logits)
        coefs, prev_coefs = (
            np.linalg.solve(design.T * curvature @ design + PRIOR_PRECISION, rhs),
            coefs,
        )
    return coefs.tolist()
