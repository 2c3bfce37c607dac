"""Two character-level Kneser-Ney models, one per class, that back off to a shared model built from pooled counts."""

import numpy as np
import pandas as pd

DISCOUNT = 0.75


def _sum_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(group_ids, column) for column in values.T], axis=1)


def _factorize_histories(ngrams: list[str]) -> np.ndarray:
    return pd.factorize(np.array([ngram[:-1] for ngram in ngrams], object))[0]


def interpolate_with_backoff(
    history_ids: np.ndarray, counts: np.ndarray, backoff: np.ndarray
) -> np.ndarray:
    """Discount each n-gram count and redistribute the discounted mass within its history according to `backoff`."""
    total = _sum_by_group(history_ids, counts)[history_ids]
    discounted_mass = DISCOUNT * _sum_by_group(history_ids, counts > 0)[history_ids]
    return np.where(
        total > 0,
        (np.maximum(counts - DISCOUNT, 0) + discounted_mass * backoff)
        / np.maximum(total, 1),
        backoff,
    )


def ngram_probabilities(ngrams: list[str], counts: np.ndarray) -> np.ndarray:
    """Return P(last character | history) for each n-gram and column of counts, using interpolated Kneser-Ney.

    Lower orders use continuation counts: the number of distinct left extensions of an n-gram. Word-initial n-grams
    cannot be extended and keep their raw counts.
    """
    lengths = np.array([len(ngram) for ngram in ngrams])
    is_highest_order = lengths == lengths.max()
    if lengths.max() == 1:
        backoff = np.full(counts.shape, 1 / len(ngrams))
    else:
        suffixes = [
            ngram[1:] if is_highest else ngram
            for ngram, is_highest in zip(ngrams, is_highest_order.tolist())
        ]
        suffix_ids, unique_suffixes = pd.factorize(np.array(suffixes, object))
        backoff = ngram_probabilities(
            list(unique_suffixes),
            _sum_by_group(
                suffix_ids, np.where(is_highest_order[:, None], counts > 0, counts)
            ),
        )[suffix_ids]
    return np.where(
        is_highest_order[:, None],
        interpolate_with_backoff(_factorize_histories(ngrams), counts, backoff),
        backoff,
    )


def log_ratios(
    ngrams: list[str], counts_a: np.ndarray, counts_b: np.ndarray, min_count: int
) -> np.ndarray:
    """Return the log probability ratio of class A to class B for each n-gram and column of counts.

    N-grams with fewer than `min_count` occurrences are too rare to be informative. Both classes fall back to the
    shared model for them, giving a ratio of 1 (log ratio 0), as for unseen n-grams.
    """
    if not ngrams:
        return np.zeros(counts_a.shape)
    is_frequent = counts_a + counts_b >= min_count
    history_ids = _factorize_histories(ngrams)
    shared_probs = ngram_probabilities(ngrams, counts_a + counts_b)
    frequent_mass = _sum_by_group(history_ids, shared_probs * is_frequent)[history_ids]
    shared_probs = shared_probs / np.where(is_frequent, frequent_mass, 1)
    class_probs = [
        interpolate_with_backoff(history_ids, counts * is_frequent, shared_probs)
        for counts in (counts_a, counts_b)
    ]
    return np.where(is_frequent, np.log(class_probs[0] / class_probs[1]), 0)
