"""Caches that Python workers reuse across tasks: a model instance and a bounded cache of per-word results."""

from collections.abc import Callable, Sequence
from typing import Any, TypeVar

from pyspark.sql import SparkSession

Built = TypeVar("Built")

BYTES_PER_ENTRY = 150
BYTES_PER_CHARACTER = 4


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily calls `factory(*args)` once per worker and caches the result.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


class WordCache:
    """Caches `compute(words)` per word, evicting all entries once the estimated size exceeds `capacity` bytes."""

    def __init__(self, compute: Callable[[list], Sequence], capacity: int):
        self.compute, self.capacity = compute, capacity
        self.known: dict = {}
        self.held = 0

    def __call__(self, words: Sequence) -> list:
        results = list(map(self.known.get, words))
        if None not in results:
            return results
        miss_indices = [i for i, result in enumerate(results) if result is None]
        new_words = list({words[i] for i in miss_indices})
        if self.held > self.capacity:
            self.known, self.held = {}, 0
        self.known.update(zip(new_words, self.compute(new_words)))
        self.held += BYTES_PER_ENTRY * len(new_words) + BYTES_PER_CHARACTER * sum(
            map(len, new_words)
        )
        for i in miss_indices:
            results[i] = self.known[words[i]]
        return results
