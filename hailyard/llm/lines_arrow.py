"""Hashing and comparing lines with NumPy, which does the work on single characters at half the cost of SQL."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.llm.lines import LineHasher
from hailyard.llm.linking import FINE_WORDS, Sets

# So few that their hashes stay in the processor's cache while all permutations go over them.
LINE_BATCH_SIZE = 128


class _Shingler:
    def __init__(self, shingle_chars: int, bands: int, rows: int, seed: int):
        random = np.random.default_rng(seed)
        self.width = shingle_chars
        self.factors = random.integers(2**64, size=shingle_chars, dtype=np.uint64) | 1
        self.permutations = (
            random.integers(2**32, size=bands * rows, dtype=np.uint32) | 1
        )
        self.row_factors = (
            random.integers(2**64, size=(bands, rows, 1), dtype=np.uint64) | 1
        )

    def _hashes(self, units: bytes) -> np.ndarray:
        hashes = np.correlate(
            np.frombuffer(units, np.uint16).astype(np.uint64), self.factors
        )
        hashes ^= hashes >> 32
        return hashes

    def _units(self, line: str) -> bytes:
        """A short line is filled up to one shingle with halves of surrogate pairs, which no text ends in."""
        units = line.encode("utf-16-le")
        return units + b"\x00\xd8" * (self.width - len(units) // 2)

    def distinct(self, line: str) -> np.ndarray:
        hashes = self._hashes(self._units(line))
        hashes.sort()
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

    def buckets(self, lines: list[str]) -> np.ndarray:
        """One row per band and one column per line. Shingles that span two of the joined lines are passed over."""
        units = list(map(self._units, lines))
        hashes = self._hashes(b"".join(units)).astype(np.uint32)
        ends = np.cumsum([len(line) // 2 for line in units])
        edges = np.append(0, np.stack([ends - self.width + 1, ends], axis=1)[:-1])
        minima = np.array(
            [
                np.minimum.reduceat(hashes * factor, edges)[::2]
                for factor in self.permutations
            ]
        )
        return (
            (minima.reshape(*self.row_factors.shape[:2], -1) * self.row_factors)
            .sum(axis=1)
            .view(np.int64)
        )


@dataclass(frozen=True)
class ArrowLineHasher(LineHasher):
    """The shingles and banding of `LineHasher`, with hash functions of its own."""

    @cached_property
    def _shingler(self) -> _Shingler:
        return _Shingler(self.shingle_chars, self.bands, self.rows, self.seed)

    def sets(self, contents: DataFrame, percent: int) -> Sets:
        return _ArrowShingleSets(
            contents, self.shingles, percent, self._shingler.distinct
        )

    def signed(self, lines: DataFrame) -> DataFrame:
        buckets = self._shingler.buckets
        bands = [f"band_{band}" for band in range(self.bands)]

        def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                starts = range(0, len(batch), LINE_BATCH_SIZE)
                found = np.hstack(
                    [
                        buckets(batch["line"].slice(start, LINE_BATCH_SIZE).to_pylist())
                        for start in starts
                    ]
                )
                yield pa.record_batch([batch["item"], *found], ["item", *bands])

        return (
            lines.select("item", "line")
            .mapInArrow(sign, ", ".join(f"{name} bigint" for name in ["item", *bands]))
            .groupBy("item")
            .agg(
                F.count("*").alias("copies"),
                F.array(*map(F.max, bands)).alias("buckets"),
            )
        )


@dataclass(frozen=True)
class _ArrowShingleSets(Sets):
    distinct: Callable[[str], np.ndarray]

    def _with_verdict(self, pairs: DataFrame) -> DataFrame:
        distinct, percent = self.distinct, self.percent

        def is_similar(line: str, other: str) -> bool:
            both = np.sort(np.concatenate([distinct(line), distinct(other)]))
            shared = np.count_nonzero(both[1:] == both[:-1])
            return 100 * shared >= percent * (len(both) - shared)

        @F.arrow_udf("boolean")
        def is_link(lines: pa.Array, others: pa.Array) -> pa.Array:
            return pa.array(
                map(is_similar, lines.to_pylist(), others.to_pylist()), pa.bool_()
            )

        return pairs.withColumn("is_link", is_link("content", "hub_content"))

    def _fine_parities(self) -> DataFrame:
        distinct, bits = self.distinct, 64 * FINE_WORDS

        def parities(line: str) -> tuple[int, np.ndarray]:
            flips = np.bincount(distinct(line).view(np.int64) % bits, minlength=bits)
            return flips.sum(), np.packbits(flips.astype(np.uint8) & 1).view(np.int64)

        @F.arrow_udf("size bigint, fine array<bigint>")
        def bitmap(lines: pa.Array) -> pa.Array:
            kind = pa.struct({"size": pa.int64(), "fine": pa.list_(pa.int64())})
            return pa.array(map(parities, lines.to_pylist()), kind)

        return self.contents.select("item", bitmap("content").alias("bitmap")).select(
            "item", "bitmap.*"
        )
