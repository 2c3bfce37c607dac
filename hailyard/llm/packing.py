"""Pack documents into nearly full training sequences with balanced compute cost."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hailyard.llm.tables import row_key
from hailyard.llm.tokens import TOKEN_DTYPE, Encoder
from hailyard.llm.workers import cache_per_worker

PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            [
                "doc_id",
                "copy",
                "start",
                "length",
                "doc_tokens",
                "sequence_id",
                "offset",
            ],
            pa.int64(),
        ),
        "ids": pa.binary(),
    }
)
SEQUENCES_PER_POOL = 2**32


class Placement(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


class _Document(NamedTuple):
    doc_id: int | None
    copy: int
    ids: bytes

    @property
    def tokens(self) -> int:
        return len(self.ids) // TOKEN_DTYPE.itemsize


@dataclass(frozen=True)
class Packer:
    """Assigns documents, longest first, to the lowest-cost sequence with enough remaining capacity.

    A piece of n tokens that attend only to each other costs n + n^2 / `break_even`: attention takes as long as the rest
    of the model at `break_even` tokens, about six times the model's hidden size.
    """

    capacity: int = 2048
    break_even: float = 12_288
    least_cut: int = 16

    def cost(self, num_tokens: int) -> float:
        return num_tokens + num_tokens**2 / self.break_even

    def place(self, lengths: Sequence[int]) -> list[Placement]:
        """Place documents, starting with the minimum number of sequences and splitting only pieces that fit in none.

        A split piece fills the largest gap, and its remainder is requeued. Gaps under `least_cut` tokens aren't worth
        a split; if only those remain, a new sequence is opened.
        """
        queue = [
            (-length, doc_index, 0)
            for doc_index, length in enumerate(lengths)
            if length
        ]
        heapify(queue)
        used_tokens = [0] * math.ceil(sum(lengths) / self.capacity)
        costs = [0.0] * len(used_tokens)
        # Pieces are processed longest first, so a sequence that fits one piece also fits any later piece.
        eligible = []
        ineligible = [(0, seq_index) for seq_index in range(len(used_tokens))]
        placements = []
        while queue:
            negative_length, doc_index, start = heappop(queue)
            length = -negative_length
            while ineligible and ineligible[0][0] + length <= self.capacity:
                seq_index = heappop(ineligible)[1]
                heappush(eligible, (costs[seq_index], seq_index))
            if eligible:
                seq_index = heappop(eligible)[1]
            elif self.capacity - ineligible[0][0] >= max(
                1, min(self.least_cut, self.capacity)
            ):
                seq_index = heappop(ineligible)[1]
            else:
                seq_index = len(used_tokens)
                used_tokens.append(0)
                costs.append(0.0)
            placed_length = min(length, self.capacity - used_tokens[seq_index])
            placements.append(
                Placement(
                    doc_index, start, placed_length, seq_index, used_tokens[seq_index]
                )
            )
            used_tokens[seq_index] += placed_length
            costs[seq_index] += self.cost(placed_length)
            heappush(ineligible, (used_tokens[seq_index], seq_index))
            if placed_length < length:
                heappush(
                    queue, (placed_length - length, doc_index, start + placed_length)
                )
        return placements


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    packer: Packer = Packer(),
    pool_bytes: int = 2**22,
) -> DataFrame:
    """Pack documents, returning one row per piece: `doc_id, copy, start, length, doc_tokens, sequence_id, offset, ids`.

    Each document's `text` is tokenized and `eos_id` is appended. A piece holds `length` of the document's `doc_tokens`
    tokens, beginning at `start`, as little-endian 32-bit `ids`, and is placed at `offset` in its sequence. Documents
    are hash-partitioned into pools of about `pool_bytes` of text, each packed independently, so the result doesn't
    depend on the input partitioning. Sequence ids are unique but not consecutive.

    Null or empty text yields only `eos_id`, long text spans multiple sequences, and null ids are preserved. Duplicate
    rows are all packed and are distinguished by the zero-based `copy`. Other columns are ignored, and empty input
    returns no rows.
    """
    get_encoder = cache_per_worker(
        documents.sparkSession,
        Encoder,
        Path(tokenizer_path).read_text(encoding="utf-8"),
    )
    eos_bytes = eos_id.to_bytes(TOKEN_DTYPE.itemsize, "little")

    def tokenize_rows(rows: list[tuple]) -> list[_Document]:
        token_ids = get_encoder()([text for _, _, text in rows])
        return [
            _Document(doc_id, copy_index, ids + eos_bytes)
            for (doc_id, copy_index, _), ids in zip(rows, token_ids)
        ]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for pool_id, pool_rows in groupby(rows, itemgetter(0)):
            base_sequence_id = pool_id * SEQUENCES_PER_POOL
            for chunk in map(tokenize_rows, _chunk_by_bytes(pool_rows, 2 * pool_bytes)):
                placements = packer.place([document.tokens for document in chunk])
                yield _pieces(chunk, placements, base_sequence_id)
                base_sequence_id += 1 + max(
                    placement.sequence for placement in placements
                )

    documents = documents.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    total_bytes = documents.agg(
        F.sum(F.octet_length("text") + TOKEN_DTYPE.itemsize)
    ).first()[0]
    pool_id = F.pmod(row_key(), max(1, round((total_bytes or 0) / pool_bytes)))
    return (
        documents.select(pool_id.alias("pool"), "doc_id", F.col("text").cast("binary"))
        .repartition("pool")
        .sortWithinPartitions("pool", "doc_id", "text")
        .mapInArrow(pack_partition, from_arrow_schema(PIECE_SCHEMA))
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one training-ready row per sequence: `sequence_id, ids, piece_lengths`.

    Token ids are padded to `capacity`, unless the token count is already a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").cast("int").alias("tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        ),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(
        capacity
    )
    return sequences.select(
        "sequence_id",
        F.rpad(
            ids,
            padded_length * TOKEN_DTYPE.itemsize,
            F.lit(pad_id.to_bytes(TOKEN_DTYPE.itemsize, "little")),
        ).alias("ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )


def _chunk_by_bytes(rows: Iterable[tuple], max_bytes: int) -> Iterator[list[tuple]]:
    """Yield a pool's `doc_id, copy, text` rows in chunks of about `max_bytes`.

    A pool fits in one chunk unless it is skewed by very large documents or many duplicates.
    """
    chunk, chunk_bytes = [], 0
    for (_, doc_id, text), duplicates in groupby(rows):
        for copy_index, _ in enumerate(duplicates):
            if chunk_bytes >= max_bytes:
                yield chunk
                chunk, chunk_bytes = [], 0
            chunk.append((doc_id, copy_index, text))
            chunk_bytes += len(text) + TOKEN_DTYPE.itemsize
    yield chunk


def _pieces(
    documents: Sequence[_Document],
    placements: Sequence[Placement],
    base_sequence_id: int,
) -> pa.RecordBatch:
    rows = []
    for doc_index, start, length, seq_index, offset in sorted(
        placements, key=lambda piece: (piece.sequence, piece.offset)
    ):
        document = documents[doc_index]
        ids = document.ids[
            start * TOKEN_DTYPE.itemsize : (start + length) * TOKEN_DTYPE.itemsize
        ]
        rows.append(
            (
                document.doc_id,
                document.copy,
                start,
                length,
                document.tokens,
                base_sequence_id + seq_index,
                offset,
                ids,
            )
        )
    return pa.record_batch(list(map(list, zip(*rows))), schema=PIECE_SCHEMA)
