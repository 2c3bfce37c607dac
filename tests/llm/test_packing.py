import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hailyard.llm import queries
from hailyard.llm.packing import Packer, assemble_sequences, pack_documents
from hailyard.llm.tables import read
from hailyard.llm.tokens import TOKEN_DTYPE, resolve_tokenizer_path
from tests.compare import values
from tests.llm.corpus import make_documents, random_text, table, with_clashing_columns

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "\x0b",
        "\x1c",
        " ",
        "́",
        "'s",
        "'",
        "Σ",
        "İ",
        "1",
        "<|endoftext|>",
        ".",
    ]
)


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def assert_contiguous(spans, max_length):
    """Assert that `(group, start, length)` spans are contiguous and fit `max_length`. Return each group's total length."""
    end_offsets = defaultdict(int)
    for group, start, length in sorted(spans, key=lambda span: span[1]):
        assert start == end_offsets[group] and length > 0
        end_offsets[group] += length
    assert max(end_offsets.values(), default=0) <= max_length
    return end_offsets


@given(
    st.lists(st.integers(0, 300), max_size=40), st.integers(1, 100), st.integers(0, 20)
)
def test_packs_every_token_once_without_exceeding_capacity(
    lengths, capacity, min_split_length
):
    pieces = Packer(capacity, least_cut=min_split_length).place(lengths)
    packed_lengths = assert_contiguous(
        [(piece.document, piece.start, piece.length) for piece in pieces], 300
    )
    assert [packed_lengths[doc_index] for doc_index in range(len(lengths))] == lengths
    assert_contiguous(
        [(piece.sequence, piece.offset, piece.length) for piece in pieces], capacity
    )


def test_packer_prefers_lowest_cost_sequence_over_least_full():
    pieces = Packer(capacity=100, break_even=10).place([10, 35, 60, 35])
    assert {piece.document: piece.sequence for piece in pieces} == {
        2: 0,
        1: 1,
        3: 1,
        0: 1,
    }


def test_edge_case_documents_round_trip_through_packing(spark, vocabulary, ids_of):
    rng = Random(20)
    rows = [(doc_id, random_text(rng, rng.randrange(40))) for doc_id in range(60)]
    rows += [
        (60, None),
        (61, ""),
        (None, "no id"),
        (0, "same id"),
        (62, random_text(rng, 20_000)),
        *[rows[5]] * 400,
    ]
    input_df = with_clashing_columns(table(spark, "documents", rows))
    packed_dfs = [
        pack_documents(df, vocabulary, 1, Packer(64), 2000)
        for df in (input_df, input_df.repartition(5))
    ]
    pieces = packed_dfs[0].collect()
    assert Counter(pieces) == Counter(packed_dfs[1].collect())

    sequence_lengths = assert_contiguous(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 64
    )
    sequence_rows = assemble_sequences(packed_dfs[0], 64, pad_id=7).collect()
    sequences = {
        sequence_id: np.frombuffer(token_bytes, TOKEN_DTYPE)
        for sequence_id, token_bytes, _ in sequence_rows
    }
    for sequence_id, num_tokens in sequence_lengths.items():
        assert sequences[sequence_id][num_tokens:].tolist() == [7] * (
            0 if num_tokens.bit_count() == 1 else 64 - num_tokens
        )
    reconstructed = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        piece_tokens = sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
        reconstructed[
            piece.doc_id, piece.doc_tokens, piece["copy"]
        ] += piece_tokens.tolist()
    expected = Counter((doc_id, *ids_of(text)) for doc_id, text in rows)
    assert (
        Counter((key[0], *token_ids) for key, token_ids in reconstructed.items())
        == expected
    )


def test_packing_query_has_correct_checksums_and_low_padding(
    spark, sample_folder, ids_of
):
    token_ids = {
        doc_id: ids_of(text)
        for doc_id, text in values(
            read(spark, sample_folder, "documents"), "doc_id", "text"
        )
    }
    pieces = queries.packed_pieces(spark, sample_folder).collect()
    for piece in pieces:
        piece_tokens = np.array(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length],
            TOKEN_DTYPE,
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_tokens),
            len(token_ids[piece.doc_id]),
        )
    sequence_lengths = assert_contiguous(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 2048
    )
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, token_ids.values()))
        > 0.99 * 2048 * len(sequence_lengths)
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert values(pack_documents(make_documents(spark, []), vocabulary, 1)) == []
