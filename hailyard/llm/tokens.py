"""Encode texts as token ids, stored as little-endian unsigned 32-bit integers."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hailyard.llm.workers import WordCache

TOKEN_DTYPE = np.dtype("<u4")
CACHE_BYTES = 200_000_000
WORD_BATCH_SIZE = 256
SEPARATOR = "\N{SYMBOL FOR UNIT SEPARATOR}"

# A tokenizer ignores whitespace if encoding this text whole and word by word gives the same ids.
WHITESPACE_PROBE_TEXT = b" One two  three,\tfour .\n\n5 6 's\r\nseven\x0b\x0ceight "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """Encodes whole texts with a `tokenizers` definition, without special tokens or truncation.

    If the tokenizer ignores whitespace, each word is encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.separating, self.plain = self._load(), None
        self.separating.add_tokens([SEPARATOR])
        self.memo = WordCache(self._encode_words, CACHE_BYTES)
        self.ignores_spaces = self._by_word([WHITESPACE_PROBE_TEXT]) == [
            _encode_text(self.separating, WHITESPACE_PROBE_TEXT).tobytes()
        ]

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        ids = (
            self._by_word(texts)
            if self.ignores_spaces
            else list(map(self._at_once, texts))
        )
        pa.default_memory_pool().release_unused()
        return ids

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _at_once(self, text: bytes) -> bytes:
        """Encode a text in one call. If it contains the separator, fall back to a tokenizer without that token."""
        if SEPARATOR.encode() not in text:
            return _encode_text(self.separating, text).tobytes()
        self.plain = self.plain or self._load()
        return _encode_text(self.plain, text).tobytes()

    def _by_word(self, texts: list[bytes]) -> list[bytes]:
        """Encode texts word by word, splitting and joining in Arrow so Python handles each distinct word only once."""
        words = pc.ascii_split_whitespace(
            pa.array(texts, pa.large_binary()).view(pa.large_string())
        )
        dict_array = words.flatten().view(pa.large_binary()).dictionary_encode()
        ids = pa.array(
            self.memo(dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, ids.take(dict_array.indices)
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode each batch of words as one delimited text, or individually if any word contains the separator."""
        encoded = []
        for start in range(0, len(words), WORD_BATCH_SIZE):
            batch = words[start : start + WORD_BATCH_SIZE]
            ids = _encode_text(
                self.separating, SEPARATOR.encode().join([b"", *batch, b""])
            )
            offsets = TOKEN_DTYPE.itemsize * np.flatnonzero(
                ids == self.separating.token_to_id(SEPARATOR)
            )
            if len(offsets) == len(batch) + 1:
                encoded += map(
                    ids.tobytes().__getitem__,
                    map(
                        slice,
                        (offsets + TOKEN_DTYPE.itemsize).tolist(),
                        offsets[1:].tolist(),
                    ),
                )
            else:
                encoded += map(self._at_once, batch)
        return encoded


def _encode_text(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )
    return np.array(encoding.ids, TOKEN_DTYPE)
