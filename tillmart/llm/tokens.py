"""Batch tokenization using a ``tokenizers`` file.

A byte-level BPE tokenizer encodes each word independently, and words repeat across a corpus. Texts are therefore split
at pre-tokenizer boundaries, and only pieces missing from the worker's cache are tokenized. The ids are identical to
those from encoding the full text. All other tokenizers fall back to full-text encoding.
"""

import json
import os
import string
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillmart.errors import TillmartError
from tillmart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    from_binary_array,
)
from tillmart.sources import files

# Per-worker cache limits on entry count and piece size. Each entry takes about 130 bytes of memory.
MAX_CACHED_PIECES = 600_000
MAX_CACHED_PIECE_BYTES = 32

_PIECES_PER_CALL = 256

# Byte classes. A piece always ends where whitespace follows a visible character, or punctuation follows a letter.
_OTHER, _LETTER, _MARK, _SPACE, _CONTROL = range(5)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[: ord(" ")] = _CONTROL
_BYTE_CLASSES[list(b" \n")] = _SPACE
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
# Exclude the punctuation used in special tokens, which must not be split.
_BYTE_CLASSES[[ord(char) for char in string.punctuation if char not in "<|>[]_"]] = (
    _MARK
)
_WIDE_SPACE_ENDINGS = np.zeros((256, 256), bool)
_WIDE_SPACE_ENDINGS[
    *zip(
        *(
            chr(code).encode()[-2:]
            for code in range(0x80, 0x3001)
            if chr(code).isspace()
        )
    )
] = True


class TextEncoder:
    """Tokenizes texts in Spark tasks, appending ``end_id`` to each and adding no other special tokens.

    The tokenizer file is read once, from any file system Spark supports, and broadcast. Paths with no scheme are local.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        uri = (
            tokenizer_file
            if ":" in tokenizer_file
            else f"file:{os.path.abspath(tokenizer_file)}"
        )
        definition = files.read_text(spark, uri)
        if not definition:
            raise TillmartError(f"there is no tokenizer at {tokenizer_file}")
        self.end_id = end_id
        self.dtype = np.min_scalar_type(
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        )
        self._definition = spark.sparkContext.broadcast(
            _BroadcastTokenizer(definition, self.dtype)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. Nulls are treated as empty."""
        ids, offsets = self._definition.value.encoder.encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _FullTextEncoder:
    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        self.tokenizer, self.dtype = tokenizer, dtype

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self.tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, self.dtype) for encoding in encodings]
        return np.concatenate(ids), sizes_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


class _CachedPieceEncoder:
    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        self.tokenizer, self.dtype = tokenizer, dtype
        self.known: dict[bytes, bytes] = {}
        # Byte-level vocabularies use one character per byte, so a token's length is its size in bytes.
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        is_split = _find_safe_splits(data.tobytes())
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        pieces = to_binary_array(data, split_offsets).dictionary_encode()
        encoded = pa.array(
            self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids, piece_offsets = from_binary_array(encoded.take(pieces.indices), self.dtype)
        return ids, piece_offsets[np.searchsorted(split_offsets, text_offsets)]

    def _look_up(self, pieces: np.ndarray) -> list[bytes]:
        if len(self.known) > MAX_CACHED_PIECES:
            # Evict the newest entries, since the pieces seen first tend to be the most frequent.
            self.known = dict(islice(self.known.items(), MAX_CACHED_PIECES * 2 // 3))
        encoded = list(map(self.known.get, pieces))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _PIECES_PER_CALL):
            indices = cache_misses[start : start + _PIECES_PER_CALL]
            for i, ids in zip(indices, self._learn(pieces[indices].tolist())):
                encoded[i] = ids
        return encoded

    def _learn(self, pieces: list[bytes]) -> list[bytes]:
        words = [piece.decode() for piece in pieces]
        (encoding,) = self.tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, self.dtype)
        byte_offsets = sizes_to_offsets([len(piece) for piece in pieces])
        token_offsets = np.searchsorted(
            sizes_to_offsets(self.token_bytes[ids]), byte_offsets
        )
        encoded = (
            to_binary_array(ids, token_offsets).to_numpy(zero_copy_only=False).tolist()
        )
        self.known.update(
            entry
            for entry in zip(pieces, encoded)
            if len(entry[0]) <= MAX_CACHED_PIECE_BYTES
        )
        return encoded


def _find_safe_splits(text: bytes) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(text)`` inclusive, true where a byte-level tokenizer always splits."""
    kinds = np.frombuffer(text.translate(_BYTE_CLASSES), np.uint8)
    data = np.frombuffer(text, np.uint8)
    is_split = np.zeros(len(text) + 1, bool)
    is_split[1:-1] = (kinds[:-1] < _SPACE) & (kinds[1:] == _SPACE) | (
        kinds[:-1] == _LETTER
    ) & (kinds[1:] == _MARK)
    after_multibyte = np.flatnonzero(is_split[1:] & (data > 127)) + 1
    is_split[after_multibyte] = ~_WIDE_SPACE_ENDINGS[
        data[after_multibyte - 2], data[after_multibyte - 1]
    ]
    return is_split


def _supports_piecewise_encoding(definition: dict) -> bool:
    """Check that splitting at safe boundaries preserves the token ids, and that the vocabulary covers every byte."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and all(map(_is_never_split, definition["added_tokens"]))
    )


def _is_never_split(added_token: dict) -> bool:
    is_context_sensitive = any(
        added_token[option] for option in ("single_word", "lstrip", "rstrip")
    )
    content = added_token["content"]
    return (
        content.isascii()
        and not is_context_sensitive
        and not _find_safe_splits(content.encode()).any()
    )


class _BroadcastTokenizer:
    """Broadcast payload. A worker caches it, along with its encoder, until it runs a task that does not use it."""

    def __init__(self, text: str, dtype: np.dtype):
        self.text, self.dtype = text, dtype

    @cached_property
    def encoder(self) -> _FullTextEncoder | _CachedPieceEncoder:
        # Default to single-threaded tokenization, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.text)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        impl = (
            _CachedPieceEncoder
            if _supports_piecewise_encoding(json.loads(tokenizer.to_str()))
            else _FullTextEncoder
        )
        return impl(tokenizer, self.dtype)
