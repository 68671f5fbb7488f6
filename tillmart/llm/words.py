"""Split batches of texts into words, stored as flat arrays to avoid per-word Python loops in tasks."""

import unicodedata
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillmart.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_offsets,
    mix64,
    concat_ranges,
)

_BYTES = [bytes([value]) for value in range(256)]
_IS_NOT_SPACE = bytes(not byte.isspace() for byte in _BYTES)
_IS_NOT_PUNCTUATION = bytes(byte.isalnum() or not byte.isascii() for byte in _BYTES)
_WIDE_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"

_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as offsets into a shared buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def verbatim(cls, texts: pa.Array) -> Self:
        """Split on ASCII whitespace without normalising. Null texts have no words."""
        return cls._split(texts, _IS_NOT_SPACE)

    @classmethod
    def normalised(cls, texts: pa.Array) -> Self:
        """Extract runs of letters, combining marks and digits after NFKC and case folding. Null texts have no words."""
        folded = [
            unicodedata.normalize("NFKC", text or "").casefold()
            for text in texts.to_pylist()
        ]
        cleaned = pc.replace_substring_regex(
            pa.array(folded, pa.large_string()), _WIDE_PUNCTUATION, " "
        )
        return cls._split(cleaned, _IS_NOT_PUNCTUATION)

    @classmethod
    def _split(cls, texts: pa.Array, is_word_byte: bytes) -> Self:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad with trailing spaces so ``hashes`` can read eight bytes from the start of any word.
        data = b" ".join([b"", *encoded, b" " * 8])
        in_word = np.frombuffer(data.translate(is_word_byte), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(
                starts, sizes_to_offsets([len(text) + 1 for text in encoded])
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches. Vectorised except for very long words."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(
            (blocks[self.starts] & _LOW_BYTES[sizes.clip(max=8)])
            + sizes.astype(np.uint64) * GOLDEN_GAMMA
        )
        active = np.flatnonzero(sizes > 8)
        for pos in range(8, _LONG_WORD_BYTES, 8):
            rest = sizes[active] - pos
            hashes[active] = mix64(
                hashes[active]
                + (blocks[self.starts[active] + pos] & _LOW_BYTES[rest.clip(max=8)])
            )
            active = active[rest > 8]
        hashes[active] = np.array(
            [xxh3_64_intdigest(self.passage(i, i + 1)) for i in active], np.uint64
        )
        return hashes

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words as bytes and each word's index into them."""
        boundaries = np.append(
            np.column_stack((self.starts, self.ends)), len(self.data)
        )
        words_and_separators = to_binary_array(
            np.frombuffer(self.data, np.uint8), boundaries
        )
        encoded = words_and_separators.take(
            np.arange(0, len(words_and_separators), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def passage(self, start: int, end: int) -> bytes:
        """Return words ``start`` to ``end`` (exclusive), including the separators between them."""
        return self.data[self.starts[start] : self.ends[end - 1]]

    def run_starts(self, length: int) -> np.ndarray:
        """Return the starting word index of each n-gram of ``length`` words. N-grams never span texts."""
        return concat_ranges(self.bounds[:-1], (self.counts - length + 1).clip(min=0))
