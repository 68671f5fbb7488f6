"""Two byte-level interpolated Kneser-Ney models of words, one per class, that back off to shared counts.

Each n-gram packs eight bytes into one integer, with the predicted byte last. Words are padded with seven leading
spaces and one trailing space, so a word's first n-grams are its prefixes and a stem is recognised with any suffix.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmart.llm.arrays import find_sorted_indices, flatten_bytes, concat_ranges, runs

ORDER = 8
DISCOUNT = 0.75


def extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of a binary array of words, and the index of the word each n-gram comes from."""
    left_pad, right_pad, separator = (
        pa.scalar(b" " * count, words.type) for count in (ORDER - 1, 1, 0)
    )
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(left_pad, words, right_pad, separator)
    )
    ngrams = np.ndarray(len(data), ">u8", data.tobytes() + bytes(ORDER), strides=(1,))
    counts = np.diff(offsets) - (ORDER - 1)
    return ngrams[concat_ranges(offsets[:-1], counts)].astype(np.uint64), np.repeat(
        np.arange(len(words)), counts
    )


def compute_probabilities(
    ngrams: np.ndarray, counts: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Compute, per class, the probability of each query n-gram's last byte given the preceding bytes.

    ``ngrams`` must be sorted, and ``counts`` has one row per class. Only the highest order is class-specific. Lower
    orders use continuation counts pooled over both classes: the number of distinct bytes seen before an n-gram.
    """
    lower_orders = []
    seen = ngrams[counts.any(axis=0)]
    for order in range(ORDER - 1, 0, -1):
        seen, continuation_counts = np.unique(
            seen & (256**order - 1), return_counts=True
        )
        lower_orders.append((order, seen, continuation_counts))
    shared_probs = np.full(len(queries), 1 / 256)
    for order, seen, continuation_counts in reversed(lower_orders):
        shared_probs = _interpolate(
            seen, continuation_counts, queries & (256**order - 1), shared_probs
        )
    return np.array(
        [
            _interpolate(ngrams, class_counts, queries, shared_probs)
            for class_counts in counts
        ]
    )


def _interpolate(
    ngrams: np.ndarray, counts: np.ndarray, queries: np.ndarray, lower_probs: np.ndarray
) -> np.ndarray:
    contexts, totals, backoff = _compute_context_stats(ngrams, counts)
    context_indices = find_sorted_indices(contexts, queries >> 8)
    discounted = np.append((counts - DISCOUNT).clip(min=0), 0)[
        find_sorted_indices(ngrams, queries)
    ]
    return (
        discounted / np.append(totals, 1)[context_indices]
        + np.append(backoff, 1)[context_indices] * lower_probs
    )


def _compute_context_stats(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct contexts, their total counts (clipped to at least 1) and their backoff weights."""
    starts, _ = runs(ngrams >> 8)
    totals = np.add.reduceat(counts, starts).clip(min=1)
    return (
        ngrams[starts] >> 8,
        totals,
        1 - np.add.reduceat((counts - DISCOUNT).clip(min=0), starts) / totals,
    )


@dataclass(frozen=True)
class LikelihoodRatios:
    """Lookup tables giving ``ln P(class 1) - ln P(class 0)`` for any n-gram.

    For an n-gram unseen in both classes, the shared lower orders cancel, leaving only its context's backoff weights.
    ``by_ngram`` and ``by_context`` have a trailing 0 as the default for missing keys.
    """

    ngrams: np.ndarray
    by_ngram: np.ndarray
    contexts: np.ndarray
    by_context: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> Self:
        (contexts, _, backoff_0), (_, _, backoff_1) = (
            _compute_context_stats(ngrams, row) for row in counts
        )
        probs_0, probs_1 = compute_probabilities(ngrams, counts, ngrams)
        return cls(
            ngrams,
            _log_ratio(probs_1, probs_0),
            contexts,
            _log_ratio(backoff_1, backoff_0),
        )

    def of_words(self, words: pa.Array) -> np.ndarray:
        """Return the log-likelihood ratio of each word."""
        ngrams, word_indices = extract_ngrams(words)
        unique, inverse = np.unique(ngrams, return_inverse=True)
        indices = find_sorted_indices(self.ngrams, unique)
        ratios = np.where(
            indices >= 0,
            self.by_ngram[indices],
            self.by_context[find_sorted_indices(self.contexts, unique >> 8)],
        )
        return np.bincount(word_indices, ratios[inverse], len(words))


def _log_ratio(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return np.append(np.log(numerators / denominators), 0).astype(np.float32)
