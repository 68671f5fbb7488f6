"""Longest common subsequence (LCS) of two sequences in linear memory (Hirschberg, 1975)."""

from collections.abc import Iterator, Sequence

import numpy as np


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> set[int]:
    """Return the indices in ``left`` of a longest common subsequence of ``left`` and ``right``."""
    common_values = set(left).intersection(right)
    indices = [i for i, value in enumerate(left) if value in common_values]
    matched = _iter_lcs_indices(
        [left[i] for i in indices],
        [value for value in right if value in common_values],
        0,
    )
    return {indices[i] for i in matched}


def _iter_lcs_indices(left: list[int], right: list[int], offset: int) -> Iterator[int]:
    prefix_length = _common_prefix_length(left, right)
    yield from range(offset, offset + prefix_length)
    left = left[prefix_length:]
    right = right[prefix_length:]
    offset = offset + prefix_length
    suffix_length = _common_prefix_length(left[::-1], right[::-1])
    yield from range(offset + len(left) - suffix_length, offset + len(left))
    left = left[: len(left) - suffix_length]
    right = right[: len(right) - suffix_length]
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and right:
        mid = len(left) // 2
        split = int(
            np.argmax(
                _compute_lcs_lengths(left[:mid], right)
                + _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
            )
        )
        yield from _iter_lcs_indices(left[:mid], right[:split], offset)
        yield from _iter_lcs_indices(left[mid:], right[split:], offset + mid)


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _compute_lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    right_values = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_values == value))
        )
    return lengths
