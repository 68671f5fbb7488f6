"""Find passages within a small edit distance of indexed items using CGK embeddings (Chakraborty et al., 2016).

Each embedding is a random walk over a word sequence: every step emits the current word, and a random bit derived
from the step and the word decides whether to advance. Walks over similar sequences quickly resynchronise after an
edit, so a small edit distance maps to a small Hamming distance, where sampling a few positions gives a
locality-sensitive hash (LSH).

Words are represented as 64-bit hashes. An edit is the insertion, deletion or substitution of one word.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np

from tillmart.errors import TillmartError
from tillmart.llm.arrays import (
    sizes_to_offsets,
    distinct,
    merge_ranges,
    mix64,
    concat_ranges,
    rolling_hashes,
    runs,
    generate_salts,
)

TABLES_PER_WALK = 4
PLACES_PER_TABLE = 3

_WALK_COUNTS = (4, 8, 16, 32, 64, 128, 256)
_NUM_PROBES = 400
_STEPS_PER_BATCH = 2**20
_LANES = 64
_END_SENTINEL = np.uint64(0)


class Match(NamedTuple):
    """A passage of a text, from word offset ``start`` to ``end``, at edit distance ``edits`` from an item."""

    text: int
    item: int
    edits: int
    start: int
    end: int


class EditIndex:
    """LSH index of non-empty items over ``num_walks`` embeddings. An n-word item allows ``edit_share * n`` edits."""

    def __init__(self, items: Sequence[np.ndarray], edit_share: float, num_walks: int):
        self.items = items
        self.edit_share = edit_share
        self.walks = num_walks
        ids_by_size = defaultdict(list)
        for item_id, item in enumerate(items):
            ids_by_size[len(item)].append(item_id)
        # Prefilter: each n-gram hash maps to a bitmask of the sizes (modulo _LANES) of the items that contain it.
        self.phrase_bits = min(22, (32 * sum(map(len, items))).bit_length() + 1)
        self.phrase_lanes = np.zeros(2**self.phrase_bits, np.uint64)
        self.tables = {}
        for size, item_ids in ids_by_size.items():
            words = np.array([items[item_id] for item_id in item_ids])
            self.phrase_lanes[
                self._slots(rolling_hashes(words.T, self._phrase_words(size)))
            ] |= _lane_mask(size)
            keys = np.concatenate(
                [self._keys(words[batch]) for batch in self._portions(len(words), size)]
            ).ravel()
            order = np.argsort(keys)
            self.tables[size] = (
                keys[order],
                np.repeat(item_ids, num_walks * TABLES_PER_WALK)[order],
            )

    @classmethod
    def with_recall(
        cls, items: Sequence[np.ndarray], edit_share: float, target_recall: float
    ) -> Self:
        """Build an index, doubling the number of walks until it reaches the target recall on maximally edited items."""
        for num_walks in _WALK_COUNTS:
            index = cls(items, edit_share, num_walks)
            if not items or index.measured_recall() >= target_recall:
                return index
        raise TillmartError(
            f"a recall of {target_recall} cannot be reached with an edit share of {edit_share}"
        )

    def measured_recall(self) -> float:
        rng = np.random.default_rng(0)
        probe_ids = rng.integers(len(self.items), size=_NUM_PROBES).tolist()
        texts = [
            _apply_random_edits(self.items[i], self._allowed(len(self.items[i])), rng)
            for i in probe_ids
        ]
        matches = self.search(
            np.concatenate(texts), sizes_to_offsets([len(text) for text in texts])
        )
        return (
            len(
                {match.text for match in matches if match.item == probe_ids[match.text]}
            )
            / _NUM_PROBES
        )

    def search(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[Match]:
        """Yield the closest verified match of each item in each text. Exact matches are never missed."""
        ngram_hits = {}
        for ngram_size in {self._phrase_words(size) for size in self.tables}:
            masks = self.phrase_lanes[self._slots(rolling_hashes(words, ngram_size))]
            ngram_hits[ngram_size] = np.flatnonzero(masks), masks[masks != 0]
        for size in self.tables:
            positions, masks = ngram_hits[self._phrase_words(size)]
            starts = self._plausible_starts(
                positions[masks & _lane_mask(size) != 0], size
            )
            if len(starts):
                yield from self._verified(
                    words, offsets, *self._collisions(words, offsets, starts, size)
                )

    def _allowed(self, size: int) -> int:
        return int(self.edit_share * size + 1e-9)

    def _phrase_words(self, size: int) -> int:
        """Return the n-gram size, at most 3, for which at least one n-gram must survive the allowed edits."""
        return min(3, size // (self._allowed(size) + 1))

    def _slots(self, ngram_hashes: np.ndarray) -> np.ndarray:
        return (ngram_hashes >> (64 - self.phrase_bits)).view(np.int64)

    def _plausible_starts(self, hit_positions: np.ndarray, size: int) -> np.ndarray:
        """Return candidate window starts, given the positions of n-gram hits for items of this size.

        One edit breaks at most n n-grams, so windows with too few hits cannot contain a match.
        """
        ngram_size = self._phrase_words(size)
        max_edits = self._allowed(size)
        min_hits = size - ngram_size + 1 - ngram_size * max_edits
        last_hits = hit_positions[min_hits - 1 :]
        earliest = (last_hits + ngram_size - size - max_edits).clip(min=0)
        latest = hit_positions[: len(last_hits)]
        starts, ends = merge_ranges(
            earliest[earliest <= latest], latest[earliest <= latest] + 1
        )
        return concat_ranges(starts, ends - starts)

    def _portions(self, count: int, size: int) -> Iterator[slice]:
        batch_size = max(_STEPS_PER_BATCH // (2 * size * self.walks), 1)
        return (
            slice(start, start + batch_size) for start in range(0, count, batch_size)
        )

    def _keys(self, sequences: np.ndarray) -> np.ndarray:
        """Compute each sequence's LSH key for every table. Walks run for two steps per word, the average needed."""
        count, size = sequences.shape
        num_steps = 2 * size
        walk_ids = np.arange(self.walks)
        multipliers = (generate_salts(np.arange(num_steps * self.walks)) | 1).reshape(
            num_steps, self.walks, 1
        )
        # The end sentinel always hashes to a zero bit, so a walk never advances past it.
        words = np.column_stack((sequences, np.full(count, _END_SENTINEL))).ravel()
        pointers = np.tile(np.arange(count) * (size + 1), (self.walks, 1))
        embeddings = np.empty((num_steps, self.walks, count), np.uint64)
        for step in range(num_steps):
            embeddings[step] = words[pointers]
            pointers += (embeddings[step] * multipliers[step]).view(np.int64) < 0
        salts = generate_salts(
            -2 - np.arange(self.walks * TABLES_PER_WALK * PLACES_PER_TABLE)
        )
        salts = salts.reshape(PLACES_PER_TABLE, TABLES_PER_WALK, self.walks)
        sampled = embeddings[(salts % num_steps).astype(np.int64), walk_ids]
        return mix64(sampled + salts[..., None]).sum(axis=0).reshape(-1, count).T

    def _collisions(
        self, words: np.ndarray, offsets: np.ndarray, starts: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item ids and window starts that share an LSH key, sorted by item and then start."""
        keys, item_ids = self.tables[size]
        pairs = []
        for batch in self._portions(len(starts), size):
            positions = starts[batch, None] + np.arange(size)
            text_ends = offsets[np.searchsorted(offsets, starts[batch], "right"), None]
            query_keys = self._keys(
                np.where(
                    positions < text_ends,
                    words.take(positions, mode="clip"),
                    _END_SENTINEL,
                )
            )
            hit_starts = np.searchsorted(keys, query_keys)
            hit_counts = np.searchsorted(keys, query_keys, "right") - hit_starts
            candidate_ids = item_ids[
                concat_ranges(hit_starts.ravel(), hit_counts.ravel())
            ]
            pairs.append(
                distinct(
                    candidate_ids * len(words)
                    + np.repeat(starts[batch], hit_counts.sum(axis=1))
                )
            )
        return np.divmod(np.sort(np.concatenate(pairs)), len(words))

    def _verified(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[Match]:
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        for first, count in zip(*runs(items, text_ids)):
            text_id, item = int(text_ids[first]), self.items[items[first]]
            text, hits = (
                words[offsets[text_id] : offsets[text_id + 1]],
                starts[first : first + count] - offsets[text_id],
            )
            regions = zip(
                *merge_ranges((hits - len(item)).clip(min=0), hits + 2 * len(item))
            )
            edits, start, end = min(
                _find_closest_passage(item, text[start:end], start)
                for start, end in regions
            )
            if edits <= self._allowed(len(item)):
                yield Match(text_id, int(items[first]), edits, start, end)


def _lane_mask(size: int) -> np.uint64:
    return np.uint64(1 << size % _LANES)


def _find_closest_passage(
    item: np.ndarray, words: np.ndarray, offset: int
) -> tuple[int, int, int]:
    """Return the exact minimum edit distance from the item to any passage of ``words``, with its start and end."""
    # Each dynamic programming cell is encoded as ``distance * edit_cost + passage start``.
    edit_cost = len(words) + 1
    row = np.arange(edit_cost)
    insertion_costs = row * edit_cost
    for mismatch_costs in (item[:, None] != words) * edit_cost:
        substitution_costs = row[:-1] + mismatch_costs
        row = row + edit_cost
        np.minimum(row[1:], substitution_costs, out=row[1:])
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    end = row.argmin()
    return (
        int(row[end] // edit_cost),
        int(offset + row[end] % edit_cost),
        int(offset + end),
    )


def _apply_random_edits(
    item: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a randomly edited copy of the item, padded on both sides with random words."""
    segments = [[word] for word in item]
    noise_words = generate_salts(rng.integers(2**62, size=3 * len(item)))
    for position in rng.choice(len(item), num_edits, replace=False):
        segments[position] = (
            [],
            [noise_words[position]],
            [noise_words[position], item[position]],
        )[rng.integers(3)]
    edited = np.array([word for segment in segments for word in segment], np.uint64)
    return np.concatenate(
        (noise_words[len(item) : 2 * len(item)], edited, noise_words[2 * len(item) :])
    )
