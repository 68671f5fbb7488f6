"""Word shingles and their exact document frequencies across the corpus.

Texts are processed in size-bounded groups called *bundles*. Each bundle's distinct shingle hashes are packed into
*parcels* (rows of binary arrays) and shuffled to the buckets that count them. Only shingles that occur in more than
one text are sent back. A shingle therefore costs eight bytes of shuffle, and even one that occurs in a third of all
texts is shuffled only once per bundle.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    find_sorted_indices,
    from_binary_array,
    rolling_hashes,
    runs,
)
from tillmart.llm.lineage import get_shuffle_partitions
from tillmart.llm.tasks import Columns, map_groups, map_partitions, map_slices
from tillmart.llm.words import Words

# The maximum amount of input text, in bytes, whose shingles are counted in one bucket.
BUCKET_BYTES = 8 * 1024 * 1024


class Shingles(NamedTuple):
    """The distinct shingles of each text, sorted by hash, with their occurrence counts in that text."""

    hashes: np.ndarray
    occurrences: np.ndarray
    bounds: np.ndarray


def extract_shingles(texts: pa.Array, shingle_words: int) -> Shingles:
    """Hash the n-grams of normalised words. A text shorter than ``shingle_words`` has one, or none without words."""
    words = Words.normalised(texts)
    word_hashes = words.hashes()
    ngram_hashes = rolling_hashes(word_hashes, shingle_words)
    hashes_per_text = [
        (
            np.sort(ngram_hashes[start : end - shingle_words + 1])
            if end - start >= shingle_words
            else rolling_hashes(word_hashes[start:end], max(end - start, 1))
        )
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())
    ]
    hashes = np.concatenate(hashes_per_text)
    text_indices = np.repeat(
        np.arange(len(texts)), [len(text_hashes) for text_hashes in hashes_per_text]
    )
    run_starts, occurrences = runs(text_indices, hashes)
    return Shingles(
        hashes[run_starts],
        occurrences,
        sizes_to_offsets(np.bincount(text_indices[run_starts], minlength=len(texts))),
    )


def assign_bundles(texts: DataFrame) -> DataFrame:
    """Add ``bundle``, the ``node`` of the first text in each size-bounded batch. Materialize the result before use."""

    def add_bundle_id(batch: pa.RecordBatch) -> Columns:
        return dict(
            zip(batch.column_names, batch.columns),
            bundle=pa.repeat(batch["node"][0], len(batch)),
        )

    return map_slices(
        texts, add_bundle_id, f"{texts.schema.toNullable().toDDL()}, bundle long"
    )


def find_shared_shingles(
    texts: DataFrame, shingle_words: int, text_bytes: int
) -> DataFrame:
    """For each ``bundle``, return parcels of its shingles that occur in two or more texts in the corpus.

    ``text_bytes`` is the total size of all texts. Use ``document_frequencies`` to decode the parcels.
    """
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    buckets = n_partitions * (text_bytes // (n_partitions * BUCKET_BYTES) + 1)
    partition_hashes = partial(
        _partition_shingle_hashes, shingle_words=shingle_words, buckets=buckets
    )
    parcel_schema = "bundle long, hashes binary, frequencies binary"
    parcels = map_partitions(
        texts.select("bundle", "text"), partition_hashes, f"bucket int, {parcel_schema}"
    )
    # Buckets are equal in size, so assign them round-robin. Hashing would give some tasks several times their share.
    return map_groups(
        parcels.repartitionById(n_partitions, "bucket"),
        ["bucket"],
        _shared_shingle_frequencies,
        parcel_schema,
    )


def document_frequencies(hashes: np.ndarray, parcels: pa.RecordBatch) -> np.ndarray:
    """Return the document frequency of each of a bundle's shingles, given all parcels for that bundle."""
    shared_hashes, _ = from_binary_array(parcels["hashes"], np.uint64)
    frequencies, _ = from_binary_array(parcels["frequencies"], np.int64)
    order = np.argsort(shared_hashes)
    return np.append(frequencies[order], 1)[
        find_sorted_indices(shared_hashes[order], hashes)
    ]


def _partition_shingle_hashes(
    slices: Iterator[pa.RecordBatch], shingle_words: int, buckets: int
) -> Iterator[Columns]:
    for batch in slices:
        bundle_ids = batch["bundle"].to_numpy()
        for start, count in zip(*runs(bundle_ids)):
            hashes = np.sort(
                extract_shingles(
                    batch["text"].slice(start, count), shingle_words
                ).hashes
            )
            run_starts, frequencies = runs(hashes)
            hashes = hashes[run_starts]
            bucket_ids = (hashes // ((2**64 - 1) // buckets)).astype(np.int32)
            bucket_starts, sizes = runs(bucket_ids)
            yield {
                "bucket": bucket_ids[bucket_starts],
                "bundle": np.full(len(sizes), bundle_ids[start]),
                "hashes": to_binary_array(hashes, sizes_to_offsets(sizes)),
                "frequencies": to_binary_array(
                    frequencies.astype(np.int32), sizes_to_offsets(sizes)
                ),
            }


def _shared_shingle_frequencies(parcels: pa.RecordBatch) -> Columns:
    hashes, offsets = from_binary_array(parcels["hashes"], np.uint64)
    partial_counts, _ = from_binary_array(parcels["frequencies"], np.int32)
    _, inverse = np.unique(hashes, return_inverse=True)
    frequencies = np.bincount(inverse, partial_counts).astype(np.int64)[inverse]
    shared_indices = np.flatnonzero(frequencies > 1)
    sizes = np.diff(np.searchsorted(shared_indices, offsets))
    output_offsets = sizes_to_offsets(sizes[sizes > 0])
    return {
        "bundle": parcels["bundle"].filter(sizes > 0),
        "hashes": to_binary_array(hashes[shared_indices], output_offsets),
        "frequencies": to_binary_array(frequencies[shared_indices], output_offsets),
    }
