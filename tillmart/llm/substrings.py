"""Exact substring deduplication by relative Lempel-Ziv parsing.

Words are delimited by ASCII whitespace, and a *window* is a fixed number of consecutive words. A word is a duplicate
if it lies in a window that also occurs at an earlier position in the corpus.

1. *Blocks.* Candidate spans, which may occur more than once, are split into blocks of bounded size. They are found
   with minimizers (``anchor``), each shared by about seven adjacent windows, so most of the corpus is pruned cheaply.
2. *Index.* Every window of every block is indexed. For each window of a block, the index gives one earlier block
   that contains it, if any. These are the block's references; no other block could reveal another duplicate.
3. *Parse.* Each block is factorized greedily, word by word, against its references and its own prefix. Factors at
   least one window long are the duplicate spans.

Hashes are used only to select candidates for comparison. A block references the nearest earlier block containing a
window rather than the first, so a passage found in a third of all documents forms a long chain instead of a hot key.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    isnotnull,
    lag,
    struct,
)

from tillmart.llm.arrays import (
    sizes_to_offsets,
    distinct,
    merge_ranges,
    rolling_hashes,
    runs,
    generate_salts,
    is_run_start,
)
from tillmart.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_rows,
    select_keyed_texts,
)
from tillmart.llm.lineage import settled, workspace
from tillmart.llm.tasks import Columns, make_arrow_udf, map_slices
from tillmart.llm.words import Words

BLOCK_WINDOWS = 256

_BLOCK = [*KEY_COLUMNS, "start"]
_BLOCK_TYPE = f"struct<{KEY_SCHEMA}, start int>"
_SPAN_SCHEMA = f"{KEY_SCHEMA}, start int, end int"
_CUT_TYPE = "struct<text string, n_words long, n_removed long, removed array<struct<start int, end int>>>"


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return each input row as a ``document`` struct, with its deduplicated ``text``, ``n_words`` and ``n_removed``.

    ``removed`` lists the duplicate spans as half-open ranges of word indices. The remaining text keeps its
    whitespace. Text without duplicates, including null text and text shorter than the window, is unchanged. Null ids
    sort last. Rows with the same id and text count as one document and are not deduplicated against each other.
    Empty input returns an empty DataFrame.
    """
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession) as materialize:
        blocks = materialize(
            _build_blocks(
                texts, materialize(_find_candidate_windows(texts, window)), window
            )
        )
        spans = settled(
            _spans_by_document(
                _factorize_blocks(
                    blocks, materialize(_find_block_references(blocks, window)), window
                )
            )
        )
    deduplicated = make_arrow_udf(_remove_spans, _CUT_TYPE)("document.text", "spans")
    return (
        select_keyed_rows(docs)
        .join(spans, KEY_COLUMNS, "left")
        .select("document", deduplicated.alias("cut"))
        .select("document", "cut.*")
    )


def _spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*KEY_COLUMNS).agg(
        collect_set(struct("start", "end")).alias("spans")
    )


def _merge_spans(spans: pa.ListScalar) -> list[tuple[int, int]]:
    if not spans.is_valid:
        return []
    starts, ends = merge_ranges(*(field.to_numpy() for field in spans.values.flatten()))
    return list(zip(starts.tolist(), ends.tolist()))


def _find_candidate_windows(texts: DataFrame, window: int) -> DataFrame:
    """For each document, return ``spans`` of window indices covering every window that is repeated in the corpus."""
    minimizers = map_slices(
        texts,
        partial(_compute_minimizers, window=window),
        f"anchor long, {_SPAN_SCHEMA}, repeats boolean",
    )
    counted = minimizers.withColumn(
        "holders", count("*").over(Window.partitionBy("anchor"))
    )
    return _spans_by_document(counted.where(col("repeats") | (col("holders") > 1)))


def _compute_minimizers(texts: pa.RecordBatch, window: int) -> Columns:
    """Return runs of windows with the same minimizer: a window's smallest n-gram hash, which equal windows share.

    ``repeats`` flags the runs that are already duplicate candidates within this batch. Only one run per minimizer
    needs to be matched against other batches, so the rest get unique salted keys.
    """
    words = Words.verbatim(texts["text"])
    ngram_size = max(1, 2 * window // 5)
    ngram_hashes = rolling_hashes(words.hashes(), ngram_size)
    ngrams_per_window = window - ngram_size + 1
    n_windows = max(len(ngram_hashes) - ngrams_per_window + 1, 0)
    min_hashes = ngram_hashes[:n_windows].copy()
    is_periodic = np.zeros(n_windows, bool)
    for offset in range(1, ngrams_per_window):
        np.minimum(
            min_hashes, ngram_hashes[offset : offset + n_windows], out=min_hashes
        )
        is_periodic |= (
            ngram_hashes[:n_windows] == ngram_hashes[offset : offset + n_windows]
        )

    window_starts = words.run_starts(window)
    text_indices, min_hashes = words.owners()[window_starts], min_hashes[window_starts]
    run_starts, run_lengths = runs(text_indices, min_hashes)
    text_indices, minimizers = text_indices[run_starts], min_hashes[run_starts]
    starts = window_starts[run_starts] - words.bounds[text_indices]
    _, first_indices, inverse, counts = np.unique(
        minimizers, return_index=True, return_inverse=True, return_counts=True
    )
    # Two windows in the same run can be equal only if the run is longer than ngrams_per_window or has a short period.
    may_repeat_itself = (run_lengths > ngrams_per_window) | np.logical_or.reduceat(
        is_periodic[window_starts], run_starts
    )
    keys = generate_salts(
        generate_salts(texts["id_order"].to_numpy()[text_indices])
        + run_starts.astype(np.uint64)
    )
    keys[first_indices] = minimizers[first_indices]
    return {
        "anchor": keys.view(np.int64),
        **{name: texts[name].take(text_indices) for name in KEY_COLUMNS},
        "start": starts,
        "end": starts + run_lengths,
        "repeats": may_repeat_itself | (counts[inverse] > 1),
    }


def _build_blocks(texts: DataFrame, candidates: DataFrame, window: int) -> DataFrame:
    """Return ``block`` and ``text``. Blocks sort in corpus order, and each candidate window starts in exactly one."""
    split_batch = partial(_split_into_blocks, window=window)
    blocks = map_slices(
        texts.join(candidates, KEY_COLUMNS),
        split_batch,
        f"block {_BLOCK_TYPE}, text string",
    )
    return blocks.dropDuplicates(["block"])


def _split_into_blocks(texts: pa.RecordBatch, window: int) -> Columns:
    words = Words.verbatim(texts["text"])
    blocks = {"block": [], "text": []}
    for key, first_word, spans in zip(
        texts.select(KEY_COLUMNS).to_pylist(), words.bounds, texts["spans"]
    ):
        for span_start, span_end in _merge_spans(spans):
            for start in range(span_start, span_end, BLOCK_WINDOWS):
                end = min(start + BLOCK_WINDOWS, span_end) + window - 1
                blocks["block"].append({**key, "start": start})
                blocks["text"].append(
                    words.passage(first_word + start, first_word + end)
                )
    return blocks


def _find_block_references(blocks: DataFrame, window: int) -> DataFrame:
    """Return (``block``, ``reference``) pairs.

    References within a batch are resolved locally, so only each window's first occurrence per batch is shuffled.
    """
    local_refs = map_slices(
        blocks,
        partial(_find_local_references, window=window),
        f"block {_BLOCK_TYPE}, reference {_BLOCK_TYPE}",
    )
    index = map_slices(
        blocks,
        partial(_find_first_occurrences, window=window),
        f"window_hash long, {KEY_SCHEMA}, start int",
    )
    by_hash = Window.partitionBy("window_hash").orderBy(*_BLOCK)
    cross_batch_refs = index.select(
        struct(*_BLOCK).alias("block"),
        lag(struct(*_BLOCK)).over(by_hash).alias("reference"),
    )
    return local_refs.union(cross_batch_refs.where(isnotnull("reference"))).distinct()


def _build_postings(
    blocks: pa.RecordBatch, window: int
) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """Return a batch's sorted block keys, and the hash and block index of every window, sorted by hash then block."""
    blocks = blocks.take(
        np.lexsort([field.to_numpy() for field in reversed(blocks["block"].flatten())])
    )
    words = Words.verbatim(blocks["text"])
    window_starts = words.run_starts(window)
    hashes = rolling_hashes(words.hashes(), window)[window_starts]
    order = np.argsort(hashes, kind="stable")
    return blocks["block"], hashes[order], words.owners()[window_starts[order]]


def _find_local_references(blocks: pa.RecordBatch, window: int) -> Columns:
    block_keys, hashes, block_indices = _build_postings(blocks, window)
    repeats = np.flatnonzero(is_run_start(block_indices) & ~is_run_start(hashes))
    block, reference = np.divmod(
        distinct(block_indices[repeats] * len(block_keys) + block_indices[repeats - 1]),
        len(block_keys),
    )
    return {"block": block_keys.take(block), "reference": block_keys.take(reference)}


def _find_first_occurrences(blocks: pa.RecordBatch, window: int) -> Columns:
    block_keys, hashes, block_indices = _build_postings(blocks, window)
    is_first = is_run_start(hashes)
    first_blocks = block_keys.take(block_indices[is_first])
    return {
        "window_hash": hashes[is_first].view(np.int64),
        **dict(zip(_BLOCK, first_blocks.flatten())),
    }


def _factorize_blocks(
    blocks: DataFrame, references: DataFrame, window: int
) -> DataFrame:
    """Return the factors of each block that are at least ``window`` words long.

    A block has no more references than windows, so the collected lists are bounded.
    """
    reference_texts = references.join(blocks.toDF("reference", "text"), "reference")
    dictionaries = reference_texts.groupBy("block").agg(
        collect_list("text").alias("references")
    )
    passages = array_append(coalesce("references", array()), col("text"))
    parses = blocks.join(dictionaries, "block", "left").select(
        "block", passages.alias("passages")
    )
    return map_slices(parses, partial(_parse_blocks, window=window), _SPAN_SCHEMA)


def _parse_blocks(parses: pa.RecordBatch, window: int) -> Columns:
    """Factorize the last of each row's ``passages`` against all preceding text in that row."""
    words = Words.verbatim(parses["passages"].flatten())
    _, symbols = words.vocabulary()
    passage_counts = parses["passages"].value_lengths().to_numpy()
    passage_indices = words.owners()
    window_starts = words.run_starts(window)
    rows = np.repeat(np.arange(len(parses)), passage_counts)[
        passage_indices[window_starts]
    ]
    keys = rolling_hashes(words.hashes(), window)[window_starts] + generate_salts(rows)
    _, first_indices, inverse = np.unique(keys, return_index=True, return_inverse=True)
    sources = np.arange(len(symbols))
    sources[window_starts] = window_starts[first_indices[inverse]]
    passage_ends = words.bounds[passage_indices + 1]

    factors = [
        (row, start - words.bounds[target], end - words.bounds[target])
        for row, target in enumerate(sizes_to_offsets(passage_counts)[1:] - 1)
        for start, end in _greedy_factors(
            symbols, sources, passage_ends, words.bounds[target], window
        )
    ]
    rows, starts, ends = np.array(factors, np.int64).reshape(-1, 3).T
    *key, offsets = parses["block"].take(rows).flatten()
    return {
        **dict(zip(KEY_COLUMNS, key)),
        "start": starts + offsets.to_numpy(),
        "end": ends + offsets.to_numpy(),
    }


def _greedy_factors(
    symbols: np.ndarray,
    sources: np.ndarray,
    passage_ends: np.ndarray,
    first_word: int,
    window: int,
) -> Iterator[tuple[int, int]]:
    """Yield the factors of at least ``window`` words in the passage that starts at ``first_word``.

    For each word, ``sources`` gives the first indexed occurrence of the window starting there, and ``passage_ends``
    gives the end of its passage. A standard parse would resume at the end of a factor and miss a repeat that
    straddles that boundary, so parsing resumes at the first window that crosses it.
    """
    end = passage_ends[first_word]
    candidates = first_word + np.flatnonzero(
        sources[first_word:end] < np.arange(first_word, end)
    )
    cursor = 0
    while cursor < len(candidates):
        start = candidates[cursor]
        source = sources[start]
        max_length = min(end - start, passage_ends[source] - source)
        mismatches = (
            symbols[start : start + max_length] != symbols[source : source + max_length]
        )
        length = mismatches.argmax() if mismatches.any() else max_length
        if length >= window:
            yield start, start + length
        cursor = candidates.searchsorted(start + max(length - window, 0) + 1)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list[dict]:
    words = Words.verbatim(texts)
    results = []
    for text, first_word, n_words, text_spans in zip(
        texts.to_pylist(), words.bounds, words.counts.tolist(), spans
    ):
        removed = _merge_spans(text_spans)
        if removed:
            boundaries = first_word + np.array([0, *np.ravel(removed), n_words])
            text = _join_word_runs(
                words,
                [
                    (start, end)
                    for start, end in boundaries.reshape(-1, 2)
                    if start < end
                ],
            )
        n_removed = sum(end - start for start, end in removed)
        results.append(
            {
                "text": text,
                "n_words": n_words,
                "n_removed": n_removed,
                "removed": removed,
            }
        )
    return results


def _join_word_runs(words: Words, ranges: list[tuple[int, int]]) -> str:
    """Concatenate the given word ranges, preserving the trailing whitespace of all but the last."""
    leading = [
        words.data[words.starts[start] : words.starts[end]]
        for start, end in ranges[:-1]
    ]
    return b"".join(
        [*leading, *(words.passage(start, end) for start, end in ranges[-1:])]
    ).decode()
