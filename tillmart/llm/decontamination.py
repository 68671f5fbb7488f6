"""Detect documents that contain exact or fuzzy matches of benchmark items.

The items are indexed by ``edit_index`` in blocks of bounded size. Each block is broadcast and matched against the
whole corpus in one scan, so no text is shuffled. Word comparison ignores case and punctuation.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    isnotnull,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillmart.llm.arrays import to_binary_array, concat_ranges
from tillmart.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    key_columns,
    select_keyed_rows,
    select_keyed_texts,
)
from tillmart.llm.edit_index import EditIndex, Match
from tillmart.llm.lineage import Materializer, settled, workspace
from tillmart.llm.tasks import Columns, map_slices
from tillmart.llm.words import Words
from tillmart.operators.joins import broadcast_if_few_rows

_MATCH_COLUMNS = ("item_id", "start", "end", "edits")


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and search settings for matching passages to benchmark items."""

    # Maximum edit distance (inserted, deleted or replaced words) as a fraction of the item's word count.
    edit_share: float = 0.2
    # Minimum measured recall for passages at the maximum edit distance. Closer matches have higher recall.
    target_recall: float = 0.99
    # Longer items are split into equal chunks. A passage that matches the whole item matches at least one chunk.
    part_words: int = 128
    # Number of item words per broadcast block.
    block_words: int = 500_000

    def __post_init__(self):
        if not 0 <= self.edit_share <= 0.5:
            raise ValueError("edit_share must lie between 0 and 0.5")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` and ``matches`` against ``benchmark`` (``item_id``, ``text``).

    A match has the ``item_id``, the passage's ``start`` and ``end`` word offsets, and its exact number of ``edits``.
    Texts and items that are null or have no words never match. Ids may be null, duplicate rows get the same result,
    and duplicate items count once. Other columns are ignored. An empty benchmark flags no rows, and empty ``docs``
    produce an empty result.
    """
    joined = docs.select("doc_id", *key_columns()).join(
        _find_matches_by_document(docs, benchmark, config), KEY_COLUMNS, "left"
    )
    return joined.select(
        "doc_id",
        isnotnull("matches").alias("contaminated"),
        coalesce("matches", array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all columns."""
    contaminated = _find_matches_by_document(docs, benchmark, config).select(
        *KEY_COLUMNS
    )
    return (
        select_keyed_rows(docs)
        .join(broadcast_if_few_rows(contaminated), KEY_COLUMNS, "left_anti")
        .select("document.*")
    )


def _find_matches_by_document(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = benchmark.select(col("item_id").cast("long"), "text")
    with workspace(docs.sparkSession) as materialize:
        chunks = map_slices(
            items,
            partial(_chunk_items, part_words=config.part_words),
            "item_id long, words binary",
        )
        chunks = materialize(chunks.distinct())
        (word_bytes,) = chunks.agg(F.sum(length("words"))).first()
        num_blocks = max(math.ceil((word_bytes or 0) / 8 / config.block_words), 1)
        block_id = pmod(xxhash64("item_id", "words"), lit(num_blocks))
        block_matches = [
            _find_block_matches(docs, chunks.where(block_id == i), config, materialize)
            for i in range(num_blocks)
        ]
        matches = array_sort(collect_set(struct(*_MATCH_COLUMNS)))
        return settled(
            reduce(DataFrame.union, block_matches)
            .groupBy(*KEY_COLUMNS)
            .agg(matches.alias("matches"))
        )


def _chunk_items(items: pa.RecordBatch, part_words: int) -> Columns:
    words = Words.normalised(items["text"])
    chunk_counts = -(-words.counts // part_words)
    item_indices = np.repeat(np.arange(len(items)), chunk_counts)
    starts = (
        words.bounds[item_indices]
        + concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        * words.counts[item_indices]
        // chunk_counts[item_indices]
    )
    offsets = np.append(starts, words.bounds[-1])
    return {
        "item_id": items["item_id"].take(item_indices),
        "words": to_binary_array(words.hashes(), offsets),
    }


def _find_block_matches(
    docs: DataFrame, block: DataFrame, config: MatchConfig, materialize: Materializer
) -> DataFrame:
    chunks = block.toArrow().sort_by([("item_id", "ascending"), ("words", "ascending")])
    items = [np.frombuffer(words, np.uint64) for words in chunks["words"].to_pylist()]
    index = EditIndex.with_recall(items, config.edit_share, config.target_recall)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (index, chunks["item_id"].combine_chunks())
    )
    schema = f"{KEY_SCHEMA}, item_id long, start int, end int, edits int"
    matches = materialize(
        map_slices(
            select_keyed_texts(docs),
            partial(_search_block, block=broadcast_index),
            schema,
        )
    )
    broadcast_index.destroy()
    return matches


def _search_block(texts: pa.RecordBatch, block: Broadcast) -> Columns:
    index, item_ids = block.value
    words = Words.normalised(texts["text"])
    matches = np.array(list(index.search(words.hashes(), words.bounds)), np.int64)
    match_columns = Match(*matches.reshape(-1, len(Match._fields)).T)
    keys = {name: texts[name].take(match_columns.text) for name in KEY_COLUMNS}
    return {
        **keys,
        **match_columns._asdict(),
        "item_id": item_ids.take(match_columns.item),
    }
