"""Pack tokenised documents into training sequences, splitting only those that exceed the sequence capacity.

Chunks longer than a third of the capacity are paired by greedy matching, and shorter ones fill the gaps by best fit.
Bin packing is planned globally from a histogram of chunk lengths. Each chunk's position then depends only on its
rank, so packing efficiency is independent of the number of executors.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    desc,
    flatten,
    monotonically_increasing_id,
    struct,
)

from tillmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    from_binary_array,
    concat_ranges,
)
from tillmart.llm.bin_plan import Placement, plan_bins
from tillmart.llm.lineage import materialize_to_parquet
from tillmart.llm.ordering import with_rank
from tillmart.llm.tasks import Columns, make_arrow_udf, map_slices
from tillmart.llm.tokens import TextEncoder
from tillmart.sources.literals import create_small_dataframe
from tillmart.sources.scratch import scratch_folder


def pack_documents(
    docs: DataFrame, encoder: TextEncoder, capacity: int = 1024
) -> DataFrame:
    """Tokenise and chunk documents, and assign each chunk to a training sequence.

    Returns one row per chunk: ``doc_id``, ``piece`` (chunk index), ``start`` (within the document), ``length``,
    ``ids``, ``sequence_id`` and ``offset``.

    Only documents longer than ``capacity`` are split, and every chunk after the first is full. A null or empty text
    gives one chunk containing only the end token. Every row is packed, including duplicates and rows with a null id.
    Other columns are dropped, and empty input gives empty output. The result reads its token ids from a new scratch
    directory.
    """
    chunk_fn = partial(_chunk_documents, encoder=encoder, capacity=capacity)
    texts = docs.select(col("doc_id").cast("long"), "text")
    chunks = map_slices(
        texts,
        chunk_fn,
        "doc_id long, piece int, start long, length long, packed_ids binary",
    )
    chunks = chunks.withColumn("piece_no", monotonically_increasing_id())
    chunks = materialize_to_parquet(chunks, scratch_folder(docs.sparkSession, "pieces"))
    token_ids = make_arrow_udf(
        partial(_unpack_token_ids, dtype=encoder.dtype), "array<int>"
    )("packed_ids")
    return chunks.join(_assign_sequence_offsets(chunks, capacity), "piece_no").select(
        "doc_id",
        "piece",
        "start",
        "length",
        token_ids.alias("ids"),
        "sequence_id",
        "offset",
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence: ``sequence_id``, ``ids`` and chunk start ``offsets``."""
    grouped = chunks.groupBy("sequence_id").agg(
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        flatten("pieces.ids").alias("ids"),
        col("pieces.offset").alias("offsets"),
    )


def _chunk_documents(
    docs: pa.RecordBatch, encoder: TextEncoder, capacity: int
) -> Columns:
    token_ids, offsets = encoder.encode(docs["text"])
    num_extra_chunks, remainders = np.divmod(np.diff(offsets) - 1, capacity)
    doc_indices = np.repeat(np.arange(len(docs)), num_extra_chunks + 1)
    chunk_indices = concat_ranges(np.zeros(len(docs), np.int64), num_extra_chunks + 1)
    ends = remainders[doc_indices] + 1 + chunk_indices * capacity
    lengths = ends.clip(max=capacity)
    return {
        "doc_id": docs["doc_id"].take(doc_indices),
        "piece": chunk_indices,
        "start": ends - lengths,
        "length": lengths,
        "packed_ids": to_binary_array(token_ids, sizes_to_offsets(lengths)),
    }


def _unpack_token_ids(packed_ids: pa.Array, dtype: np.dtype) -> pa.Array:
    token_ids, offsets = from_binary_array(packed_ids, dtype)
    return to_list_array(token_ids.astype(np.int32), offsets)


def _assign_sequence_offsets(chunks: DataFrame, capacity: int) -> DataFrame:
    """Return ``piece_no``, ``sequence_id`` and ``offset`` for each chunk.

    ``capacity`` bounds the size of both the collected histogram and the broadcast plan.
    """
    placements = plan_bins(dict(chunks.groupBy("length").count().collect()), capacity)
    plan = create_small_dataframe(
        chunks.sparkSession,
        placements,
        ", ".join(f"{name} long" for name in Placement._fields),
    )
    id_columns = ["doc_id", "piece", "piece_no"]
    ranked = with_rank(
        chunks.select("length", *id_columns), [desc("length"), *id_columns]
    )
    item_index = col("rank") - col("first_item")
    assigned = ranked.join(broadcast(plan), "length").where(
        (item_index >= 0) & (item_index < col("items"))
    )
    return assigned.select(
        "piece_no",
        (col("first_bin") + call_function("div", item_index, col("per_bin"))).alias(
            "sequence_id"
        ),
        (col("offset") + item_index % col("per_bin") * col("length")).alias("offset"),
    )
