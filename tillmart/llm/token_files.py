"""Read and write token ids as ORC files, in document order.

ORC stores the ids with integer run-length encoding, in stripes that tasks can read in parallel. Each stripe has a row
index and a Bloom filter on ``doc_id``, so predicate pushdown on that column skips files, stripes and row groups.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from tillmart.llm.arrays import to_list_array
from tillmart.llm.corpus import KEY_COLUMNS, key_columns
from tillmart.llm.ordering import with_partition_offset
from tillmart.llm.tasks import Columns, map_partitions
from tillmart.llm.tokens import TextEncoder

_ROW_SCHEMA = "doc_id long, start_in_part long, n_tokens long, ids array<int>"


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    stripe_bytes: int = 32 * 1024 * 1024,
    index_stride: int = 1000,
) -> None:
    """Tokenize ``docs`` and write them to ``path``, which must not exist.

    Read in file name order, the output is sorted by ascending ``doc_id``, nulls last. A null or empty text encodes
    to just the end id. Duplicate rows are kept and extra columns are dropped. Empty input produces a directory
    that reads as empty. The row index has an entry every ``index_stride`` rows (minimum 1000).
    """
    keyed = docs.select(col("doc_id").cast("long"), "text", *key_columns())
    ordered = (
        keyed.repartitionByRange(*KEY_COLUMNS)
        .sortWithinPartitions(*KEY_COLUMNS)
        .select("doc_id", "text")
    )
    encoded = map_partitions(
        ordered, partial(_encode_part, encoder=encoder), _ROW_SCHEMA
    )
    orc_options = {
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": min(index_stride, 10_000),
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded.withColumn("part", spark_partition_id()).write.options(**orc_options).orc(
        path, compression="zstd"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``, without shuffling the token ids.

    Filters on ``doc_id`` are pushed down to the ORC indexes. Computing the offsets fully scans only two narrow columns.
    """
    df = with_partition_offset(
        spark.read.schema(f"{_ROW_SCHEMA}, part int").orc(path), col("n_tokens")
    )
    return df.select(
        "doc_id",
        (col("before_part") + col("start_in_part")).alias("start"),
        "n_tokens",
        "ids",
    )


def _encode_part(
    slices: Iterator[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[Columns]:
    tokens_written = 0
    for docs in slices:
        ids, offsets = encoder.encode(docs["text"])
        yield {
            "doc_id": docs["doc_id"],
            "start_in_part": tokens_written + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_list_array(ids.astype(np.int32), offsets),
        }
        tokens_written += len(ids)
