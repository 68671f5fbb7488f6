"""Queries that run each operator with its production settings on a folder of ``<name>.parquet`` tables.

Texts and token ids are reported as checksums, so that results are cheap to store and to compare across runs.
"""

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    col,
    crc32,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
    xxhash64,
)

from tillmart.llm.corpus import text_or_empty
from tillmart.llm.decontamination import find_contamination
from tillmart.llm.near_duplicates import cluster_near_duplicates
from tillmart.llm.packing import pack_documents
from tillmart.llm.page_text import extract_main_text
from tillmart.llm.quality import fit_quality_rules, score_quality
from tillmart.llm.sharding import assign_shards
from tillmart.llm.substrings import remove_repeated_passages
from tillmart.llm.tasks import make_arrow_udf
from tillmart.llm.token_files import read_token_files, write_token_files
from tillmart.llm.tokens import TextEncoder
from tillmart.llm.top_k import quantise, top_k_products
from tillmart.sources.scratch import scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
# The minimum score at which a classifier predicts label 1.
DECISION_THRESHOLD = 0.3
# The number of folds and the index of the fold held out from training, for each classifier.
QUALITY_HOLD_OUT = 5, 0
TOXICITY_HOLD_OUT = 4, 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a classifier trained with one of five folds held out."""
    docs = read_table(spark, folder, "documents")
    rules = fit_quality_rules(
        docs, _read_training_labels(spark, folder, "quality", QUALITY_HOLD_OUT)
    )
    return _select_predictions(
        score_quality(docs.select("doc_id", "text"), rules), QUALITY_HOLD_OUT
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the ``documents`` table into 1024-token sequences and return the location of each document piece."""
    return packing_manifest(read_table(spark, folder, "documents"), tokenizer_dir)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 1024-token sequences and return the location of each document piece."""
    pieces = pack_documents(
        docs, _load_encoder(docs.sparkSession, tokenizer_dir, end_id=2), capacity=1024
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", _ids_crc32(), "sequence_id", "offset"
    )


def token_file_index(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files in a scratch folder, then read them back and summarise each document."""
    path = scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"),
        path,
        _load_encoder(spark, tokenizer_dir, end_id=0),
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", _ids_crc32()
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, after quantising to steps of 1/256."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantise("embedding", 256).alias("vector")
    )
    return top_k_products(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


NEAREST_VECTORS_SQL = """
with vectors as (
    select vec_id, [floor(256 * x::double) for x in embedding] as vector
    from embeddings
    where len([x for x in embedding if isfinite(x)]) = len(embedding)
), products as (
    select queries.vec_id as query_id, others.vec_id, list_dot_product(queries.vector, others.vector)::bigint as score
    from vectors as queries join vectors as others on queries.vec_id <> others.vec_id
    where queries.vec_id % 50 = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::integer as rank, vec_id, score
from products
qualify rank <= 5
"""


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated passages of at least 20 words, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text"), window=20
    )
    text_digest = sha2(trim(regexp_replace(text_or_empty(), r"\s+", " ")), 256)
    return deduplicated.select(
        "document.doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
with texts as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words from documents
), words as (
    select doc_id, generate_subscripts(words, 1) as place, unnest(words) as word from texts
), windows as (
    select doc_id, place, string_agg(word, ' ') over next_twenty as passage
    from words
    window next_twenty as (partition by doc_id order by place rows between current row and 19 following)
    qualify count(*) over next_twenty = 20
), repeats as (
    select doc_id, place from windows qualify row_number() over (partition by passage order by doc_id, place) > 1
), kept as (
    select doc_id, count(*) as n_kept, string_agg(word, ' ' order by place) as kept_text
    from words anti join (select doc_id, unnest(range(place, place + 20)) as place from repeats) using (doc_id, place)
    group by doc_id
)
select doc_id, len(words) as n_words, len(words) - coalesce(n_kept, 0) as n_removed,
    sha256(coalesce(kept_text, '')) as kept_sha256
from texts left join kept using (doc_id)
"""


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and closest match."""
    results = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    closest = array_min(
        transform("matches", lambda match: struct(match["edits"], match["item_id"]))
    )
    summary = {"n_items": size(array_distinct("matches.item_id")), "closest": closest}
    return results.withColumns(summary).select(
        "doc_id", "contaminated", "n_items", "closest.item_id", "closest.edits"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards with balanced row counts. Identical texts hash to the same ring position."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    balance_by = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, "text_hash", 16).select(
        "doc_id", "size", "text_crc32", balance_by, "shard", "slot", grown_shard
    )


def _is_held_out(hold_out: tuple[int, int]) -> Column:
    n_folds, held_out_fold = hold_out
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        held_out_fold
    )


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str, hold_out: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, folder, "labels").select(
        "doc_id", col(label_col).alias("label")
    )
    return labels.where(~_is_held_out(hold_out))


def _select_predictions(scored: DataFrame, hold_out: tuple[int, int]) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(hold_out).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _load_encoder(
    spark: SparkSession, tokenizer_dir: str | None, end_id: int
) -> TextEncoder:
    return TextEncoder(
        spark,
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}",
        end_id,
    )


def _ids_crc32() -> Column:
    """Return the CRC-32 of the ``ids`` column, encoded as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> list[int]:
        ids = id_lists.flatten().to_numpy().astype("<u4")
        return [
            zlib.crc32(row_ids)
            for row_ids in np.split(
                ids, id_lists.value_lengths().to_numpy().cumsum()[:-1]
            )
        ]

    return make_arrow_udf(compute_checksums, "long")("ids").alias("ids_crc32")
