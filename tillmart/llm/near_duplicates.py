"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Each text is a set of word shingles weighted by ``(1 + ln tf) * (1 + ln((N + 1) / df) / ln(N + 1))``, where N is the
number of distinct texts and df is how many contain the shingle. Boilerplate therefore gets no less than half the
weight of unique content, so a page stays similar to its copies even if it is copied a million times.

Signatures are computed by consistent weighted sampling. Candidate pairs that share an LSH band are verified by exact
weighted Jaccard similarity. A *cluster* is a connected component of the verified pairs.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
)

from tillmart.llm.arrays import to_binary_array, sizes_to_offsets
from tillmart.llm.bucket_links import SET_SCHEMA, find_similarity_components
from tillmart.llm.components import with_root
from tillmart.llm.corpus import (
    KEY_COLUMNS,
    key_columns,
    select_keyed_rows,
    text_or_empty,
)
from tillmart.llm.lineage import Materializer, settled, workspace
from tillmart.llm.shingles import (
    document_frequencies,
    assign_bundles,
    find_shared_shingles,
    extract_shingles,
)
from tillmart.llm.tasks import Columns, map_group_pairs
from tillmart.llm.weighted_sampling import band_keys
from tillmart.operators.joins import reset_partitioning

# Tolerance so that rounding error does not drop a pair that is exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. A pair with similarity J is missed with probability ``(1 - J ** rows) ** bands``.

    With the defaults, the false negative rate is three in a million at the threshold, and lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    rows: int = 4


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the id of the cluster's first document) and ``is_duplicate`` for each row.

    Matching ignores case and punctuation, and a text shorter than a shingle counts as one shingle. Texts without
    words, including nulls, only cluster with identical texts. Duplicate rows get the same result, and ``class_id``
    is null if all ids in the cluster are null. Other columns are ignored, and empty input gives empty output.
    """
    keyed = docs.select("doc_id", _digest(), struct(*key_columns()).alias("key"))
    return keyed.join(_get_cluster_representatives(docs, likeness), "digest").select(
        "doc_id",
        col("leader.doc_id").alias("class_id"),
        (col("key") != col("leader.key")).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the first document of each cluster with all its columns, exactly once even if its row is duplicated."""
    representative_keys = (
        _get_cluster_representatives(docs, likeness).select("leader.key.*").distinct()
    )
    return (
        select_keyed_rows(docs)
        .dropDuplicates(KEY_COLUMNS)
        .join(representative_keys, KEY_COLUMNS)
        .select("document.*")
    )


def _digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _get_cluster_representatives(
    docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Map each distinct text's ``digest`` to ``leader``, the ``key`` and ``doc_id`` of its cluster representative."""
    with workspace(docs.sparkSession) as materialize:
        texts = materialize(assign_bundles(_deduplicate_texts(docs)))
        components = find_similarity_components(
            _build_signatures(texts, likeness, materialize),
            likeness.threshold - _EPSILON,
            materialize,
        )
        members = with_root(
            texts.select("digest", "node", "holder"), components, "node", "root"
        )
        representatives = members.groupBy("root").agg(F.min("holder").alias("leader"))
        return settled(
            members.join(reset_partitioning(representatives), "root").select(
                "digest", "leader"
            )
        )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its first document (``holder``) and a ``node`` id.

    Partial aggregation combines duplicates before the shuffle.
    """
    doc_ref = struct(struct(*key_columns()).alias("key"), "doc_id")
    keyed = docs.select(
        _digest(), doc_ref.alias("holder"), text_or_empty().alias("text")
    )
    texts = keyed.groupBy("digest").agg(
        F.min("holder").alias("holder"), first("text").alias("text")
    )
    return texts.withColumns(
        {"node": monotonically_increasing_id(), "bytes": octet_length("text")}
    )


def _build_signatures(
    texts: DataFrame, likeness: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    corpus_size, text_bytes = texts.agg(count("*"), F.sum("bytes")).first()
    with workspace(texts.sparkSession) as materialize_temp:
        shared_shingles = materialize_temp(
            find_shared_shingles(texts, likeness.shingle_words, text_bytes or 0)
        )
        signature_fn = partial(
            _compute_bundle_signatures, corpus_size=corpus_size, likeness=likeness
        )
        return materialize(
            map_group_pairs(
                texts.select("bundle", "node", "text"),
                shared_shingles,
                ["bundle"],
                signature_fn,
                SET_SCHEMA,
            )
        )


def _compute_bundle_signatures(
    bundle: pa.RecordBatch,
    parcels: pa.RecordBatch,
    corpus_size: int,
    likeness: SimilarityConfig,
) -> Columns:
    """Compute shingle weights for a bundle of texts, and signatures for the texts that could have a near-duplicate.

    The fraction of a text's weight that comes from shared shingles is an upper bound on its similarity to any other.
    """
    hashes, term_freqs, offsets = extract_shingles(
        bundle["text"], likeness.shingle_words
    )
    doc_freqs = document_frequencies(hashes, parcels)
    weights = (
        (1 + np.log(term_freqs)) * (2 - np.log(doc_freqs) / np.log(corpus_size + 1))
    ).astype(np.float32)
    text_indices = np.repeat(np.arange(len(bundle)), np.diff(offsets))
    is_shared = doc_freqs > 1
    total_weights = np.bincount(text_indices, weights, len(bundle))
    shared_fraction = np.bincount(
        text_indices, weights * is_shared, len(bundle)
    ) / total_weights.clip(min=1)

    is_candidate = (shared_fraction >= likeness.threshold - _EPSILON) & (
        shared_fraction > 0
    )
    output_mask = is_shared & is_candidate[text_indices]
    output_offsets = sizes_to_offsets(
        np.bincount(text_indices[output_mask], minlength=len(bundle))[is_candidate]
    )
    candidate_spans = map(slice, offsets[:-1][is_candidate], offsets[1:][is_candidate])
    return {
        "node": bundle["node"].filter(is_candidate),
        "elements": to_binary_array(hashes[output_mask], output_offsets),
        "weights": to_binary_array(weights[output_mask], output_offsets),
        "weight": total_weights[is_candidate],
        "pivot_rank": 1 - shared_fraction[is_candidate],
        "buckets": [
            band_keys(hashes[span], weights[span], likeness.bands, likeness.rows)
            for span in candidate_spans
        ],
    }
