"""Build document keys that tolerate null or duplicate ids, and sample labelled examples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, struct, xxhash64

from tillmart.operators.joins import filter_by_key_bitmap

# Non-null composite key that identifies a document and defines its sort order in the corpus.
KEY_COLUMNS = ["id_order", "variant"]
KEY_SCHEMA = "id_order long, variant long"

_NULL_ID_ORDER = 2**63 - 1
_SAMPLE_HASH_BUCKETS = 2**40


def key_columns() -> list[Column]:
    """Return the expressions for ``KEY_COLUMNS``. A 64-bit hash distinguishes texts with the same or a null id."""
    doc_id = col("doc_id").cast("long")
    variant = xxhash64(doc_id, text_or_empty())
    return [
        coalesce(doc_id, lit(_NULL_ID_ORDER)).alias("id_order"),
        variant.alias("variant"),
    ]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``KEY_COLUMNS`` and ``text`` of every row."""
    return docs.select(*key_columns(), "text")


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the ``KEY_COLUMNS`` and nest the original row in a ``document`` struct to avoid name collisions."""
    return docs.select(*key_columns(), struct("*").alias("document"))


def get_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for every labelled document.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, and those of null or unknown ids, are
    ignored. Each id is deduplicated to one example, using its maximum label and minimum text.
    """
    valid_labels = _get_valid_labels(labels)
    # Prefilter to keep unlabelled texts out of the shuffle. Cast ids to string so that all integer widths hash alike.
    candidates = filter_by_key_bitmap(
        docs.select("doc_id", text_or_empty().alias("text")),
        valid_labels,
        [col("doc_id").cast("string")],
    )
    return (
        candidates.groupBy("doc_id")
        .agg(F.min("text").alias("text"))
        .join(valid_labels, "doc_id")
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` rows of ``get_labelled_texts``, deterministically by a hash of the id."""
    valid_labels = _get_valid_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    hash_bucket = pmod(xxhash64("doc_id"), lit(_SAMPLE_HASH_BUCKETS))
    # Drop hashes far above the expected cutoff so that they are not shuffled to the task that applies the limit.
    fraction = (2 * max_examples + 100) / max(valid_labels.count(), 1)
    sampled = (
        valid_labels.where(hash_bucket < fraction * _SAMPLE_HASH_BUCKETS)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def _get_valid_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
