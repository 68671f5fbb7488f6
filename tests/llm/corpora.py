"""Helpers for building small test corpora. All words, toxic terms and pages are synthetic."""

import itertools
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillmart.sources.literals import create_small_dataframe

VOCABULARY = [
    "".join(syllables)
    for syllables in itertools.product(
        "ba de fi go lu ma né po ri sa tü vo".split(), repeat=3
    )
]
TOXIC_WORDS = [
    stem + suffix
    for stem in ("zorgl", "kwixx")
    for suffix in ("ub", "ish", "er", "ing", "y", "oid")
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "id_order variant document digest node root key spans cut start end rank part row page host path words lines "
    "statistics position arc turn count matches length piece norm shelf block label fold neighbours a.b"
).split()

_SCHEMAS = {
    "documents": pa.schema([("doc_id", pa.int64()), ("text", pa.string())]),
    "labels": pa.schema(
        [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
    ),
    "benchmark": pa.schema([("item_id", pa.int64()), ("text", pa.string())]),
    "pages": pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
    ),
    "embeddings": pa.schema(
        [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))]
    ),
}


class TextGenerator:
    """Generate reproducible random text from a seed."""

    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)

    def words(self, count: int) -> list[str]:
        return self.random.choices(VOCABULARY, k=count)

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def prose(self, num_sentences: int) -> str:
        return " ".join(
            f"{self.text(self.random.randint(4, 15)).capitalize()}."
            for _ in range(num_sentences)
        )

    def with_replaced(
        self, text: str, count: int, replacements: list[str] = VOCABULARY
    ) -> str:
        words = text.split()
        for index in self.random.sample(range(len(words)), count):
            words[index] = self.random.choice(replacements)
        return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text) rows, plus extra columns with conflicting names."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    )


def write_tables(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every corpus table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in _SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
