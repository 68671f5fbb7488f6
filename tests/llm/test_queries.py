"""End-to-end tests for the operators with production settings and for the pipeline, run on full corpus directories."""

import html
import re
import struct
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from tests.llm.corpora import (
    TOXIC_WORDS,
    TextGenerator,
    create_documents_df,
    write_tables,
)
from tests.support.compare import assert_same_rows
from tillmart.llm import queries

SCORES_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
PIECES_SCHEMA = "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
SHARDS_SCHEMA = "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"


def read_column_by_id(corpus_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))


def crc32(token_ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["nearest_vectors", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(
            f"create view {table} as select * from '{sample_dir}/{table}.parquet'"
        )
    assert_same_rows(
        query(spark, sample_dir).collect(), connection.sql(statement).fetchall()
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [(queries.quality_scores, "quality", 5, 0)],
)
def test_both_classes_have_high_recall_on_held_out_fold(
    spark, large_sample_dir, query, label, folds, fold
):
    rows = query(spark, large_sample_dir).collect()
    labels = read_column_by_id(large_sample_dir, "labels", label)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[0, 0] > 12 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 12 * confusion_matrix[1, 0]
    )


@pytest.mark.parametrize(("query", "folds", "fold"), [(queries.quality_scores, 5, 0)])
def test_held_out_labels_are_excluded_from_training(
    spark, tmp_path, query, folds, fold
):
    labels = [
        (doc_id, 1, 1)
        for doc_id in range(50)
        if zlib.crc32(str(doc_id).encode()) % folds == fold
    ]
    corpus_dir = write_tables(
        tmp_path, documents=[(doc_id, "text") for doc_id in range(50)], labels=labels
    )
    assert not any(row.predicted for row in query(spark, corpus_dir).collect())


def test_checksums_match_token_ids_and_texts(spark, sample_dir, ids_of):
    texts = read_column_by_id(sample_dir, "documents", "text")
    token_checksums = {
        row.doc_id: row.ids_crc32
        for row in queries.token_file_index(spark, sample_dir).collect()
    }
    assert token_checksums == {
        doc_id: crc32([*ids_of(text), 0]) for doc_id, text in texts.items()
    }
    for row in queries.packed_pieces(spark, sample_dir).collect():
        assert row.ids_crc32 == crc32(
            [*ids_of(texts[row.doc_id]), 2][row.start : row.start + row.length]
        )
    sizes_and_checksums = {
        row.doc_id: (row.size, row.text_crc32)
        for row in queries.document_shards(spark, sample_dir).collect()
    }
    assert sizes_and_checksums == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }


def test_extracts_article_text_from_sample_pages(spark, large_sample_dir):
    expected = {}
    for page_id, page in read_column_by_id(large_sample_dir, "pages", "html").items():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        expected[page_id] = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
    assert (
        dict(
            queries.page_texts(spark, large_sample_dir)
            .select("page_id", "text")
            .collect()
        )
        == expected
    )


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Return a corpus directory, its document rows and the IDs each cleaning stage is expected to drop."""
    generator = TextGenerator()
    labels = [(doc_id, 1, int(doc_id % 6 == 0)) for doc_id in range(300)]
    rows = [
        (doc_id, generator.with_replaced(generator.prose(20), 5 * toxic, TOXIC_WORDS))
        for doc_id, _, toxic in labels
    ]
    item_text = generator.text(18)
    source_text = rows[1][1]
    rows += [
        (300, generator.with_replaced(generator.prose(20), 5, TOXIC_WORDS)),
        (301, source_text),
        (302, f"{source_text} more"),
        rows[2],
        (303, " ".join(source_text.split()[:40])),
        (304, f"Own start. {' '.join(source_text.split()[:60])} Own end."),
        (305, f"{generator.prose(5)} {item_text}"),
        (306, None),
        (307, ""),
        (None, generator.prose(9)),
        (308, generator.prose(20_000)),
    ]
    corpus_dir = write_tables(
        tmp_path_factory.mktemp("planted"),
        documents=rows,
        labels=labels,
        benchmark=[(1, item_text)],
    )
    return (
        corpus_dir,
        rows,
        [[*range(0, 300, 6), 300], [2, 301, 302, 307], [303], [305]],
    )
