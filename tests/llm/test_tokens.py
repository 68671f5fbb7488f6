"""Tests for encoding, token files and sequence packing, using direct tokenizer output as the reference."""

from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import TextGenerator, create_documents_df
from tillmart.errors import TillmartError
from tillmart.llm import tokens
from tillmart.llm.bin_plan import plan_bins
from tillmart.llm.packing import assemble_sequences, pack_documents
from tillmart.llm.token_files import read_token_files, write_token_files
from tillmart.llm.tokens import TextEncoder
from tillmart.sources import files

EDGE_CASE_STRINGS = [
    *" \n\t\r\x0b\x1c\0\x85\xa0  　'.!1aZéß語😀́",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(spark, tokenizer_file):
    return TextEncoder(spark, tokenizer_file, end_id=2)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(["left out", *texts])[1:])
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        [*ids_of(text), 2] for text in texts
    ]


def test_byte_level_tokenizer_encodes_each_distinct_piece_once(encoder, monkeypatch):
    cache_misses = []
    original_learn = tokens._CachedPieceEncoder._learn
    monkeypatch.setattr(
        tokens._CachedPieceEncoder,
        "_learn",
        lambda self, pieces: cache_misses.extend(pieces)
        or original_learn(self, pieces),
    )
    for _ in range(2):
        encoder.encode(pa.array([" quillop quillop", " quillop brastle"]))
    assert cache_misses == [b" quillop", b" brastle"]


def test_normalising_tokenizer_encodes_full_texts(spark, tokenizer_file):
    ids, offsets = TextEncoder(
        spark, str(Path(tokenizer_file).with_name("word_bpe_49k.json")), 7
    ).encode(pa.array(["Hello,  WORLD", "hello, world", None]))
    assert offsets.tolist() == [0, 4, 8, 9] and ids[:4].tolist() == ids[4:8].tolist()


def test_missing_tokenizer_error_includes_file_name(spark, tmp_path):
    with pytest.raises(TillmartError, match="absent.json"):
        TextEncoder(spark, f"{tmp_path}/absent.json", 0)


@pytest.fixture(scope="module")
def odd_rows():
    generator = TextGenerator()
    rows = [(-5, None), (0, ""), (1, "same"), (1, "same"), (2, generator.text(330_000))]
    return [
        *rows,
        *((doc_id, generator.text(doc_id % 90)) for doc_id in range(3, 400)),
        (None, "no id"),
    ]


def test_token_files_round_trip_in_order(spark, encoder, ids_of, odd_rows, tmp_path):
    write_token_files(
        create_documents_df(spark, odd_rows), f"{tmp_path}/tokens", encoder
    )
    expected = [[*ids_of(text), 2] for _, text in odd_rows]
    starts = accumulate(map(len, expected), initial=0)
    assert list(
        map(
            tuple,
            read_token_files(spark, f"{tmp_path}/tokens").orderBy("start").collect(),
        )
    ) == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(odd_rows, starts, expected)
    ]
    part_tables = [
        pyarrow.orc.read_table(file) for file in sorted(tmp_path.glob("tokens/*.orc"))
    ]
    assert pa.concat_tables(part_tables)["ids"].to_pylist() == expected


def test_token_files_have_indexed_stripes_and_support_predicate_pushdown(
    spark, encoder, tmp_path
):
    generator = TextGenerator()
    docs_df = create_documents_df(
        spark, ((doc_id, generator.text(12)) for doc_id in range(20_000))
    )
    write_token_files(docs_df, f"{tmp_path}/tokens", encoder, stripe_bytes=1024)
    _, path = files.resolve(spark, str(min(tmp_path.glob("tokens/*.orc"))))
    orc_file = getattr(spark._jvm, "org.apache.orc.OrcFile")
    reader = orc_file.createReader(
        path, orc_file.readerOptions(spark._jsc.hadoopConfiguration())
    )
    footer = " ".join(
        reader.rows().readStripeFooter(reader.getStripes()[0]).toString().split()
    )
    assert len(reader.getStripes()) > 1
    assert all(
        entry in footer
        for entry in ("ROW_INDEX column: 1", "BLOOM_FILTER_UTF8 column: 1", "DIRECT_V2")
    )
    filtered_df = read_token_files(spark, f"{tmp_path}/tokens").where("doc_id = 12345")
    assert (
        "EqualTo(doc_id,12345)"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
        and filtered_df.count() == 1
    )


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    """Pack items one at a time and return the sorted bin loads."""
    sorted_lengths = sorted(lengths, reverse=True)
    large_lengths = [length for length in sorted_lengths if 3 * length > capacity]
    bin_loads = []
    while large_lengths:
        bin_loads.append(large_lengths.pop(0))
        if paired_length := next(
            (length for length in large_lengths if bin_loads[-1] + length <= capacity),
            0,
        ):
            large_lengths.remove(paired_length)
            bin_loads[-1] += paired_length
    for length in (length for length in sorted_lengths if 3 * length <= capacity):
        if best_fit_load := max(
            (load for load in bin_loads if load + length <= capacity), default=0
        ):
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    return sorted(bin_loads)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_bin_plan_matches_sequential_packing(histogram):
    bin_loads, item_indices = Counter(), []
    for length, first_item, count, per_bin, first_bin, offset in plan_bins(
        histogram, 30
    ):
        item_indices += range(first_item, first_item + count)
        for bin_id in range(first_bin, first_bin + count // per_bin):
            assert bin_loads[bin_id] == offset
            bin_loads[bin_id] += per_bin * length
    assert sorted(item_indices) == list(range(sum(histogram.values())))
    assert sorted(bin_loads.values()) == pack_sequentially(
        list(Counter(histogram).elements()), 30
    )


def test_bin_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_bins({length: 10**12 // length for length in range(1, 1025)}, 1024))
        < 10_000
    )


def test_packed_sequences_preserve_all_document_tokens(
    spark, encoder, ids_of, odd_rows
):
    pieces_df = pack_documents(
        create_documents_df(spark, odd_rows), encoder, capacity=128
    )
    rows = pieces_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    expected = Counter()
    for doc_id, text in odd_rows:
        ids = [*ids_of(text), 2]
        boundaries = [0, *reversed(range(len(ids), 0, -128))]
        for piece_index, (start, end) in enumerate(pairwise(boundaries)):
            expected[doc_id, piece_index, start, *ids[start:end]] += 1
    assert (
        Counter((row.doc_id, row.piece, row.start, *row.ids) for row in rows)
        == expected
    )

    offsets = defaultdict(list)
    for row in rows:
        assert (
            sequences[row.sequence_id].ids[row.offset : row.offset + row.length]
            == row.ids
        )
        offsets[row.sequence_id].append(row.offset)
    assert all(
        sorted(offsets[sequence_id]) == sequence.offsets
        for sequence_id, sequence in sequences.items()
    )
    assert sorted(len(row.ids) for row in sequences.values()) == pack_sequentially(
        [row.length for row in rows], 128
    )
