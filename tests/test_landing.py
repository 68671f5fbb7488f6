"""Test file landing against Python's built-in CSV reader and writer. All input files are synthetic."""

import csv
import gzip
import io
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.support.chains import make_messy_feeds
from tillmart.schemas import POS_COLUMNS
from tillmart.sources.store import TableStore

HEADER = "account_code,account_name,pl_group\n"


class LossyStore(TableStore):
    """TableStore that simulates data loss by writing at most one row."""

    def write(self, name, df, partition_by=()):
        super().write(name, df.limit(1), partition_by)


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 50)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def compute_expected_landing(lines):
    lines_by_file = defaultdict(list)
    for line_id, file_name, text in sorted(lines):
        if text.strip(" "):
            lines_by_file[file_name].append((line_id, text, next(csv.reader([text]))))
    for file_name, ((_, _, header), *rows) in lines_by_file.items():
        for line_id, text, fields in rows:
            is_malformed = len(fields) != len(header)
            record = {} if is_malformed else dict(zip(header[::-1], fields[::-1]))
            values = (record.get(column) or None for column in POS_COLUMNS)
            yield line_id, file_name, is_malformed, *values, (
                text if is_malformed else None
            )


def test_large_file_is_written_with_multiple_row_groups(spark, tmp_path):
    noise_df = spark.range(0, 400_000, 1, 1).selectExpr(
        *(f"xxhash64(id, {i}) as c{i}" for i in range(8))
    )
    TableStore(spark, str(tmp_path)).write("noise", noise_df)
    (part_file,) = tmp_path.rglob("part-*")
    assert pq.read_metadata(part_file).num_row_groups == 2
