"""Incremental Parquet tables that batch loads and streams update without rewriting existing data.

Each numbered batch writes its changes to its own directory and is committed once that directory is recorded in the
commit log. Committed batches are skipped on replay, giving exactly-once semantics. Whenever the latest ``FAN_IN``
directories each cover the same number of batches, they are compacted into one. Read and write amplification
therefore grow only logarithmically with the number of batches.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillmart.functions.money import TICKS_TYPE
from tillmart.operators.joins import (
    exclude_by_key_bitmap,
    broadcast_if_small,
    fits_broadcast,
    filter_by_key_bitmap,
)
from tillmart.operators.reshape import union_by_name
from tillmart.operators.summing import total
from tillmart.sources import files
from tillmart.sources.literals import create_small_dataframe
from tillmart.sources.store import PARQUET_OPTIONS, enable_concurrent_writers

ADDED = "added"
WITHDRAWN = "withdrawn"
NOTED = "noted"

FAN_IN = 4


class _BatchRange(NamedTuple):
    """The range of batches stored in one directory, treated as a single batch numbered ``last``."""

    last: int
    batches: int
    first: int

    @property
    def folder(self) -> str:
        return f"batches={self.batches}/batch_no={self.last}"


class BatchedTable:
    """An append-only table written in numbered batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.types = {
            field.name: field.dataType for field in StructType.fromDDL(schema)
        }
        self.columns = list(self.types)

    def add(self, batch_no: int, df: DataFrame) -> None:
        self._commit(batch_no, _with_change_type(df, ADDED))

    def added(self, batch_no: int) -> DataFrame:
        """Return the rows added by the given batch."""
        return self._read([_BatchRange(batch_no, 1, batch_no)], ADDED).select(
            self.columns
        )

    def current(self, before: int | None = None) -> DataFrame:
        """Return a snapshot of all committed batches, or only those numbered below ``before``."""
        return self._net(self._chain(before))

    def last_batch(self, before: int | None = None) -> int | None:
        return max(
            (batch_range.last for batch_range in self._chain(before)), default=None
        )

    def compact(self) -> None:
        """Compact all batch directories into one. The superseded directories can then be archived."""
        if len(ranges := self._chain()) > 1:
            self._merge(ranges, is_whole_table=True)

    def _net(self, ranges: Sequence[_BatchRange]) -> DataFrame:
        """Return the rows that result from applying the given batch ranges."""
        return self._read(ranges, ADDED).select(self.columns)

    def _commit(self, batch_no: int, changes_df: DataFrame) -> None:
        if (batch_range := _BatchRange(batch_no, 1, batch_no)) not in self._log():
            self._write(batch_range, changes_df)
        while (
            len(ranges := self._chain()) >= FAN_IN
            and ranges[0].batches >= ranges[FAN_IN - 1].batches
        ):
            self._merge(ranges[:FAN_IN], is_whole_table=len(ranges) == FAN_IN)

    def _merge(self, ranges: Sequence[_BatchRange], is_whole_table: bool) -> None:
        # Tombstones are only needed while there are older directories to apply them to.
        tombstones_df = self._read([] if is_whole_table else ranges, WITHDRAWN)
        merged_range = _BatchRange(
            ranges[0].last,
            sum(batch_range.batches for batch_range in ranges),
            ranges[-1].first,
        )
        self._write(
            merged_range,
            union_by_name([_with_change_type(self._net(ranges), ADDED), tombstones_df]),
        )

    def _write(self, batch_range: _BatchRange, changes_df: DataFrame) -> None:
        typed_df = changes_df.select(
            *(col(name).cast(dtype) for name, dtype in self.types.items()), "change"
        )
        enable_concurrent_writers(typed_df.sparkSession)
        writer = typed_df.write.options(
            **PARQUET_OPTIONS, partitionOverwriteMode="static"
        )
        writer.parquet(
            f"{self.path}/{batch_range.folder}", "overwrite", partitionBy="change"
        )
        files.write_text(
            self.spark, f"{self.path}/_log/{'_'.join(map(str, batch_range))}", ""
        )

    def _log(self) -> list[_BatchRange]:
        entries = files.glob(self.spark, f"{files.escape_glob(self.path)}/_log/*")
        return [
            _BatchRange(*map(int, entry.rpartition("/")[2].split("_")))
            for entry in entries
        ]

    def _chain(self, before: int | None = None) -> list[_BatchRange]:
        """Return the fewest ranges that cover the committed batches below ``before``, newest first."""
        ranges = []
        for batch_range in sorted(self._log(), reverse=True):
            if before is None or batch_range.last < before:
                ranges.append(batch_range)
                before = batch_range.first
        return ranges

    def _read(self, ranges: Sequence[_BatchRange], change_type: str) -> DataFrame:
        schema = f"{self.schema}, batches bigint, batch_no bigint, change string"
        paths = [
            f"{self.path}/{batch_range.folder}/change={change_type}"
            for batch_range in ranges
        ]
        if existing_paths := [path for path in paths if files.exists(self.spark, path)]:
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*existing_paths)
            )
        return create_small_dataframe(self.spark, [], schema)


class KeyedTable(BatchedTable):
    """A table in which a batch can also delete rows from earlier batches by key, using tombstones."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def change(self, batch_no: int, changes_df: DataFrame) -> None:
        """Commit rows whose ``change`` column is ``added``, ``withdrawn`` or ``noted``."""
        self._commit(batch_no, changes_df)

    def swap(self, batch_no: int, deletes: DataFrame, inserts: DataFrame) -> None:
        self.change(
            batch_no,
            union_by_name(
                [
                    _with_change_type(deletes, WITHDRAWN),
                    _with_change_type(inserts, ADDED),
                ]
            ),
        )

    def withdrawn(self, batch_no: int) -> DataFrame:
        """Return the rows deleted by the given batch."""
        return self._read([_BatchRange(batch_no, 1, batch_no)], WITHDRAWN).select(
            self.columns
        )

    def noted(self, batch_no: int) -> DataFrame:
        """Return the side-output rows stored with the given batch. They are excluded from table snapshots."""
        return self._read([_BatchRange(batch_no, 1, batch_no)], NOTED).select(
            self.columns
        )

    def matching(
        self, keys_df: DataFrame, keys: Sequence[str], before: int
    ) -> DataFrame:
        """Look up current rows by key without shuffling the rest of the table. May include false positives."""
        ranges = self._chain(before)
        return self._standing(
            filter_by_key_bitmap(self._read(ranges, ADDED), keys_df, keys), ranges
        )

    def _net(self, ranges: Sequence[_BatchRange]) -> DataFrame:
        return self._standing(self._read(ranges, ADDED), ranges)

    def _standing(self, df: DataFrame, ranges: Sequence[_BatchRange]) -> DataFrame:
        """Drop rows deleted by a later batch. Only rows that may match a tombstone are shuffled."""
        tombstones_df = self._read(ranges, WITHDRAWN).select(*self.keys, "batch_no")
        if fits_broadcast(tombstones_df):
            return self._without(df, tombstones_df)
        unmatched_df = exclude_by_key_bitmap(df, tombstones_df, self.keys).select(
            self.columns
        )
        return union_by_name(
            [
                unmatched_df,
                self._without(
                    filter_by_key_bitmap(df, tombstones_df, self.keys), tombstones_df
                ),
            ]
        )

    def _without(self, df: DataFrame, tombstones_df: DataFrame) -> DataFrame:
        right_df = broadcast_if_small(tombstones_df)
        keys_match = reduce(
            and_, (col(f"row.{key}") == col(f"gone.{key}") for key in self.keys)
        )
        is_later = col("gone.batch_no") > col("row.batch_no")
        return (
            df.alias("row")
            .join(right_df.alias("gone"), keys_match & is_later, "left_anti")
            .select(self.columns)
        )


class AggregateTable(BatchedTable):
    """A table of totals per key, updated with signed deltas in each batch. ``ticks`` lists the monetary columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: str,
        amount_cols: Sequence[str],
        ticks: Collection[str] = (),
    ):
        amount_fields = (
            f"{name} {TICKS_TYPE if name in ticks else 'bigint'}"
            for name in amount_cols
        )
        super().__init__(spark, path, ", ".join([key_schema, *amount_fields]))
        self.keys = self.columns[: -len(amount_cols)]
        self.amounts = amount_cols

    def add(self, batch_no: int, df: DataFrame) -> None:
        super().add(batch_no, total(df, self.keys, *self.amounts))

    def entries(self, before: int | None = None) -> DataFrame:
        """Return each directory's partial aggregates without summing them."""
        return super()._net(self._chain(before))

    def _net(self, ranges: Sequence[_BatchRange]) -> DataFrame:
        return total(super()._net(ranges), self.keys, *self.amounts)


def _with_change_type(df: DataFrame, change_type: str) -> DataFrame:
    return df.withColumn("change", lit(change_type))
