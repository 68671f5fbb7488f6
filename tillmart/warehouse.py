"""Storage for the warehouse layers. Published marts are a warehouse with only the star schema layer."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from copy import copy
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillmart.functions.fiscal import month_start
from tillmart.functions.parsing import read_period
from tillmart.model.definitions import STORED_STAR_VIEWS
from tillmart.operators.concurrency import run_concurrently
from tillmart.operators.joins import is_large
from tillmart.progress import Progress
from tillmart.schemas import FEED_COLUMNS, SCHEMAS, columns_of
from tillmart.settings import Settings
from tillmart.sources import files, swap
from tillmart.sources.raw import read_feed
from tillmart.sources.store import TableStore
from tillmart.sources.task_size import limit_task_size
from tillmart.staging.definitions import STAGING_DEFINITIONS
from tillmart.tables import Tables

# The partition columns of each large table. stg_sales and stg_voids are the ``sale`` and ``void``
# partitions of settled_lines, so both are written in a single pass over the raw POS rows.
LINE_PERIODS = ("fiscal_year", "month_start")
PARTITION_COLUMNS = {
    "settled_lines": ("disposition",),
    "fact_sales": LINE_PERIODS,
    "fact_voids": LINE_PERIODS[:1],
    "raw_gl_opex_monthly": ("month_start",),
    "stg_gl": ("month_start",),
    "fact_opex": ("month_start",),
}
TILL_STAGING_TABLES = ("stg_sales", "stg_voids")
QUARANTINE_TABLES = (
    "quarantine_pos",
    "quarantine_ledger",
    "quarantine_master_data",
    "quarantine_lines",
)

_SETTINGS_FILE = "_settings.toml"
_RAW_DIR_FILE = "_raw_dir.txt"


class Warehouse:
    """Reads and writes the raw, staging and star schema tables under one root directory, each in its own layout.

    ``raw_dir`` is an external landing directory whose feeds serve as the raw tables.
    The warehouse persists that path and the settings of its last build, so readers can omit both.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings | None = None,
        raw_dir: str | None = None,
    ):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.settings = settings or Settings.from_toml(
            files.read_text(spark, f"{root}/{_SETTINGS_FILE}")
        )
        self.raw_dir = (
            raw_dir or files.read_text(spark, f"{root}/{_RAW_DIR_FILE}") or None
        )
        self.progress = Progress(spark, f"{self.store.root}/_progress.json")

    def tables(self) -> Tables:
        """Return all tables as currently stored. Call again after a write, as a DataFrame caches its file listing."""
        names = [
            *(f"raw_{feed}" for feed in FEED_COLUMNS),
            "settled_lines",
            *QUARANTINE_TABLES,
            *SCHEMAS,
        ]
        readers = {name: lambda _, name=name: self._read(name) for name in names}
        partition_views = {
            name: STAGING_DEFINITIONS[name] for name in TILL_STAGING_TABLES
        }
        views = {
            **partition_views,
            "counted_lines": lambda tables: tables.settled_lines,
            **STORED_STAR_VIEWS,
        }
        return Tables({**readers, **views}, self.settings)

    def remember_origin(self) -> None:
        """Persist the settings and the raw table location for later readers of the warehouse."""
        files.write_text(
            self.spark, f"{self.store.root}/{_SETTINGS_FILE}", self.settings.to_toml()
        )
        raw_path = files.qualify_path(self.spark, self.raw_dir) if self.raw_dir else ""
        files.write_text(self.spark, f"{self.store.root}/{_RAW_DIR_FILE}", raw_path)

    @contextmanager
    def replacing(self, pattern: str = "*") -> Iterator[Self]:
        """Yield an empty temporary warehouse for writing and validating tables. On success, they replace this one's."""
        with swap.replacing(self.spark, self.store.root, pattern) as temp_dir:
            temp_warehouse = copy(self)
            temp_warehouse.store = type(self.store)(self.spark, temp_dir)
            yield temp_warehouse

    def replacing_months(self) -> AbstractContextManager[Self]:
        """Like ``replacing``, but for tables partitioned by month. Only the partitions written are overwritten."""
        return self.replacing("*.parquet/{month_start=*,fiscal_year=*/month_start=*}")

    def extending(self) -> AbstractContextManager[Self]:
        """Like ``replacing``, but append the written rows to unpartitioned tables."""
        return self.replacing("*.parquet/part-*")

    def write(self, name: str, df: DataFrame) -> None:
        """Write a table in place. Call inside ``replacing`` if readers must never see a partial write."""
        self.store.write(
            name, self._laid_out(name, df), PARTITION_COLUMNS.get(name, ())
        )

    def write_unpartitioned(self, name: str, df: DataFrame) -> None:
        """Write a table in place with its partition columns stored as regular columns.

        The table reads the same as a partitioned one, but does not support incremental updates.
        """
        self.store.write(name, self._with_periods(name, df))

    def write_all(self, dfs_by_name: Mapping[str, DataFrame]) -> None:
        """Write several tables concurrently."""
        run_concurrently(
            self.spark,
            (partial(self.write, name, df) for name, df in dfs_by_name.items()),
        )

    def copy_raw_tables(self) -> None:
        """Copy the external raw tables into the warehouse, so that incremental loads can be added to them."""
        source_tables = self.tables()
        with self.replacing() as temp_warehouse:
            temp_warehouse.write_all(
                {f"raw_{feed}": source_tables[f"raw_{feed}"] for feed in FEED_COLUMNS}
            )
        self.own_raw_tables()

    def own_raw_tables(self) -> None:
        """Switch to reading the raw tables from the warehouse instead of the external directory."""
        self.raw_dir = None
        self.remember_origin()

    def _laid_out(self, name: str, df: DataFrame) -> DataFrame:
        # A fact table that already has its period columns was read from a warehouse, so it is clustered by them.
        if (
            "month_start" not in PARTITION_COLUMNS.get(name, ())
            or "fiscal_year" in df.columns
        ):
            return self._with_periods(name, df)
        # In a large sales fact table, each task has enough rows to write its own file per month partition.
        if name == "fact_sales" and is_large(df):
            return self._with_periods(name, df)
        # Rebalance to coalesce small month partitions into single files and split large ones.
        return self._with_periods(name, df).hint("rebalance", "month_start")

    def _with_periods(self, name: str, df: DataFrame) -> DataFrame:
        month = (
            read_period("period")
            if name == "raw_gl_opex_monthly"
            else month_start("txn_date")
        )
        period_exprs = {
            "fiscal_year": self.settings.calendar.year("txn_date"),
            "month_start": month,
        }
        missing_columns = [
            column
            for column in PARTITION_COLUMNS.get(name, ())
            if column not in df.columns
        ]
        return df.withColumns(
            {column: period_exprs[column] for column in missing_columns}
        )

    def _read(self, name: str) -> DataFrame:
        if name.startswith("raw_"):
            feed = name.removeprefix("raw_")
            path = (
                f"{self.raw_dir}/{feed}.parquet"
                if self.raw_dir
                else self.store.path(name)
            )
            return read_feed(self.spark, path, feed)
        if name in QUARANTINE_TABLES:
            return self.store.read(name)
        if name == "settled_lines":
            return limit_task_size(
                self.store.read(
                    name, f"{SCHEMAS['stg_sales']}, copies bigint, disposition string"
                )
            )
        if "fiscal_year" in PARTITION_COLUMNS.get(name, ()):
            # Keep the partition columns in the schema so that reports filtered by period get partition pruning.
            partition_fields = (
                f"{column} {data_type}"
                for column, data_type in zip(
                    PARTITION_COLUMNS[name], ("string", "date")
                )
            )
            return limit_task_size(
                self.store.read(name, ", ".join([SCHEMAS[name], *partition_fields]))
            )
        return self.store.read(name, SCHEMAS[name]).select(columns_of(name))
