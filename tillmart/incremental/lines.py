"""Incrementally upsert till extracts into a table with one row per line key."""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    left,
    lit,
    struct,
    to_json,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tillmart.errors import IntegrityError, TillmartError
from tillmart.operators.concurrency import run_concurrently
from tillmart.operators.joins import (
    broadcast_if_small,
    estimated_bytes,
    is_large,
    join_null_safe,
)
from tillmart.operators.reshape import block_filter_pushdown, union_by_name
from tillmart.operators.summing import total
from tillmart.schemas import LINE_KEY, POS_COLUMNS, REJECTED_POS_SCHEMA
from tillmart.settings import Settings
from tillmart.sources.batched import ADDED, NOTED, WITHDRAWN, BatchedTable, KeyedTable
from tillmart.sources.literals import create_small_dataframe
from tillmart.sources.scratch import checkpoint_frame, temporary_table
from tillmart.staging.till_lines import (
    deduplicate_lines_single_pass,
    dedupe_sort_key,
    split_by_transactions,
    filter_by_disposition,
    classify_unique_lines,
    rejected_rows,
    deduplicate_lines,
    till_ticks,
    find_transactions_with_duplicates,
    with_line_values,
)

# Approximate limit on the transaction id ranges that a merge pushes down to the scan of the stored lines.
MAX_ID_RANGES = 16
_MAX_PREFIX_LENGTH = 24

# Looking up a large batch's transactions in the store takes two passes over the batch and a shuffle of its ids. That
# is cheaper than shuffling all stored keys only once the store is this many times as large as the batch.
LONG_HISTORY = 4

_NOT_REJECTED_FILTER = "disposition != 'rejected'"

_SCHEMA = """
    txn_id string, line_no int, source_file string, txn_ts timestamp_ntz, branch_code string, cashier string,
    item_code string, payment_type string, txn_type string, qty int, unit_price_incl decimal(18,2),
    discount_incl decimal(18,2), disposition string"""
_EXTRACT_SCHEMA = "source_file string, rows bigint, checksum decimal(38,0)"


class LoadCounts(NamedTuple):
    rows_read: int
    rows_rejected: int
    keys_inserted: int
    keys_updated: int


class SalesLineStore:
    """Store of all till lines loaded so far, deduplicated by the same rules as staging.

    Test and void lines are stored too, because they must still take precedence over lower-ranked duplicates.
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings = Settings()):
        self.spark = spark
        self.settings = settings
        self.table = KeyedTable(spark, f"{root}/lines", _SCHEMA, LINE_KEY)
        self.quarantine = BatchedTable(spark, f"{root}/quarantine", REJECTED_POS_SCHEMA)
        self.extracts = BatchedTable(spark, f"{root}/extracts", _EXTRACT_SCHEMA)

    def load(self, load_no: int, raw: DataFrame) -> LoadCounts:
        """Merge a load of complete extracts and quarantine its rejected rows.

        Loads are idempotent, so an interrupted one can be rerun. An extract that is redelivered, under
        the same load number or a new one, changes nothing and is not quarantined again. Reusing a load
        number for different rows raises an error.
        """
        self._require_latest(load_no)
        rows_read = self._register(load_no, raw)
        _, rows_rejected = run_concurrently(
            self.spark,
            [lambda: self.merge(load_no, raw), lambda: self._set_aside(load_no, raw)],
        )
        added = self.table.added(load_no).count()
        replaced = self.table.withdrawn(load_no).count()
        return LoadCounts(rows_read, rows_rejected, added - replaced, replaced)

    def receive(self, batch_no: int, raw: DataFrame) -> None:
        """Merge a streaming micro-batch and quarantine all its rejected rows.

        For a large batch, only the transactions flagged by the merge are parsed again to find the rejected rows.
        """
        if not is_large(raw):
            rejected = rejected_rows(raw)
            run_concurrently(
                self.spark,
                [
                    lambda: self.merge(batch_no, raw),
                    lambda: self.quarantine.add(batch_no, rejected),
                ],
            )
            return
        self.merge(batch_no, raw)
        flagged_txns = self.table.noted(batch_no)
        if not flagged_txns.isEmpty():
            _, raw = split_by_transactions(raw, flagged_txns)
        self.quarantine.add(batch_no, rejected_rows(block_filter_pushdown(raw)))

    def merge(self, batch_no: int, raw: DataFrame) -> None:
        """Upsert a batch: insert new lines, and replace a stored line when a higher-ranked duplicate arrives.

        For a large batch, also flag as ``NOTED`` each transaction that may have a rejected row, and always the null id.
        """
        self._require_latest(batch_no)
        is_first_batch = self.table.last_batch(before=batch_no) is None

        def compute_changes(df: DataFrame, transactions: DataFrame) -> DataFrame:
            if is_first_batch:
                return (
                    deduplicate_lines_single_pass(df, self.settings)
                    .where(_NOT_REJECTED_FILTER)
                    .withColumn("change", lit(ADDED))
                )
            return self._contest(
                df, self.of_same_transactions(transactions, before=batch_no)
            )

        if not is_large(raw):
            self.table.change(batch_no, compute_changes(raw, raw))
            return
        stored = self.table.current(before=batch_no)
        if not is_first_batch and estimated_bytes(
            stored
        ) > LONG_HISTORY * estimated_bytes(raw):
            stored = self.of_same_transactions(raw, before=batch_no)
        # Lines with no duplicate in the batch or the store are inserted without a shuffle.
        with temporary_table(
            find_transactions_with_duplicates(raw, stored)
        ) as duplicate_txns:
            unique_rows, duplicate_rows = split_by_transactions(raw, duplicate_txns)
            change_type = when(expr(_NOT_REJECTED_FILTER), ADDED).otherwise(NOTED)
            new_lines = classify_unique_lines(unique_rows, self.settings).withColumn(
                "change", change_type
            )
            flagged_txns = duplicate_txns.union(
                create_small_dataframe(self.spark, [(None,)], "txn_id string")
            )
            changes = [
                new_lines,
                compute_changes(duplicate_rows, duplicate_txns),
                flagged_txns.withColumn("change", lit(NOTED)),
            ]
            self.table.change(batch_no, union_by_name(changes))

    def of_same_transactions(self, df: DataFrame, before: int) -> DataFrame:
        """Return the stored lines of the transactions in ``df``, possibly with a few other complete transactions.

        The stored files are ordered by transaction or by load. When ids increase over time, filtering on a few
        id ranges therefore lets the Parquet scan skip older data that ``df`` does not reference.
        """
        txn_ids = df.select(trim("txn_id").alias("txn_id"))
        return self.table.matching(txn_ids, ["txn_id"], before).where(
            _build_id_range_filter(txn_ids.where("txn_id != ''"))
        )

    def valued(self, lines: DataFrame, *dispositions: str) -> DataFrame:
        """Compute line values and filter by disposition, returning the schema of the staged till tables."""
        return filter_by_disposition(
            with_line_values(lines, self.settings), *dispositions
        )

    def signed_changes(self, batch_no: int, *dispositions: str) -> DataFrame:
        """Return a batch's changed lines and their values, with ``sign`` 1 if added and -1 if withdrawn."""
        changes = (
            (1, self.table.added(batch_no)),
            (-1, self.table.withdrawn(batch_no)),
        )
        return union_by_name(
            self.valued(lines, *dispositions).withColumn("sign", lit(sign))
            for sign, lines in changes
        )

    def sales(self, before: int | None = None) -> DataFrame:
        """Return the stored sale and refund lines, equivalent to ``stg_sales`` over all loaded rows."""
        return self.valued(self.table.current(before), "sale")

    def verify(self, all_raw: DataFrame) -> None:
        """Raise ``IntegrityError`` unless the stored sales equal a full rebuild from all raw rows.

        The two sides are compared by a sum of row hashes per extract, which avoids a full shuffle of both.
        """
        rebuilt = self.valued(deduplicate_lines(all_raw, self.settings), "sale")
        row_hash = xxhash64(*rebuilt.columns).cast("decimal(20,0)")
        signed = union_by_name(
            lines.select(
                "source_file",
                lit(sign).alias("lines"),
                (row_hash * sign).alias("checksum"),
            )
            for sign, lines in ((1, self.sales()), (-1, rebuilt))
        )
        diffs = total(signed, ["source_file"], "lines", "checksum")
        if mismatch := diffs.where("lines != 0 or checksum != 0").first():
            raise IntegrityError(
                f"the stored lines of {mismatch.source_file} differ from a full rebuild"
            )

    def _contest(self, raw: DataFrame, stored: DataFrame) -> DataFrame:
        """Compute the upsert's changes: add new or higher-ranked lines and withdraw the stored lines they replace."""

        def select_candidates(lines: DataFrame, change_type: str) -> DataFrame:
            row = struct(
                dedupe_sort_key().alias("copy"),
                "disposition",
                lit(change_type).alias("change"),
            )
            return lines.select(*LINE_KEY, row.alias(change_type))

        incoming = deduplicate_lines_single_pass(raw, self.settings).where(
            _NOT_REJECTED_FILTER
        )
        joined = select_candidates(incoming, ADDED).join(
            select_candidates(stored, WITHDRAWN), list(LINE_KEY), "left"
        )
        upserts = joined.where("withdrawn is null or added.copy < withdrawn.copy")
        changes = upserts.select(*LINE_KEY, inline(array(ADDED, WITHDRAWN))).where(
            isnotnull("change")
        )
        return changes.select("*", "copy.*").select(*self.table.columns, "change")

    def _register(self, load_no: int, raw: DataFrame) -> int:
        """Record each extract's row count and checksum, or validate them on a rerun. Return the total row count."""
        checksum = F.sum(xxhash64(to_json(struct(*POS_COLUMNS))).cast("decimal(28,0)"))
        extracts = checkpoint_frame(
            raw.groupBy("source_file").agg(
                F.count("*").alias("rows"), checksum.alias("checksum")
            )
        )
        self.extracts.add(load_no, extracts)
        combined = extracts.union(self.extracts.added(load_no))
        if (
            mismatch := combined.groupBy(combined.columns)
            .count()
            .where("count = 1")
            .first()
        ):
            raise TillmartError(
                f"load {load_no} came before and differed in {mismatch.source_file}, so give this one a new number"
            )
        return extracts.agg(zeroifnull(F.sum("rows"))).first()[0]

    def _set_aside(self, load_no: int, raw: DataFrame) -> int:
        """Quarantine the rejected rows not seen in an earlier load, and return the load's total rejected count."""
        quarantined = broadcast_if_small(
            self.quarantine.current(before=load_no).distinct()
        )
        with temporary_table(rejected_rows(raw)) as rejected:
            self.quarantine.add(
                load_no,
                join_null_safe(rejected, quarantined, rejected.columns, "left_anti"),
            )
            return rejected.count()

    def _require_latest(self, batch_no: int) -> None:
        if batch_no < (last_batch_no := self.table.last_batch() or 0):
            raise TillmartError(
                f"load {last_batch_no} builds on load {batch_no}, so deliver the rows under a new number"
            )


def merge_loads(store: SalesLineStore, loads: dict[int, DataFrame]) -> DataFrame:
    """Merge loads in load number order, and report each load's counts and the cumulative sales after it."""
    money = store.settings.money
    sales = money.rounded(zeroifnull(F.sum(till_ticks(money)["net_sales_excl"])))
    reports = []
    for load_no, raw in sorted(loads.items()):
        counts = store.load(load_no, raw)
        reports.append(
            store.sales(before=load_no + 1).agg(
                lit(load_no).alias("load_no"),
                *(
                    lit(count).cast("long").alias(name)
                    for name, count in counts._asdict().items()
                ),
                F.count("*").alias("sales_lines"),
                sales.alias("sales"),
            )
        )
    return union_by_name(reports)


def _build_id_range_filter(txn_ids: DataFrame) -> Column:
    """Build a predicate that covers all the transaction ids with a few ranges.

    Ids are grouped by the longest prefix that gives few enough groups. An outlier therefore gets its own range
    instead of widening another one across the history in between. Prefix lengths are evaluated on groups of ids that
    differ only in their last three characters, so the ids themselves are scanned only once.
    """
    id_prefix = expr("left(txn_id, length(txn_id) - 3)").alias("stem")
    id_bounds = txn_ids.groupBy(id_prefix).agg(
        F.min("txn_id").alias("lowest"), F.max("txn_id").alias("highest")
    )
    with temporary_table(id_bounds.drop("stem")) as id_bounds:
        count_exprs = (
            f"approx_count_distinct(left(lowest, {n}), 0.2)"
            for n in range(_MAX_PREFIX_LENGTH)
        )
        prefix_length = max(
            n
            for n, count in enumerate(id_bounds.selectExpr(*count_exprs).first())
            if count <= MAX_ID_RANGES
        )
        ranges = (
            id_bounds.groupBy(left("lowest", lit(prefix_length)))
            .agg(F.min("lowest"), F.max("highest"))
            .collect()
        )
    return reduce(
        or_,
        (col("txn_id").between(min_id, max_id) for _, min_id, max_id in ranges),
        lit(False),
    )
