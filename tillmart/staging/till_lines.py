"""Parse, validate and deduplicate raw POS rows into one row per transaction line.

The order of the rules matters. Invalid rows are rejected first, so that they never displace a valid
duplicate. Each line is then deduplicated, and only the retained row determines whether the line is a
test, a void or a sale.

For large tables, only the key columns are fully shuffled, to find the transactions with duplicate lines. Only those
transactions are then sorted and shuffled. All other rows are cleaned in their input partitions and keep their order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from tillmart.functions.columns import reusable
from tillmart.functions.money import Money, whole_cents
from tillmart.functions.parsing import read_amount, read_integer, read_till_time
from tillmart.functions.text import clean_branch_code, clean_code, tidy
from tillmart.operators.counting import (
    find_duplicate_numbers,
    find_duplicate_numbers_bounded,
)
from tillmart.operators.dedupe import deduplicate, deduplicate_with_counts, sort_key
from tillmart.operators.joins import (
    exclude_by_key_bitmap,
    is_large,
    filter_by_key_bitmap,
)
from tillmart.operators.reshape import block_filter_pushdown, union_by_name
from tillmart.schemas import LINE_KEY, POS_COLUMNS, columns_of
from tillmart.settings import Settings
from tillmart.sources.task_size import (
    has_oversized_tasks,
    limit_task_size,
    estimate_task_count,
)

SALE, REFUND, VOID = "SALE", "REFUND", "VOID"

# Deduplication keeps the row that sorts first on these columns, in ascending order.
DEDUPE_ORDER = (
    "source_file",
    "txn_ts",
    "branch_code",
    "cashier",
    "item_code",
    "payment_type",
    "txn_type",
    "qty",
    "unit_price_incl",
    "discount_incl",
)
_NULLABLE_COLUMNS = ("payment_type",)


@reusable
def _typed_columns() -> tuple[Column, ...]:
    parsers = {
        "txn_id": tidy,
        "line_no": read_integer,
        "branch_code": clean_branch_code,
        "cashier": tidy,
        "item_code": clean_code,
        "payment_type": tidy,
        "txn_type": clean_code,
        "qty": read_integer,
        "unit_price_incl": read_amount,
        "discount_incl": read_amount,
    }
    return read_till_time("txn_datetime").alias("txn_ts"), *(
        parse(name).alias(name) for name, parse in parsers.items()
    )


@reusable
def reject_reason() -> Column:
    """Return the first rejection reason that applies to a parsed row, or null if the row is valid."""
    return (
        when(isnull("txn_id") | isnull("line_no"), "bad_key")
        .when(isnull("txn_ts"), "bad_time")
        .when(
            isnull("branch_code") | isnull("cashier") | isnull("item_code"),
            "blank_code",
        )
        .when(
            isnull("qty") | isnull("unit_price_incl") | isnull("discount_incl"),
            "bad_number",
        )
        .when(col("txn_type").isin(SALE, REFUND, VOID), None)
        .otherwise("bad_type")
    )


def type_rows(raw: DataFrame, *carried: Column | str) -> DataFrame:
    """Parse raw rows into typed columns and add a rejection ``reason`` (null for valid rows).

    ``carried`` lists additional expressions over the raw row to pass through.
    """
    return raw.select(*_typed_columns(), "source_file", *carried).withColumn(
        "reason", reject_reason()
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the invalid raw rows with their original values and first rejection reason."""
    parsed_df = type_rows(raw, struct(*POS_COLUMNS).alias("raw"))
    return parsed_df.where(isnotnull("reason")).select("reason", "raw.*", "source_file")


def dedupe_sort_key() -> Column:
    """Return the sort key for deduplication. The duplicate with the lowest key is kept."""
    return sort_key(DEDUPE_ORDER, _NULLABLE_COLUMNS)


def deduplicate_lines(raw: DataFrame, settings: Settings, *carried: str) -> DataFrame:
    """Return one row per line with a ``disposition``: ``sale`` (including refunds), ``void``, ``test`` or ``rejected``.

    Rejected rows are ranked last instead of being dropped first, because Spark would push that filter
    down and parse every field twice. A line is ``rejected`` only if all its duplicates are. ``carried``
    names additional columns of ``raw`` to pass through.
    """
    if not is_large(raw):
        return deduplicate_lines_single_pass(raw, settings, *carried)
    unique_df, candidates_df = split_by_transactions(
        raw, find_transactions_with_duplicates(raw)
    )
    return union_by_name(
        [
            classify_unique_lines(unique_df, settings, *carried),
            deduplicate_lines_single_pass(candidates_df, settings, *carried),
        ]
    )


def deduplicate_lines_with_counts(raw: DataFrame, settings: Settings) -> DataFrame:
    """Deduplicate lines and record each line's raw row count in ``copies``, for row count reconciliation.

    Rejected rows are grouped separately per source file, so ``copies`` sums to the raw row count.
    """
    if not is_large(raw):
        return _deduplicate_and_count(raw, settings)
    unique_df, candidates_df = split_by_transactions(
        raw, find_transactions_with_duplicates(raw)
    )
    counted_df = _deduplicate_and_count(candidates_df, settings)
    return union_by_name(
        [
            classify_unique_lines(unique_df, settings).withColumn("copies", lit(1)),
            counted_df,
        ]
    ).select(counted_df.columns)


def find_transactions_with_duplicates(
    raw: DataFrame, *deduplicated_dfs: DataFrame
) -> DataFrame:
    """Return the ``txn_id`` of each transaction with a duplicate line across ``raw`` and ``deduplicated_dfs``.

    A task holds one aggregation entry per transaction, so task size is limited here regardless of the input source.
    If the session configuration forces larger tasks, the keys are repartitioned explicitly.
    """
    raw_keys_df = raw.select(
        tidy("txn_id").alias("txn_id"), read_integer("line_no").alias("line_no")
    )
    all_keys_df = limit_task_size(
        union_by_name([raw_keys_df, *(df.select(*LINE_KEY) for df in deduplicated_dfs)])
    )
    if has_oversized_tasks(all_keys_df):
        # Partial and final aggregation both run after the shuffle here, so a task holds each entry twice.
        return find_duplicate_numbers_bounded(
            all_keys_df, *LINE_KEY, 2 * estimate_task_count(all_keys_df)
        ).select("txn_id")
    return find_duplicate_numbers(all_keys_df, *LINE_KEY).select("txn_id")


def split_by_transactions(
    rows: DataFrame, transactions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those definitely not in ``transactions`` and possible matches, keeping each transaction whole."""
    key_exprs = [tidy("txn_id")]
    return exclude_by_key_bitmap(rows, transactions, key_exprs), filter_by_key_bitmap(
        rows, transactions, key_exprs
    )


def classify_unique_lines(
    raw: DataFrame, settings: Settings, *carried: str
) -> DataFrame:
    """Parse and classify rows known to have unique line keys. Matches ``deduplicate_lines`` but avoids a shuffle."""
    rows = _with_rejected_flag(raw, *carried).select(
        *LINE_KEY, "is_rejected", *DEDUPE_ORDER, *carried
    )
    return _with_disposition(block_filter_pushdown(rows), settings)


def deduplicate_lines_single_pass(
    raw: DataFrame, settings: Settings, *carried: str
) -> DataFrame:
    """Deduplicate like ``deduplicate_lines``, but in a single pass that sorts and shuffles all rows."""
    rows = _with_rejected_flag(raw, *carried)
    return _with_disposition(
        deduplicate(rows, LINE_KEY, ["is_rejected", *DEDUPE_ORDER, *carried]), settings
    )


def _with_rejected_flag(raw: DataFrame, *carried: str) -> DataFrame:
    return type_rows(raw, *carried).withColumn("is_rejected", isnotnull("reason"))


def _deduplicate_and_count(raw: DataFrame, settings: Settings) -> DataFrame:
    is_rejected = isnotnull("reason")
    rejection_columns = {
        "is_rejected": is_rejected,
        "rejected_in": when(is_rejected, col("source_file")),
    }
    rows = type_rows(raw).withColumns(rejection_columns)
    deduplicated_df = deduplicate_with_counts(
        rows,
        [*LINE_KEY, "rejected_in"],
        ["is_rejected", *DEDUPE_ORDER],
        _NULLABLE_COLUMNS,
    )
    return _with_disposition(deduplicated_df.drop("rejected_in"), settings)


def _with_disposition(deduplicated_df: DataFrame, settings: Settings) -> DataFrame:
    disposition = (
        when(col("is_rejected"), "rejected")
        .when(col("cashier") == settings.test_cashier, "test")
        .when(col("txn_type") == VOID, "void")
        .otherwise("sale")
    )
    return deduplicated_df.withColumn("disposition", disposition).drop("is_rejected")


def with_line_values(lines_df: DataFrame, settings: Settings) -> DataFrame:
    """Add each line's date and its gross sales, discount and net sales excluding VAT."""
    return lines_df.withColumns(_line_values(settings.money))


@reusable
def till_cents() -> dict[str, Column]:
    """Map each VAT-exclusive amount column to its VAT-inclusive cents. The largest valid line fits in 64 bits."""
    gross = whole_cents("unit_price_incl") * col("qty")
    discount = whole_cents("discount_incl")
    return {
        "gross_sales_excl": gross,
        "discount_excl": discount,
        "net_sales_excl": gross - discount,
    }


@reusable
def till_ticks(money: Money) -> dict[str, Column]:
    """Return the ``till_cents`` amounts converted to exact ticks."""
    return {
        name: money.ticks_of_till_cents(cents) for name, cents in till_cents().items()
    }


@reusable
def _line_values(money: Money) -> dict[str, Column]:
    amounts = {name: money.without_vat(cents) for name, cents in till_cents().items()}
    return {"txn_date": col("txn_ts").cast("date"), **amounts}


def filter_by_disposition(lines_df: DataFrame, *dispositions: str) -> DataFrame:
    """Filter the output of ``with_line_values`` to the given dispositions and select the POS staging columns."""
    return lines_df.where(col("disposition").isin(*dispositions)).select(
        columns_of("stg_sales")
    )
