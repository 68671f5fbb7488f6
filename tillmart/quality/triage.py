"""Quarantine rows and branches that fail data quality rules, so the rest can be published without waivers.

The first pass validates individual rows. The second validates each branch's remaining rows and quarantines the
entire branch if its months or budget have gaps, because its figures would be misleading.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillmart.errors import IntegrityError
from tillmart.functions.text import clean_branch_code, tidy
from tillmart.operators.concurrency import run_concurrently
from tillmart.operators.intervals import join_as_of
from tillmart.operators.joins import broadcast_if_small, join_dimension
from tillmart.operators.reshape import union_by_name
from tillmart.operators.summing import total
from tillmart.quality import rules
from tillmart.schemas import KEYS
from tillmart.sources.scratch import checkpoint_frame, temporary_table
from tillmart.sources.store import TableStore
from tillmart.staging.finance import ledger_fields, ledger_reject_reason
from tillmart.staging.till_lines import (
    split_by_transactions,
    reject_reason,
    deduplicate_lines,
    till_ticks,
    find_transactions_with_duplicates,
    type_rows,
    with_line_values,
)
from tillmart.tables import Tables

_PASSTHROUGH_FEEDS = ("item_master", "item_cost_history", "gl_accounts")


def quarantine_invalid_rows(
    tables: Tables, valid_store: TableStore, quarantine: TableStore
) -> DataFrame:
    """Split the raw tables between ``valid_store`` and ``quarantine``, and return row counts per feed.

    The quarantine stores each feed's rejected rows unchanged, with a ``reason`` and a ``with_branch`` flag for
    branch-level rejections. Its ``held_back`` table has the excluded sales and ledger amounts per fiscal year.
    """
    with temporary_table(_validate_lines(tables)) as lines:
        row_results = {
            "pos_sales": lines,
            "gl_opex_monthly": _validate_ledger(tables),
            "budget_wide": _validate_budget(tables),
            "branches": _with_reject_reason(
                _read_feed_with_branch_status(tables, "branches", "branch_code")
            ),
        }
        valid_feeds = {
            f"raw_{feed}": _filter_valid(df).select("raw.*")
            for feed, df in row_results.items()
        }
        sales = _filter_valid(lines).where("disposition = 'sale'")
        gaps = checkpoint_frame(
            _branches_with_gaps(tables.replace(sales_lines=sales, **valid_feeds))
        )
        gaps = broadcast_if_small(gaps, no_larger_than=tables.raw_branches)
        reject_cols = {
            "with_branch": isnull("reason"),
            "reason": coalesce("reason", "gap"),
        }
        results = {
            feed: df.join(gaps, "branch_code", "left").withColumns(reject_cols)
            for feed, df in row_results.items()
        }
        rejected = {feed: df.where(isnotnull("reason")) for feed, df in results.items()}
        rejected_amounts = _sum_amounts_by_year(
            tables, rejected["pos_sales"], rejected["gl_opex_monthly"]
        )
        rejected["pos_sales"] = union_by_name(
            [rejected["pos_sales"], _find_discarded_duplicates(tables, lines)]
        )
        writes = [
            *(
                (valid_store, feed, tables[f"raw_{feed}"])
                for feed in _PASSTHROUGH_FEEDS
            ),
            *(
                (valid_store, feed, _filter_valid(df).select("raw.*"))
                for feed, df in results.items()
            ),
            *(
                (quarantine, feed, df.select("reason", "with_branch", "raw.*"))
                for feed, df in rejected.items()
            ),
            (quarantine, "held_back", rejected_amounts),
        ]
        run_concurrently(
            valid_store.spark,
            (partial(store.write, name, df) for store, name, df in writes),
        )

    report = checkpoint_frame(
        union_by_name(
            _reconcile_row_counts(feed, tables, valid_store, quarantine)
            for feed in results
        )
    )
    if mismatch := report.where(
        "rows_read != removed_alone + removed_with_branch + rows_kept"
    ).first():
        raise IntegrityError(f"the kept and removed rows do not add up: {mismatch}")
    return report


def _filter_valid(df: DataFrame) -> DataFrame:
    return df.where(isnull("reason"))


def _with_raw_struct(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn("raw", struct("*"))


def _with_branch_status(tables: Tables, df: DataFrame) -> DataFrame:
    """Join the branch's status and dates. ``is_open`` is null only for branches missing from ``dim_branch``."""
    return join_dimension(
        df, tables.dim_branch, "branch_code", "is_open", "open_date", "close_date"
    )


def _read_feed_with_branch_status(
    tables: Tables, feed: str, branch_col: str
) -> DataFrame:
    df = _with_raw_struct(tables[f"raw_{feed}"]).select(
        "raw", clean_branch_code(branch_col).alias("branch_code")
    )
    return _with_branch_status(tables, df)


def _with_reject_reason(
    df: DataFrame, existing_reason: Column | None = None, **violations: Column
) -> DataFrame:
    """Add ``reason``: the existing reason, else an unknown branch, else the first violation. Null for valid rows."""
    reasons = (
        when(cond, name)
        for name, cond in {"unknown_branch": isnull("is_open"), **violations}.items()
    )
    return df.withColumn("reason", coalesce(lit(existing_reason), *reasons))


def _validate_lines(tables: Tables) -> DataFrame:
    """Return deduplicated POS lines with their raw values, reject ``reason`` and the inputs to their amounts."""
    settings = tables.settings
    deduped = deduplicate_lines(_with_raw_struct(tables.raw_pos_sales), settings, "raw")
    lines = join_as_of(
        with_line_values(deduped, settings), tables.stg_costs, "item_code", "txn_date"
    )
    lines = join_dimension(
        lines,
        tables.item_codes.withColumn("is_listed", lit(True)),
        "item_code",
        "is_listed",
    )
    is_sale = col("disposition") == "sale"
    validated = _with_reject_reason(
        _with_branch_status(tables, lines),
        when(col("disposition") == "test", "test").otherwise(reject_reason()),
        unknown_item=isnull("is_listed"),
        outside_calendar=~settings.calendar.contains("txn_date"),
        no_cost=is_sale & isnull("unit_cost_excl"),
        wrong_sign=rules.has_wrong_sign(),
        outside_lifetime=is_sale & rules.is_outside_lifetime(),
    )
    value_cols = ("txn_date", "qty", "unit_price_incl", "discount_incl")
    return validated.select("raw", "reason", "disposition", "branch_code", *value_cols)


def _find_discarded_duplicates(tables: Tables, lines: DataFrame) -> DataFrame:
    """Return the raw POS rows dropped by deduplication, checking only transactions that have duplicates.

    Identical rows are pre-aggregated into counts before the shuffle, however many duplicates a line has.
    """
    dup_txns = find_transactions_with_duplicates(tables.raw_pos_sales)
    (_, candidates), (_, deduped) = split_by_transactions(
        tables.raw_pos_sales, dup_txns
    ), split_by_transactions(lines.select("raw.*"), dup_txns)
    discarded = type_rows(_with_raw_struct(candidates.exceptAll(deduped)), "raw")
    reason = coalesce("reason", lit("duplicate"))
    return discarded.select(
        "raw", reason.alias("reason"), lit(False).alias("with_branch")
    )


def _validate_ledger(tables: Tables) -> DataFrame:
    typed = _with_raw_struct(tables.raw_gl_opex_monthly).withColumns(
        {**ledger_fields(), "reject": ledger_reject_reason()}
    )
    lines = join_dimension(
        typed,
        tables.dim_account.withColumn("is_listed", lit(True)),
        "account_code",
        "is_listed",
    )
    return _with_reject_reason(
        _with_branch_status(tables, lines),
        col("reject"),
        unknown_account=isnull("is_listed"),
        outside_calendar=~tables.settings.calendar.contains("month_start"),
    )


def _validate_budget(tables: Tables) -> DataFrame:
    measures = tables.settings.budget_sales_measure, tables.settings.budget_gp_measure
    is_other = ~coalesce(tidy(col("raw.measure")).isin(*measures), lit(False))
    return _with_reject_reason(
        _read_feed_with_branch_status(tables, "budget_wide", "branch"),
        other_measure=is_other,
    )


def _branches_with_gaps(tables: Tables) -> DataFrame:
    budget = tables.fact_budget
    gaps = {
        "missing_month": rules.missing_months(tables),
        "budget_months": rules.budget_mismatches(budget, tables.dim_branch),
        "empty_budget": budget.where(isnull("budget_amount")),
        "repeated_budget": budget.groupBy(*KEYS["fact_budget"])
        .count()
        .where("count > 1"),
    }
    all_gaps = union_by_name(
        df.select("branch_code", lit(name).alias("gap")) for name, df in gaps.items()
    )
    return all_gaps.groupBy("branch_code").agg(
        concat_ws(", ", array_sort(collect_set("gap"))).alias("gap")
    )


def _sum_amounts_by_year(
    tables: Tables, lines: DataFrame, ledger: DataFrame
) -> DataFrame:
    money = tables.settings.money
    year = tables.settings.calendar.year
    sales = lines.where("disposition = 'sale'").select(
        year("txn_date"), till_ticks(money)["net_sales_excl"]
    )
    costs = ledger.where(isnull("reject")).select(
        year("month_start"), money.ticks_of_decimal("amount_excl")
    )
    amounts = union_by_name(
        [sales.toDF("fiscal_year", "sales"), costs.toDF("fiscal_year", "ledger")]
    )
    yearly = total(amounts, ["fiscal_year"], "sales", "ledger").fillna(0)
    return yearly.select("fiscal_year", *money.in_cents("sales", "ledger"))


def _reconcile_row_counts(
    feed: str, tables: Tables, valid_store: TableStore, quarantine: TableStore
) -> DataFrame:
    reject_label = when(col("with_branch"), "removed_with_branch").otherwise(
        "removed_alone"
    )
    sources = [
        (tables[f"raw_{feed}"], "rows_read"),
        (quarantine.read(feed), reject_label),
        (valid_store.read(feed), "rows_kept"),
    ]
    labelled = union_by_name(
        df.select(lit(label).alias("place")) for df, label in sources
    )
    names = ("rows_read", "removed_alone", "removed_with_branch", "rows_kept")
    return labelled.agg(
        lit(feed).alias("feed"),
        *(count_if(col("place") == name).alias(name) for name in names),
    )
