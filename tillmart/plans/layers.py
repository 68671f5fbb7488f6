"""Jobs that write the staging and star layers. Data quality rules run against the stored tables."""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tillmart.errors import IntegrityError
from tillmart.model.definitions import STAR_DEFINITIONS, derive
from tillmart.operators.concurrency import run_concurrently
from tillmart.operators.counting import (
    collect_counts,
    count_rows,
    count_total_mismatch,
    count_duplicates,
)
from tillmart.operators.joins import find_unmatched_keys
from tillmart.progress import StepResult, layer_result
from tillmart.quality.rules import budget_mismatches, count_duplicate_lines
from tillmart.schemas import STAGING_SCHEMAS, STAR_SCHEMAS
from tillmart.sources.scratch import temporary_table
from tillmart.sources.store import TableStore
from tillmart.staging.accounting import reconcile_row_counts
from tillmart.staging.definitions import STAGING_DEFINITIONS
from tillmart.staging.faulty_cells import faulty_cells
from tillmart.staging.finance import rejected_ledger_lines
from tillmart.staging.master_data import stage_items
from tillmart.tables import Tables
from tillmart.warehouse import Warehouse

# A blocking rule takes its name and the stored tables, and returns a count DataFrame of violations.
Rule = Callable[[str, Tables], DataFrame]
STAGING_RULES: dict[str, Rule] = {
    "rejected_pos": lambda name, t: count_rows(name, t.quarantine_pos),
    "rejected_ledger": lambda name, t: count_rows(name, t.quarantine_ledger),
    "repeated_sales_key": lambda name, t: count_duplicate_lines(name, t.stg_sales),
    "repeated_item_key": lambda name, t: count_duplicates(
        name, t.stg_items, ["item_code"]
    ),
    "unknown_branch": lambda name, t: _count_orphan_rows(
        name, t.stg_sales, t.stg_branches, "branch_code"
    ),
    "unknown_item": lambda name, t: _count_orphan_rows(
        name, t.stg_sales, t.stg_items, "item_code"
    ),
    "unknown_account": lambda name, t: _count_orphan_rows(
        name, t.stg_gl, t.stg_accounts, "account_code"
    ),
    "budget_months": lambda name, t: count_rows(
        name, budget_mismatches(t.stg_budget, t.stg_branches)
    ),
    "empty_budget": lambda name, t: count_rows(
        name, t.stg_budget.where(isnull("budget_amount"))
    ),
}
STAR_RULES: dict[str, Rule] = {
    "cost_changed_rows": lambda name, t: count_rows(name, t.fact_sales).union(
        count_rows(name, t.stg_sales, -1)
    ),
    "no_cost": lambda name, t: count_rows(
        name, t.fact_sales.where(isnull("unit_cost_excl"))
    ),
    "outside_calendar": lambda name, t: _count_orphan_rows(
        name, t.fact_sales, t.dim_date.withColumnRenamed("date", "txn_date"), "txn_date"
    ),
    "repeated_day": lambda name, t: count_duplicates(name, t.dim_date, ["date"]),
    "ledger_total": lambda name, t: count_total_mismatch(
        name, t.fact_opex, t.stg_gl, "amount_excl"
    ),
}


def store_staging(
    warehouse: Warehouse, report_store: TableStore, derived_tables: Tables | None = None
) -> StepResult:
    """Rebuild the staging and quarantine tables from the raw tables, and evaluate the staging rules.

    ``derived_tables`` can supply cheaper query plans for the same tables. Raises ``IntegrityError`` without
    replacing any tables if the raw till row counts do not reconcile.
    """
    derived_tables = derived_tables or warehouse.tables().define(STAGING_DEFINITIONS)
    small_tables = ("stg_branches", "stg_costs", "stg_accounts", "stg_gl", "stg_budget")
    with warehouse.replacing() as pending_warehouse:
        pending_warehouse.remember_origin()
        pending_warehouse.write_all(
            {
                "settled_lines": derived_tables.counted_lines,
                "quarantine_pos": derived_tables.rejected_till_rows,
                "staged_landings": derived_tables.till_landings,
                "quarantine_ledger": rejected_ledger_lines(
                    derived_tables.raw_gl_opex_monthly
                ),
                "quarantine_master_data": faulty_cells(derived_tables),
                **{name: derived_tables[name] for name in small_tables},
            }
        )
        tables = pending_warehouse.tables()

        def write_reconciliation() -> None:
            report_store.write(
                "row_accounting",
                reconcile_row_counts(
                    derived_tables.raw_pos_sales, tables.counted_lines
                ),
            )

        def stage_items_and_collect_counts() -> Counter[str]:
            # Staging items requires till prices, which are now much cheaper to read back than to recompute.
            pending_warehouse.write(
                "stg_items",
                stage_items(derived_tables.raw_item_master, tables.stg_sales),
            )
            return _collect_layer_counts(
                warehouse.spark,
                tables,
                {**STAGING_RULES, "set_aside": _count_rejected_rows},
                STAGING_SCHEMAS,
            )

        _, counts = run_concurrently(
            warehouse.spark, [write_reconciliation, stage_items_and_collect_counts]
        )
        if (rejected_count := counts["set_aside"]) != counts["rejected_pos"]:
            raise IntegrityError(
                f"{rejected_count} till rows were rejected, but {counts['rejected_pos']} quarantined"
            )
    result = layer_result(warehouse.spark, counts, STAGING_SCHEMAS, list(STAGING_RULES))
    report_store.write("staging", result.report)
    return result


def store_star(warehouse: Warehouse, report_store: TableStore) -> StepResult:
    """Rebuild the facts and dimensions from the stored staging tables, and check for lost or duplicated data."""
    derived_tables = warehouse.tables().define(STAR_DEFINITIONS)
    with warehouse.replacing() as pending_warehouse:
        pending_warehouse.write_all(
            {name: derived_tables[name] for name in STAR_SCHEMAS}
        )
    counts = _collect_layer_counts(
        warehouse.spark, warehouse.tables(), STAR_RULES, STAR_SCHEMAS
    )
    result = layer_result(warehouse.spark, counts, STAR_SCHEMAS, list(STAR_RULES))
    report_store.write("star", result.report)
    return result


@contextmanager
def amending(warehouse: Warehouse, affected: Collection[str]) -> Iterator[None]:
    """Wrap an update to the stored layers outside a build, then re-evaluate the ``affected`` blocking rules."""
    with warehouse.progress.amending() as failed_rules:
        yield
        for step, rules in (("stage", STAGING_RULES), ("model", STAR_RULES)):
            if failed_rules.get(step) is not None:
                affected_rules = {
                    name: rule for name, rule in rules.items() if name in affected
                }
                counts = _collect_layer_counts(
                    warehouse.spark, warehouse.tables(), affected_rules
                )
                failed_rules[step] = [
                    name
                    for name in rules
                    if (
                        counts[name]
                        if name in affected_rules
                        else name in failed_rules[step]
                    )
                ]


def store_star_directly(warehouse: Warehouse, is_partitioned: bool = True) -> Tables:
    """Rebuild the star schema directly from the raw tables, for trial runs that do not need the layer rules.

    Tables that are only ever read in full can be left unpartitioned, which avoids shuffling each large fact table.
    """
    warehouse.progress.reopen("stage")
    warehouse.remember_origin()
    derived_tables = derive(warehouse.tables())
    write = warehouse.write if is_partitioned else warehouse.write_unpartitioned

    def write_tables(tables: Tables, *table_names: str) -> None:
        run_concurrently(
            warehouse.spark,
            (partial(write, name, tables[name]) for name in table_names),
        )

    def write_till_dependent_tables() -> None:
        with temporary_table(derived_tables.settled_lines) as lines_df:
            write_tables(
                derived_tables.replace(settled_lines=lines_df),
                "fact_sales",
                "fact_voids",
                "dim_item",
                "dim_date",
            )

    write_other_tables = partial(
        write_tables,
        derived_tables,
        "fact_opex",
        "fact_budget",
        "dim_branch",
        "dim_account",
    )
    run_concurrently(warehouse.spark, [write_till_dependent_tables, write_other_tables])
    return warehouse.tables()


def _collect_layer_counts(
    spark: SparkSession,
    tables: Tables,
    rules: Mapping[str, Rule],
    table_names: Iterable[str] = (),
) -> Counter[str]:
    """Return the violation count for each rule and the row count for each named table."""
    violation_dfs = (rule(name, tables) for name, rule in rules.items())
    counts = collect_counts(
        spark,
        chain(violation_dfs, (count_rows(name, tables[name]) for name in table_names)),
    )
    return Counter({name: abs(count) for name, count in counts.items()})


def _count_rejected_rows(name: str, tables: Tables) -> DataFrame:
    return count_rows(
        name, tables.counted_lines.where("disposition = 'rejected'"), col("copies")
    )


def _count_orphan_rows(
    name: str, df: DataFrame, reference_df: DataFrame, key: str
) -> DataFrame:
    """Count rows whose key is missing from ``reference_df``. Aggregating by key first avoids a skewed join."""
    return count_rows(
        name,
        find_unmatched_keys(df.groupBy(key).count(), reference_df, [key]),
        col("count"),
    )
