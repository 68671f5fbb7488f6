"""Definitions of the staging tables derived from the raw tables."""

from tillmart.staging import finance, master_data
from tillmart.staging.accounting import summarise_landings
from tillmart.staging.till_lines import (
    filter_by_disposition,
    rejected_rows,
    deduplicate_lines_with_counts,
    deduplicate_lines,
    with_line_values,
)
from tillmart.tables import Definition

STAGING_DEFINITIONS: dict[str, Definition] = {
    "settled_lines": lambda t: with_line_values(
        deduplicate_lines(t.raw_pos_sales, t.settings), t.settings
    ),
    "counted_lines": lambda t: with_line_values(
        deduplicate_lines_with_counts(t.raw_pos_sales, t.settings), t.settings
    ),
    "rejected_till_rows": lambda t: rejected_rows(t.raw_pos_sales),
    "till_landings": lambda t: summarise_landings(t.raw_pos_sales, t.settings),
    "stg_sales": lambda t: filter_by_disposition(t.settled_lines, "sale"),
    "stg_voids": lambda t: filter_by_disposition(t.settled_lines, "void"),
    "stg_branches": lambda t: master_data.stage_branches(t.raw_branches),
    "stg_items": lambda t: master_data.stage_items(t.raw_item_master, t.stg_sales),
    "stg_costs": lambda t: master_data.cost_ranges(
        master_data.read_costs(t.raw_item_cost_history)
    ),
    "stg_accounts": lambda t: master_data.stage_accounts(t.raw_gl_accounts, t.settings),
    "stg_gl": lambda t: finance.stage_ledger(t.raw_gl_opex_monthly),
    "stg_budget": lambda t: finance.stage_budget(t.raw_budget_wide),
}
