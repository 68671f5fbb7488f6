"""Schemas for the raw feeds and stored tables."""

# Required columns for each feed. The budget sheet also has one column per month.
FEED_COLUMNS = {
    "pos_sales": (
        "txn_id",
        "line_no",
        "txn_datetime",
        "branch_code",
        "cashier",
        "item_code",
        "qty",
        "unit_price_incl",
        "discount_incl",
        "payment_type",
        "txn_type",
    ),
    "branches": (
        "branch_code",
        "branch_name",
        "region",
        "ownership",
        "open_date",
        "close_date",
        "tills",
    ),
    "item_master": (
        "item_code",
        "description",
        "category",
        "list_price_incl",
        "active",
    ),
    "item_cost_history": ("item_code", "effective_from", "unit_cost_excl"),
    "gl_opex_monthly": ("period", "branch_code", "account_code", "amount_excl"),
    "gl_accounts": ("account_code", "account_name", "pl_group"),
    "budget_wide": ("branch", "measure"),
    "finance_control_totals": (
        "period",
        "net_sales_excl_vat",
        "gross_profit",
        "ebitda",
    ),
}
POS_COLUMNS = FEED_COLUMNS["pos_sales"]
LINEAGE_COLUMNS = ("source_file", "loaded_at")
LINE_KEY = ("txn_id", "line_no")

_POS_STRING_SCHEMA = ", ".join(f"{column} string" for column in POS_COLUMNS)
RAW_POS_SCHEMA = f"{_POS_STRING_SCHEMA}, source_file string, loaded_at timestamp_ntz"
REJECTED_POS_SCHEMA = f"reason string, {_POS_STRING_SCHEMA}, source_file string"

_TILL_LINE_SCHEMA = """
    txn_id string, line_no int, txn_ts timestamp_ntz, txn_date date, branch_code string, cashier string,
    item_code string, payment_type string, txn_type string, qty int, unit_price_incl decimal(18,2),
    discount_incl decimal(18,2), gross_sales_excl double, discount_excl double, net_sales_excl double,
    source_file string"""
_BRANCH_SCHEMA = """
    branch_code string, branch_name string, region string, ownership string, open_date date,
    close_date date, tills int, is_open boolean"""
_ITEM_SCHEMA = "item_code string, description string, category string, list_price_incl decimal(18,2), is_active boolean"
_ACCOUNT_SCHEMA = (
    "account_code string, account_name string, pl_group string, is_in_ebitda boolean"
)
_LEDGER_SCHEMA = "branch_code string, month_start date, account_code string, amount_excl decimal(18,2)"
_BUDGET_SCHEMA = (
    "branch_code string, month_start date, measure string, budget_amount decimal(18,2)"
)

STAGING_SCHEMAS = {
    "stg_sales": _TILL_LINE_SCHEMA,
    "stg_voids": _TILL_LINE_SCHEMA,
    "stg_branches": _BRANCH_SCHEMA,
    "stg_items": _ITEM_SCHEMA,
    "stg_costs": "item_code string, effective_from date, effective_to date, unit_cost_excl decimal(18,2)",
    "stg_accounts": _ACCOUNT_SCHEMA,
    "stg_gl": _LEDGER_SCHEMA,
    "stg_budget": _BUDGET_SCHEMA,
}

STAR_SCHEMAS = {
    "fact_sales": """
        txn_id string, line_no int, txn_date date, txn_ts timestamp_ntz, branch_code string,
        item_code string, cashier string, payment_type string, txn_type string, qty int,
        gross_sales_excl double, discount_excl double, net_sales_excl double,
        unit_cost_excl decimal(18,2), cost_of_sales_excl decimal(18,2), gross_profit double""",
    "fact_voids": """
        txn_id string, line_no int, txn_date date, txn_ts timestamp_ntz, branch_code string,
        item_code string, cashier string, payment_type string, qty int, void_value_excl double""",
    "fact_opex": _LEDGER_SCHEMA,
    "fact_budget": _BUDGET_SCHEMA,
    "dim_date": """
        date date, year int, month_no int, month_name string, month_label string, month_start date,
        fiscal_year_no int, fiscal_year string, fiscal_month_no int, fiscal_quarter string,
        fiscal_half string, week_start date, day_of_week_no int, day_name string, is_weekend boolean,
        is_to_date boolean""",
    "dim_branch": _BRANCH_SCHEMA,
    "dim_item": _ITEM_SCHEMA,
    "dim_account": _ACCOUNT_SCHEMA,
}

SCHEMAS = {**STAGING_SCHEMAS, **STAR_SCHEMAS}
DIMENSIONS = ("dim_date", "dim_branch", "dim_item", "dim_account")

# The grain of each star schema table: a valid table has one row per key.
KEYS = {
    "fact_sales": LINE_KEY,
    "fact_voids": LINE_KEY,
    "fact_opex": ("branch_code", "month_start", "account_code"),
    "fact_budget": ("branch_code", "month_start", "measure"),
    "dim_date": ("date",),
    "dim_branch": ("branch_code",),
    "dim_item": ("item_code",),
    "dim_account": ("account_code",),
}


def columns_of(table: str) -> list[str]:
    """Return the column names of a staging or star schema table, in order."""
    return SCHEMAS[table].split()[::2]


def raw_schema(feed: str) -> str:
    """Return the DDL schema for a raw feed's required columns and lineage columns."""
    fields = ", ".join(f"{column} string" for column in FEED_COLUMNS[feed])
    return f"{fields}, source_file string, loaded_at timestamp_ntz"
