"""Definitions of the star tables in terms of the staging tables, plus the views used by reports.

The views add no information to the star tables. They exist because the cheapest query plan depends
on whether the star schema is materialised or derived on the fly:

* ``sales_lines``: the sales lines, for jobs that do not need costs;
* ``costed_lines`` and ``void_lines``: the two line-level facts, with till prices where available;
* ``till_lines``: sales and void lines combined, without costs;
* ``last_sale``: the last sale date, as a single value;
* ``item_codes``: the item master's codes, which unlike the rest of the dimension do not depend on till prices;
* ``item_lookup``: the item dimension, with a broadcast hint if the item master is small.
"""

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillmart.model import dates, facts
from tillmart.operators.joins import broadcast_if_small
from tillmart.operators.reshape import union_by_name
from tillmart.staging.definitions import STAGING_DEFINITIONS
from tillmart.staging.master_data import listed_item_codes
from tillmart.staging.till_lines import VOID, filter_by_disposition
from tillmart.tables import Definition, Tables

STAR_DEFINITIONS: dict[str, Definition] = {
    "fact_sales": lambda t: facts.sales_fact(t.stg_sales, t.stg_costs),
    "fact_voids": lambda t: facts.void_fact(t.stg_voids),
    "fact_opex": lambda t: facts.ledger_fact(t.stg_gl),
    "fact_budget": lambda t: t.stg_budget,
    "dim_date": lambda t: dates.date_dimension(t.last_sale, t.settings.calendar),
    "dim_branch": lambda t: t.stg_branches,
    "dim_item": lambda t: t.stg_items,
    "dim_account": lambda t: t.stg_accounts,
    "sales_lines": lambda t: t.stg_sales,
    "costed_lines": lambda t: facts.sales_fact(
        t.stg_sales, t.stg_costs, "unit_price_incl", "discount_incl"
    ),
    "void_lines": lambda t: t.stg_voids,
    "till_lines": lambda t: filter_by_disposition(t.settled_lines, "sale", "void"),
    "last_sale": lambda t: dates.last_sale_date(t.stg_sales, t.settings.calendar),
    "item_codes": lambda t: listed_item_codes(t.raw_item_master),
    "item_lookup": lambda t: broadcast_if_small(
        t.dim_item, no_larger_than=t.raw_item_master
    ),
}

STORED_STAR_VIEWS: dict[str, Definition] = {
    "sales_lines": lambda t: t.fact_sales.drop(*facts.COST_COLUMNS),
    "costed_lines": lambda t: t.fact_sales,
    "void_lines": lambda t: t.fact_voids.withColumnRenamed(
        "void_value_excl", "net_sales_excl"
    ),
    "till_lines": lambda t: union_by_name(
        [t.sales_lines, t.void_lines.withColumn("txn_type", lit(VOID))]
    ),
    "last_sale": lambda t: t.dim_date.where("is_to_date").agg(
        F.max("date").alias("last_sale_date")
    ),
    "item_codes": lambda t: t.dim_item.select("item_code"),
    "item_lookup": lambda t: broadcast_if_small(t.dim_item),
}


def derive(raw_tables: Tables) -> Tables:
    """Extend the raw tables with lazy definitions of all staging and star tables. Nothing is materialised."""
    return raw_tables.define({**STAGING_DEFINITIONS, **STAR_DEFINITIONS})
