"""Monthly same-store sales index, unaffected by branch openings and closures.

Sales are modelled as a branch effect times a monthly index, fitted to match the observed total of every
branch and every month. Eliminating the branch effects gives Luce's choice model, which iterative
spectral ranking (Maystre and Grossglauser, 2015) fits in a few iterations.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    count,
    explode,
    isnull,
    last_day,
    lit,
    sort_array,
    struct,
)

from tillmart.catalog import Source, open_tables
from tillmart.errors import TillmartError
from tillmart.measures import entries
from tillmart.measures.branches import with_branch
from tillmart.operators.joins import broadcast_periods
from tillmart.operators.summing import total
from tillmart.sources.literals import create_small_dataframe
from tillmart.sources.scratch import checkpoint_frame
from tillmart.tables import Tables

TOLERANCE = 1e-11
MAX_ITERATIONS = 500


def same_store_sales_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each month's sales index from the branches that were open all month and had positive sales.

    Months are connected through shared branches. The first month of each connected component is set to 100.
    """
    tables = open_tables(spark, source)
    branch_months = get_full_trading_months(
        tables, total(entries.sales(tables), ["branch_code", "month_start"], "sales")
    )
    index = create_small_dataframe(
        spark, fit_index(branch_months).items(), "month_start date, sales_index double"
    )
    totals = branch_months.groupBy("month_start").agg(
        count("*").alias("branch_count"),
        tables.settings.money.rounded(F.sum("sales")).alias("sales"),
    )
    return totals.join(broadcast_periods(index), "month_start")


def get_full_trading_months(tables: Tables, months: DataFrame) -> DataFrame:
    """Return the branch-months with positive sales where the branch was open for the entire month."""
    open_at_start = col("open_date") <= col("month_start")
    open_at_end = isnull("close_date") | (col("close_date") >= last_day("month_start"))
    branch_months = with_branch(
        tables, months.where("sales > 0"), "open_date", "close_date"
    ).where(open_at_start & open_at_end)
    return checkpoint_frame(branch_months.select("branch_code", "month_start", "sales"))


def fit_index(branch_months: DataFrame) -> dict[date, float]:
    """Fit the index for every month in the input. Each iteration collects one month-by-month matrix to the driver."""
    months = sorted(
        row.month_start
        for row in branch_months.select("month_start").distinct().collect()
    )
    if not months:
        return {}
    cohorts = checkpoint_frame(_aggregate_cohort_sales(branch_months, months))
    index = np.ones(len(months))
    for _ in range(MAX_ITERATIONS):
        previous = index
        index = _solve_balance_equations(_compute_flow_matrix(cohorts, index))
        if np.allclose(index, previous, rtol=TOLERANCE, atol=0):
            return dict(zip(months, (100 * index).tolist(), strict=True))
    raise TillmartError(f"the sales index did not settle in {MAX_ITERATIONS} passes")


def _aggregate_cohort_sales(branch_months: DataFrame, months: list[date]) -> DataFrame:
    """Sum sales by ``month`` and cohort. A cohort is all branches that traded in the same set of ``months``."""
    indexed = branch_months.withColumn(
        "month", (array_position(lit(months), col("month_start")) - 1).cast("int")
    )
    monthly_sales = sort_array(collect_list(struct("month", "sales")))
    branches = indexed.groupBy("branch_code").agg(monthly_sales.alias("cells"))
    return total(
        branches.selectExpr("cells.month as months", "inline(cells)"),
        ["months", "month"],
        "sales",
    )


def _compute_flow_matrix(cohorts: DataFrame, index: np.ndarray) -> np.ndarray:
    """Build the matrix where (i, j) sums month i's sales / cohort index sum over cohorts that also have month j."""
    index_array = lit(index)
    index_sum = aggregate(
        "months", lit(0.0), lambda acc, month: acc + index_array[month]
    )
    weighted = cohorts.select(
        "month", "months", (col("sales") / index_sum).alias("flow")
    )
    month_pairs = total(
        weighted.withColumn("other", explode("months")), ["month", "other"], "flow"
    )
    flows = np.zeros((len(index), len(index)))
    for month, other_month, flow in month_pairs.collect():
        flows[month, other_month] = flow
    return flows


def _solve_balance_equations(flows: np.ndarray) -> np.ndarray:
    """Solve for the index that balances each month's inflow and outflow, starting each connected component at 1.

    Uses GTH elimination (Grassmann, Taksar and Heyman, 1985) from the last month to the first. It avoids
    subtraction, so it stays numerically stable when one branch or month is much larger than the others.
    """
    flows = flows.copy()
    outflows = np.zeros(len(flows))
    for month in reversed(range(len(flows))):
        outflows[month] = flows[:month, month].sum()
        if outflows[month]:
            flows[:month, :month] += np.outer(
                flows[:month, month] / outflows[month], flows[month, :month]
            )
    index = np.ones(len(flows))
    for month in np.flatnonzero(outflows):
        index[month] = flows[month, :month] @ index[:month] / outflows[month]
    return index
