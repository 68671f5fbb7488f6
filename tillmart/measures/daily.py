"""Pre-aggregate sales by branch and day, for jobs that would otherwise scan the sales lines more than once."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tillmart.functions.fiscal import month_start
from tillmart.measures import entries
from tillmart.model.dates import last_sale_date
from tillmart.operators.summing import sum_columns
from tillmart.sources.scratch import checkpoint_frame
from tillmart.tables import Tables


def with_daily_totals(
    tables: Tables,
    *amounts: str,
    counts: Mapping[str, Column] | None = None,
    pooled: Column | None = None
) -> Tables:
    """Return ``tables`` with a ``sales_days`` aggregate, used to derive the monthly totals and the last sale date.

    It is built in one pass over all sales lines, with no date filter. Per branch and day it holds the line count
    (``sales_rows``), the sums of ``amounts`` in ticks, and the number of lines matching each condition in ``counts``.

    Lines matching ``pooled`` are instead rolled up to one row per branch and month, with their latest ``txn_date``.
    """
    count_aggs = (
        count_if(condition).alias(name) for name, condition in (counts or {}).items()
    )
    lines = entries.all_costed_sales(tables)
    aggs = [count("*").alias("sales_rows"), *sum_columns(*amounts), *count_aggs]
    if pooled is None:
        daily_totals = checkpoint_frame(
            lines.groupBy("branch_code", "txn_date").agg(*aggs)
        )
    else:
        date_keys = {
            "month": month_start("txn_date"),
            "own_day": when(pooled, None).otherwise(col("txn_date")),
        }
        grouped = lines.withColumns(date_keys).groupBy("branch_code", *date_keys)
        daily_totals = checkpoint_frame(
            grouped.agg(F.max("txn_date").alias("txn_date"), *aggs).drop(*date_keys)
        )
    return tables.replace(
        sales_days=daily_totals,
        last_sale=last_sale_date(daily_totals, tables.settings.calendar),
    )
