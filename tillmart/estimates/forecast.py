"""Monthly sales forecasts per branch, used as a basis for the budget.

Monthly sales of a single branch are noisy, so seasonality and growth come from the same-store index of all branches.
Only the level is estimated per branch: its recent sales divided by the index for the same months.
"""

import logging
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    last_day,
    lit,
    map_from_arrays,
    months_between,
)

from tillmart.catalog import Source, open_tables
from tillmart.estimates.sales_index import fit_index, get_full_trading_months
from tillmart.functions.fiscal import months_after
from tillmart.functions.money import ratio
from tillmart.measures import entries
from tillmart.measures.branches import is_like_for_like
from tillmart.operators.joins import broadcast_periods
from tillmart.operators.summing import total
from tillmart.sources.literals import create_small_dataframe
from tillmart.sources.scratch import checkpoint_frame, scratch_folder
from tillmart.sources.store import TableStore

logger = logging.getLogger(__name__)

# Half-life of the exponential decay that weights past months when estimating a branch's level.
HALF_LIFE_MONTHS = 4


def forecast_branch_sales(
    spark: SparkSession,
    source: Source,
    first_month: date = date(2026, 3, 1),
    horizon_months: int = 6,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast monthly branch sales from ``first_month`` using only earlier data, and compare with actuals.

    Only branches that are like-for-like over the horizon are included, so the same month of the prior year can
    serve as a seasonal naive baseline. The summed absolute errors of both are written to ``forecast_errors``.
    """
    tables = open_tables(spark, source)
    money = tables.settings.money
    monthly_sales = checkpoint_frame(
        total(entries.sales(tables), ["branch_code", "month_start"], "sales")
    )
    history = get_full_trading_months(
        tables, monthly_sales.where(col("month_start") < first_month)
    )
    index = fit_index(history)
    target_months = [
        months_after(first_month, offset) for offset in range(horizon_months)
    ]

    period_bounds = {
        "period_start": lit(first_month),
        "period_end": last_day(lit(target_months[-1])),
    }
    branches = (
        tables.dim_branch.withColumns(period_bounds)
        .where(is_like_for_like())
        .select("branch_code")
    )
    projected_index = map_from_arrays(
        lit(target_months),
        lit([project_index(index, month) for month in target_months]),
    )
    keys = ["branch_code", "month_start"]
    baseline = monthly_sales.select(
        "branch_code", add_months("month_start", 12), "sales"
    ).toDF(*keys, "baseline_sales")
    comparison = (
        branches.join(
            _estimate_branch_levels(history, index, first_month), "branch_code", "left"
        )
        .select("*", explode(projected_index).alias("month_start", "index"))
        .join(monthly_sales.withColumnRenamed("sales", "actual_sales"), keys, "left")
        .join(baseline, keys, "left")
        .fillna(0)
    )
    # Round so that floating-point summation order across tasks does not change the result between runs.
    forecast_sales = F.round(money.unrounded(col("level") * col("index")), 2).alias(
        "forecast_sales"
    )

    store = TableStore(spark, output_dir or scratch_folder(spark, "forecast"))
    saved_forecast = store.keep(
        "forecast",
        comparison.select(
            *keys, forecast_sales, *money.in_cents("actual_sales", "baseline_sales")
        ),
    )
    logger.info(
        "summed absolute errors: %s",
        store.keep("forecast_errors", forecast_errors(saved_forecast)).first(),
    )
    return saved_forecast


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return the sum of absolute errors for the forecast and for the baseline."""
    return forecast.selectExpr(
        "sum(abs(forecast_sales - actual_sales)) as forecast_error",
        "double(sum(abs(baseline_sales - actual_sales))) as baseline_error",
    )


def project_index(index: dict[date, float], target: date) -> float:
    """Project the index to ``target`` by averaging that month in prior years, compounded at the average YoY rate."""
    comparable_months = [month for month in index if months_after(month, -12) in index]
    prior_year_total = sum(
        index[months_after(month, -12)] for month in comparable_months
    )
    growth_factor = (
        sum(index[month] for month in comparable_months) / prior_year_total
        if comparable_months
        else 1.0
    )
    projections = [
        index[month] * growth_factor ** (target.year - month.year)
        for month in index
        if month.month == target.month
    ]
    return fmean(projections or index.values() or [0.0])


def _estimate_branch_levels(
    history: DataFrame, index: dict[date, float], first_month: date
) -> DataFrame:
    monthly_index = create_small_dataframe(
        history.sparkSession, index.items(), "month_start date, index double"
    )
    weight = F.pow(
        0.5, months_between(lit(first_month), "month_start") / HALF_LIFE_MONTHS
    )
    level = ratio(F.sum(weight * col("sales")), F.sum(weight * col("index")))
    history_with_index = history.join(broadcast_periods(monthly_index), "month_start")
    return history_with_index.groupBy("branch_code").agg(level.alias("level"))
