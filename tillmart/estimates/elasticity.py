"""Price elasticity of demand."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    ln,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from tillmart.catalog import Source, open_tables
from tillmart.functions.money import wide
from tillmart.measures import entries
from tillmart.operators.summing import total


def price_elasticity(
    spark: SparkSession, source: Source, min_weeks: int = 8, min_spread_pct: int = 1
) -> DataFrame:
    """Estimate each item's price elasticity with a log-log OLS regression of weekly unit share on POS price.

    Using unit shares controls for seasonality and growth. Items whose price spread does not exceed
    ``min_spread_pct`` have too little variation for an estimate and get null coefficients.
    """
    tables = open_tables(spark, source)
    money = tables.settings.money
    sales_lines = entries.sales(tables).where(
        entries.is_sale() & (col("units") > 0) & (col("gross_sales") > 0)
    )
    # Each weekly window partition has only one row per item.
    total_weekly_units = F.sum("units").over(Window.partitionBy("week_start"))
    unit_price_incl_vat = money.unrounded(money.with_vat("gross_sales")) / col("units")
    observations = total(
        sales_lines, ["item_code", "week_start"], "gross_sales", "units"
    ).withColumns(
        {"price": unit_price_incl_vat, "share": col("units") / total_weekly_units}
    )
    log_share = ln("share")
    log_price = ln("price")
    price_struct = struct("price", "gross_sales", "units")
    item_fits = observations.groupBy("item_code").agg(
        count("*").alias("weeks"),
        regr_slope(log_share, log_price).alias("elasticity"),
        regr_intercept(log_share, log_price).alias("intercept"),
        F.min(price_struct).alias("low"),
        F.max(price_struct).alias("high"),
    )
    # Cross-multiply to compare the prices exactly, so a spread equal to the minimum does not qualify.
    scaled_max_price = wide("high.gross_sales") * wide("low.units")
    scaled_min_price = wide("low.gross_sales") * wide("high.units")
    exceeds_min_spread = scaled_max_price * 100 > scaled_min_price * (
        100 + min_spread_pct
    )
    return item_fits.where(col("weeks") >= min_weeks).select(
        "item_code",
        "weeks",
        *(
            when(exceeds_min_spread, col(name)).alias(name)
            for name in ("elasticity", "intercept")
        )
    )
