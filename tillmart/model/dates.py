"""The date dimension and the last sale date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayname,
    explode,
    lit,
    month,
    monthname,
    year,
)

from tillmart.functions.fiscal import (
    FiscalCalendar,
    day_of_week_no,
    month_label,
    month_start,
    week_start,
)


def last_sale_date(sales_df: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Return the last sale date as a single row, ignoring out-of-calendar dates from incorrect till clocks."""
    return sales_df.where(calendar.contains("txn_date")).agg(
        F.max("txn_date").alias("last_sale_date")
    )


def date_dimension(last_sale_df: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Build one row per calendar day. ``is_to_date`` flags days on or before the last sale date."""
    date_col = "date"
    dates_df = last_sale_df.sparkSession.range(1, numPartitions=1).select(
        explode(calendar.days()).alias(date_col)
    )
    return dates_df.withColumns(
        {
            "year": year(date_col),
            "month_no": month(date_col),
            "month_name": monthname(date_col),
            "month_label": month_label(date_col),
            "month_start": month_start(date_col),
            "fiscal_year_no": calendar.year_no(date_col),
            "fiscal_year": calendar.year(date_col),
            "fiscal_month_no": calendar.month_no(date_col),
            "fiscal_quarter": calendar.quarter(date_col),
            "fiscal_half": calendar.half(date_col),
            "week_start": week_start(date_col),
            "day_of_week_no": day_of_week_no(date_col),
            "day_name": dayname(date_col),
            "is_weekend": day_of_week_no(date_col) >= 6,
            "is_to_date": coalesce(col(date_col) <= last_sale_df.scalar(), lit(False)),
        }
    )
