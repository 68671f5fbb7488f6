-- The costed sales lines within the calendar, with their periods.
select line.*, month_start, week_start, fiscal_year, day_of_week_no
from costed_lines line join dim_date on date = txn_date
