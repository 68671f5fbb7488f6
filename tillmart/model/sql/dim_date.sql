-- Ten months on, the fiscal year coincides with a calendar year.
with days as (
    select date '2024-03-01' + n::integer as day, day + interval 10 month as shifted from range(1095) numbers(n)
)
select
    day as date,
    year(day)::integer as year,
    month(day)::integer as month_no,
    left(monthname(day), 3) as month_name,
    month_name || ' ' || year(day) as month_label,
    make_date(year(day), month(day), 1) as month_start,
    year(shifted)::integer as fiscal_year_no,
    {fiscal_year:day} as fiscal_year,
    month(shifted)::integer as fiscal_month_no,
    'Q' || quarter(shifted) as fiscal_quarter,
    if(quarter(shifted) <= 2, 'H1', 'H2') as fiscal_half,
    day - (isodow(day) - 1)::integer as week_start,
    isodow(day)::integer as day_of_week_no,
    left(dayname(day), 3) as day_name,
    day_name in ('Sat', 'Sun') as is_weekend,
    coalesce(day <= (select last_day from last_sale), false) as is_to_date
from days
