select
    fiscal_year,
    {cents:sum(m.sales)} as sales,
    {cents:sum(gp)} as gross_profit,
    round({percent:sum(gp); sum(m.sales)}::decimal(24, 9), 1)::decimal(18, 1) as gp_pct,
    {cents:sum(m.opex)} as opex,
    {cents:sum(m.ebitda)} as ebitda
from branch_months m
group by fiscal_year
having bool_or(has_sales) and bool_or(has_opex)
