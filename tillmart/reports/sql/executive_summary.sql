select
    fiscal_year,
    {cents:sum(m.sales)} as sales,
    {cents:sum(gp)} as gross_profit,
    {percent:sum(gp); sum(m.sales)} as gp_pct,
    {cents:sum(m.ebitda)} as ebitda,
    {change:sum(m.sales); sum(budget_sales)} as sales_vs_budget_pct,
    any_value(total_growth_pct) as sales_growth_pct,
    any_value(g.lfl_growth_pct) as lfl_growth_pct
from branch_months m
left join like_for_like_growth g on grain = 'year' and {fiscal_year:period_start} = fiscal_year
group by fiscal_year
having bool_or(has_sales or has_opex)
