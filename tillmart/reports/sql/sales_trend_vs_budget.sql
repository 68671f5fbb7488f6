select
    level, member, month_start,
    {cents:sum(m.sales)} as sales,
    {cents:sum(m.budget_sales)} as budget_sales,
    {cents:sum(m.sales_ly)} as sales_ly,
    {change:sum(m.sales); sum(m.budget_sales)} as sales_vs_budget_pct,
    {change:sum(m.sales); sum(m.sales_ly)} as sales_growth_pct
from (
    select *, unnest(['group', 'region']) as level, unnest(['All', coalesce(region, 'Unknown')]) as member
    from branch_months left join dim_branch using (branch_code)
    where has_sales or has_budget or sales_ly is not null
) m
group by level, member, month_start
