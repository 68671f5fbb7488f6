with best as (
    select month_start, {percent:sum(gp); sum(sales)} as gp_pct
    from branch_months
    group by month_start
    having sum(sales) > 0
    order by round(gp_pct, 11) desc, month_start
    limit 1
)
select
    fiscal_year,
    {percent:sum(budget_gp); sum(budget_sales)} as budget_gp_pct,
    {percent:sum(gp); sum(sales)} as actual_gp_pct,
    {change:sum(sales); sum(budget_sales)} as sales_vs_budget_pct,
    {change:sum(gp); sum(budget_gp)} as gp_vs_budget_pct,
    (select month_start from best) as best_month,
    (select gp_pct from best) as best_month_gp_pct,
    budget_gp_pct > (select gp_pct from best) as is_above_best
from branch_months
where has_sales or has_budget
group by fiscal_year
