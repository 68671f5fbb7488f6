with grid as (
    select *
    from (select distinct branch_code, fiscal_year from branch_months where has_sales or has_opex)
    join (select distinct fiscal_year, month_start from dim_date where is_to_date) using (fiscal_year)
)
select
    g.branch_code, g.month_start, g.fiscal_year,
    {cents:coalesce(sum(sales), 0)} as sales_ytd,
    {cents:coalesce(sum(gp), 0)} as gross_profit_ytd,
    {cents:coalesce(sum(ebitda), 0)} as ebitda_ytd,
    {cents:sum(budget_sales)} as budget_sales_ytd,
    {cents:sum(sales_ly)} as sales_ly_ytd,
    {change:sum(sales); sum(budget_sales)} as sales_vs_budget_pct,
    {change:sum(sales); sum(sales_ly)} as sales_growth_pct
from grid g
left join branch_months m
    on m.branch_code = g.branch_code and m.fiscal_year = g.fiscal_year and m.month_start <= g.month_start
group by g.branch_code, g.month_start, g.fiscal_year
