select
    branch_code, fiscal_year, branch_name,
    {cents:sum(m.sales)} as sales,
    {change:sum(m.sales); sum(budget_sales)} as sales_vs_budget_pct,
    {change:sum(m.sales); sum(sales_ly)} as sales_growth_pct,
    {percent:sum(gp); sum(m.sales)} as gp_pct,
    {percent:sum(discount); sum(gross)} as discount_pct,
    {percent:sum(opex); sum(m.sales)} as opex_pct,
    {percent:sum(labour); sum(m.sales)} as labour_pct,
    {cents:sum(m.ebitda)} as ebitda,
    {percent:sum(m.ebitda); sum(m.sales)} as ebitda_pct,
    coalesce(gp_pct < 54, false) as is_low_gp,
    coalesce(opex_pct > 48, false) as is_high_opex
from branch_months m left join dim_branch using (branch_code)
group by branch_code, fiscal_year, branch_name
having bool_or(has_sales or has_opex)
