select
    branch_code, month_start,
    {cents:m.sales} as sales,
    {cents:m.budget_sales} as budget_sales,
    {change:m.sales; m.budget_sales} as sales_vs_budget_pct,
    {cents:gp} as gross_profit,
    {cents:m.budget_gp} as budget_gp,
    {change:gp; m.budget_gp} as gp_vs_budget_pct
from branch_months m
where has_sales or has_budget
