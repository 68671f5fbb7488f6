select
    branch_code, month_start,
    {cents:m.sales} as sales,
    {cents:m.sales_ly} as sales_ly,
    {change:m.sales; m.sales_ly} as sales_growth_pct,
    {cents:gp} as gross_profit,
    {cents:m.gp_ly} as gp_ly,
    {percent:gp; m.sales} as gp_pct,
    {percent:m.gp_ly; m.sales_ly} as gp_pct_ly
from branch_months m
where has_sales or m.sales_ly is not null
