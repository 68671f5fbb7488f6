select
    branch_code, month_start,
    {cents:m.sales} as sales,
    {cents:cost} as cost_of_sales,
    {cents:gp} as gross_profit,
    {cents:m.opex} as opex,
    {cents:m.labour} as labour,
    {cents:m.ebitda} as ebitda,
    {percent:gp; m.sales} as gp_pct,
    {percent:m.opex; m.sales} as opex_pct,
    {percent:m.labour; m.sales} as labour_pct,
    {percent:m.ebitda; m.sales} as ebitda_pct
from branch_months m
where has_sales or has_opex
