select
    branch_code, {fiscal_year:month_start} as fiscal_year, pl_line,
    {month_columns:round(amount / 1.15::double, 2)},
    {cents:sum(amount)} as year_total
from (
    select
        branch_code, month_start,
        unnest(['sales', 'cost_of_sales', 'gross_profit', 'opex', 'ebitda']) as pl_line,
        unnest([sales, cost, gp, opex, ebitda]::decimal(30, 4)[]) as amount
    from (
        select branch_code, month_start, columns('^(sales|cost|gp|opex|ebitda)$')::decimal(30, 4)
        from branch_months
        where has_sales or has_opex
    )
)
group by all
