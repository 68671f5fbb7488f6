with entries as (
    select
        branch_code, month_start, fiscal_year, '1 Gross Profit' as pl_group,
        unnest(['1 Sales', '2 Cost of sales']) as pl_line,
        unnest([{cents:sales}, {cents:-cost}]) as amount
    from branch_months
    where has_sales
    union all
    select
        branch_code, month_start, fiscal_year, '2 Operating expenses',
        concat_ws(' ', account_code, account_name), -amount_excl
    from operating_costs
)
select branch_code, branch_name, month_start, strftime(month_start, '%b %Y') as month_label, pl_group, pl_line, amount
from entries join dim_branch using (branch_code)
where fiscal_year = 'FY26'
