select
    branch_code, fiscal_year, account_code, account_name,
    {month_columns:amount_excl},
    sum(amount_excl)::decimal(18, 2) as year_total
from operating_costs
group by branch_code, fiscal_year, account_code, account_name
