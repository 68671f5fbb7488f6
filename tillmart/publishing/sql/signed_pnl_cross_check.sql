with listed as (
    select
        branch_code,
        sum(if(pl_group = '1 Gross Profit', amount, 0))::decimal(18, 2) as list_gross_profit,
        sum(if(pl_group = '1 Gross Profit', 0, -amount))::decimal(18, 2) as list_opex,
        sum(amount)::decimal(18, 2) as list_ebitda
    from export_signed_branch_pnl
    group by branch_code
),
modelled as (
    select branch_code, sum(ebitda) as ebitda from branch_months where fiscal_year = 'FY26' group by all
),
uncosted as (
    select branch_code, sum(net_incl) as net
    from calendar_lines
    where fiscal_year = 'FY26' and unit_cost_excl is null
    group by all
)
select
    listed.*,
    {cents:ebitda} as model_ebitda,
    {cents:coalesce(net, 0)} as uncosted_sales,
    (list_ebitda - model_ebitda - uncosted_sales)::decimal(18, 2) as difference
from listed join modelled using (branch_code) left join uncosted using (branch_code)
