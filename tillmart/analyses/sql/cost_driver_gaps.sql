with sold as (
    select fiscal_year, branch_code, sum(net_incl) as net from calendar_lines group by all
),
spent as (
    select fiscal_year, branch_code, account_code, sum(amount_excl) as amount from operating_costs group by all
),
compared as (
    select
        own.*,
        coalesce(sold.net, 0) as net,
        sum(amount) over (partition by fiscal_year, account_code) - amount as others_amount,
        (select sum(net) from sold o where o.fiscal_year = own.fiscal_year and o.branch_code <> own.branch_code)
            as others_net
    from spent own left join sold using (fiscal_year, branch_code)
)
select
    fiscal_year, branch_code, account_code,
    amount::decimal(18, 2) as amount,
    {percent:1.15 * amount; net} as share_pct,
    {percent:1.15 * others_amount; others_net} as others_share_pct,
    amount - {exact:net} * others_share_pct / 100 as excess_cost
from compared
