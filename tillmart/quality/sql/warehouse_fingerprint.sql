select
    count(*) as sales_lines,
    {cents:coalesce(sum(net_incl), 0)} as sales,
    {cents:coalesce(sum(profit_incl), 0)} as gross_profit,
    (select coalesce(sum(amount_excl), 0) from stg_gl)::decimal(18, 2) as ledger
from costed_lines
