-- The division by 1.15 comes last and is rounded in two steps, so that exact halves of a cent go away from zero.
with years as (
    select fiscal_year, sum(net_incl) as net, sum(profit_incl) as profit
    from calendar_lines
    where unit_cost_excl is not null
    group by fiscal_year
),
raised as (
    select *, net * rise_pct * 0.01 as gain from (select *, unnest([1, 2, 5]) as rise_pct from years)
)
select
    fiscal_year, rise_pct,
    {cents:net} as sales,
    {cents:profit} as gross_profit,
    round({exact:gain}::decimal(24, 6), 2)::decimal(18, 2) as gp_gain,
    round({exact:profit + gain}::decimal(24, 6), 2)::decimal(18, 2) as new_gross_profit,
    {percent:profit + gain; net + gain} as new_gp_pct
from raised
