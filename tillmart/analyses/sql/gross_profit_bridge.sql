with own as (
    select month_start, item_code, sum(qty) as units, sum(gross_incl) as gross, sum(discount_incl) as given,
        sum(cost_incl) as cost, sum(profit_incl) as profit
    from calendar_lines where unit_cost_excl is not null group by all
), earlier as (
    select (month_start + interval 1 year)::date as month_start, item_code, sum(qty) as units_ly,
        sum(gross_incl) as gross_ly, sum(discount_incl) as given_ly, sum(cost_incl) as cost_ly,
        sum(profit_incl) as profit_ly
    from calendar_lines
    where unit_cost_excl is not null and txn_date + interval 1 year <= (select * from last_sale)
    group by all
), items as (
    select *, coalesce(units > 0 and units_ly > 0, false) as in_both
    from own full join earlier using (month_start, item_code)
)
select
    month_start,
    {cents:sum(profit)} as gross_profit,
    {cents:sum(profit_ly)} as gp_ly,
    {exact:sum(if(in_both, units * (gross / units - gross_ly / units_ly), 0))} as price_effect,
    {exact:sum(if(in_both, units * (given_ly / units_ly - given / units), 0))} as discount_effect,
    {exact:sum(if(in_both, units * (cost_ly / units_ly - cost / units), 0))} as cost_effect,
    coalesce(
        {exact:sum(profit_ly) filter (in_both)} * (sum(units) filter (in_both) / sum(units_ly) filter (in_both) - 1), 0
    ) as volume_effect,
    {exact:sum(if(in_both, (units - units_ly) * (profit_ly / units_ly), 0))} - volume_effect as mix_effect,
    {exact:sum(if(in_both, 0, coalesce(profit, 0) - coalesce(profit_ly, 0)))} as range_effect
from items
group by month_start
having count(units) > 0 and count(units_ly) > 0
