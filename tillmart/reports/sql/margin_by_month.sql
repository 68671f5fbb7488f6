select
    month_start,
    sum(qty)::bigint as units,
    {cents:sum(net_incl)} as sales,
    {exact:sum(gross_incl)} / nullif(units, 0) as avg_selling_price,
    {exact:coalesce(sum(cost_incl), 0)} / nullif(units, 0) as avg_unit_cost,
    {percent:coalesce(sum(profit_incl), 0); sum(net_incl)} as gp_pct
from calendar_lines
group by month_start
