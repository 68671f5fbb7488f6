select
    coalesce(dim_item.category, 'Unknown') as category,
    sum(qty)::bigint as units,
    {cents:sum(net_incl)} as sales,
    {cents:coalesce(sum(profit_incl), 0)} as gross_profit,
    {percent:sum(net_incl); sum(sum(net_incl)) over ()} as sales_mix_pct,
    {percent:coalesce(sum(profit_incl), 0); sum(net_incl)} as gp_pct
from calendar_lines left join dim_item using (item_code)
group by 1
