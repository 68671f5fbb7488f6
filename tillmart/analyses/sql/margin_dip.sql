select
    coalesce(dim_item.category, 'Unknown') as category,
    case when txn_date <= '2025-03-31' then 'before' when txn_date <= '2025-06-30' then 'during' else 'after' end
        as phase,
    {cents:sum(net_incl)} as sales,
    {percent:sum(profit_incl); sum(net_incl)} as gp_pct,
    {exact:sum(gross_incl)} / nullif(sum(qty), 0) as avg_selling_price,
    {exact:sum(cost_incl)} / nullif(sum(qty), 0) as avg_unit_cost,
    (max(if(phase = 'before', gp_pct, null)) over (partition by coalesce(dim_item.category, 'Unknown')) - gp_pct)
        / 100 * {exact:sum(net_incl)} as gp_lost
from calendar_lines left join dim_item using (item_code)
where unit_cost_excl is not null
group by 1, 2
