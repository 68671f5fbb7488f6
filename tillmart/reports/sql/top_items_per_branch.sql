select
    branch_code, fiscal_year,
    row_number() over (partition by branch_code, fiscal_year order by sum(net_incl) desc, item_code)::integer
        as item_rank,
    item_code, description,
    sum(qty)::bigint as units,
    {cents:sum(net_incl)} as sales,
    {percent:sum(net_incl); sum(sum(net_incl)) over (partition by branch_code, fiscal_year)} as sales_mix_pct
from calendar_lines left join dim_item using (item_code)
group by branch_code, fiscal_year, item_code, description
qualify item_rank <= 5
