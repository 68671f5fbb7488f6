select
    branch_code, week_start,
    count(distinct txn_id) filter (txn_type = 'SALE') as transactions,
    {cents:sum(net_incl)} as sales,
    {exact:sum(net_incl)} / nullif(transactions, 0) as avg_ticket,
    {percent:sum(discount_incl); sum(gross_incl)} as discount_pct,
    {cents:sum(void_incl)} as void_value,
    {percent:sum(void_incl); sum(net_incl)} as void_pct,
    {percent:count(distinct txn_id) filter (txn_type = 'SALE' and category = 'Drinks'); transactions}
        as drink_attach_pct
from calendar_till_lines left join dim_item using (item_code)
group by branch_code, week_start
