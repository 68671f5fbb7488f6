select
    branch_code, cashier,
    count(*) filter (fate = 'sale') as sales_lines,
    count(*) filter (fate = 'void') as void_lines,
    {percent:sum(discount_incl); sum(gross_incl)} as discount_pct,
    {percent:sum(sum(discount_incl)) over peers; sum(sum(gross_incl)) over peers} as colleagues_discount_pct,
    {percent:sum(void_incl); sum(net_incl)} as void_pct,
    {percent:sum(sum(void_incl)) over peers; sum(sum(net_incl)) over peers} as colleagues_void_pct
from calendar_till_lines
group by branch_code, cashier
window peers as (partition by branch_code rows between unbounded preceding and unbounded following exclude current row)
