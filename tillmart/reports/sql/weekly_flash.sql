with lines as (
    select *, (select last_day - (isodow(last_day) % 7 + 6)::integer from last_sale) as monday from calendar_lines
)
select
    branch_code,
    monday as week_start,
    {cents:coalesce(sum(net_incl) filter (l.week_start = monday), 0)} as sales,
    {cents:sum(net_incl) filter (l.week_start < monday)} as sales_ly,
    {change:sum(if(l.week_start = monday, net_incl, 0)); sum(net_incl) filter (l.week_start < monday)}
        as sales_growth_pct,
    count(distinct txn_id) filter (txn_type = 'SALE' and l.week_start = monday) as transactions,
    if(sales_ly is null, null, count(distinct txn_id) filter (txn_type = 'SALE' and l.week_start < monday))
        as transactions_ly
from lines l
where l.week_start in (monday, monday - 364)
group by branch_code, monday
