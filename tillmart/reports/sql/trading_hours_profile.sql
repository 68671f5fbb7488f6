select
    branch_code, day_of_week_no, hour(txn_ts)::integer as hour_of_day,
    count(distinct txn_id) filter (txn_type = 'SALE') as transactions,
    {cents:sum(net_incl)} as sales,
    {percent:sum(net_incl); sum(sum(net_incl)) over (partition by branch_code)} as sales_share_pct,
    count(distinct (txn_date, cashier)) as staffed_slots
from calendar_lines
group by branch_code, day_of_week_no, hour_of_day
