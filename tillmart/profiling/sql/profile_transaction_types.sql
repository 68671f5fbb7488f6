select
    raw.txn_type as txn_type,
    count(*) as line_count,
    min(qty) as min_qty,
    max(qty) as max_qty,
    coalesce(sum(net_incl), 0)::decimal(18, 2) as value_incl,
    count(*) - count(net_incl) as unreadable_lines
from typed_till_rows
group by 1
