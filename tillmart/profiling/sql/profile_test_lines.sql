select row_number() over (order by line_count desc, item_code nulls last)::integer as item_rank, *
from (
    select
        raw.item_code as item_code,
        count(*) as line_count,
        min(unit_price_incl) as min_price,
        left(min(txn_ts::time)::varchar, 5) as earliest_time
    from typed_till_rows
    where raw.cashier = 'TEST'
    group by 1
)
qualify item_rank <= 8
