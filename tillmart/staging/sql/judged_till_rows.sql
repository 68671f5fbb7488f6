-- Every raw till row with where it goes. Of a line's copies, the one with the least precedence is kept.
select
    *,
    row_number() over copies as copy_no,
    dense_rank() over copies as precedence,
    case
        when reason is not null then 'rejected'
        when copy_no > 1 then 'duplicate'
        when cashier = 'TEST' then 'test'
        when txn_type = 'VOID' then 'void'
        else 'sale'
    end as fate
from typed_till_rows
window copies as (
    partition by txn_id, line_no, reason
    order by source_file, txn_ts, branch_code, cashier, item_code, payment_type nulls last, txn_type,
        qty, unit_price_incl, discount_incl
)
