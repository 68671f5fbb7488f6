select row_number() over (order by round(discount_pct, 11) desc, branch_code)::integer as discount_rank, *
from (
    select
        branch_code,
        count(*) as line_count,
        {percent:sum(gross_incl - net_incl); sum(net_incl + discount_incl)} as discount_pct
    from typed_till_rows
    where raw.txn_type = 'SALE'
    group by branch_code
)
qualify discount_rank <= 4
