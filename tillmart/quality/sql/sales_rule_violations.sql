select *
from (
    select
        txn_id, line_no,
        unnest([
            if(unit_cost_excl is null, 'no_cost', null),
            if(direction * qty <= 0 or direction * net_sales_excl < 0, 'wrong_sign', null),
            if(txn_date not between open_date and close_date, 'outside_lifetime', null)
        ]) as rule,
        branch_code, item_code, txn_date, txn_type, qty
    from (select *, if(txn_type = 'SALE', 1, -1) as direction from fact_sales)
    left join dim_branch using (branch_code)
)
where rule is not null
