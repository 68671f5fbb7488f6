-- The sales and void lines within the calendar. A void has only a void value.
select
    txn_id, line_no, txn_date, branch_code, cashier, item_code, txn_type, fate, week_start, fiscal_year,
    if(fate = 'sale', gross_incl, 0) as gross_incl,
    if(fate = 'sale', discount_incl, 0) as discount_incl,
    if(fate = 'sale', net_incl, 0) as net_incl,
    if(fate = 'void', line.net_incl, 0) as void_incl
from judged_till_rows line join dim_date on date = txn_date
where fate in ('sale', 'void')
