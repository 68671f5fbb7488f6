select
    txn_id, line_no, txn_ts, txn_date, branch_code, cashier, item_code, payment_type, txn_type,
    qty, unit_price_incl, discount_incl,
    {exact:gross_incl} as gross_sales_excl,
    {exact:discount_incl} as discount_excl,
    {exact:net_incl} as net_sales_excl,
    source_file
from judged_till_rows
where fate = 'sale'
