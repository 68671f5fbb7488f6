select
    txn_id, line_no, txn_date, txn_ts, branch_code, item_code, cashier, payment_type, qty,
    {exact:net_incl} as void_value_excl
from judged_till_rows
where fate = 'void'
