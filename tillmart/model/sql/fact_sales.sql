select
    txn_id, line_no, txn_date, txn_ts, branch_code, item_code, cashier, payment_type, txn_type, qty,
    {exact:gross_incl} as gross_sales_excl,
    {exact:discount_incl} as discount_excl,
    {exact:net_incl} as net_sales_excl,
    unit_cost_excl,
    {cents:cost_incl} as cost_of_sales_excl,
    {exact:profit_incl} as gross_profit
from costed_lines
