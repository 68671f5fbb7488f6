-- Sales lines with their cost. Amounts named _incl are 1.15 times the amount without VAT, which keeps them exact.
select
    line.*,
    cost.unit_cost_excl,
    1.15 * qty * cost.unit_cost_excl::decimal(24, 2) as cost_incl,
    net_incl - cost_incl as profit_incl
from (select * exclude (raw) from judged_till_rows where fate = 'sale') line
asof left join stg_costs cost on line.item_code = cost.item_code and line.txn_date >= cost.effective_from
