select branch_code, month_start, account_code, sum(amount_excl)::decimal(18, 2) as amount_excl
from typed_ledger_lines
where reason is null
group by branch_code, month_start, account_code
