select branch_code, month_start, account_code, amount_excl from typed_ledger_lines where reason is null
