select unnest(raw) from typed_ledger_lines where amount_excl < 0
